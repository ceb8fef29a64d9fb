"""Atomically merge a batch into a stored table.

Cost scales with the batch size, not the table size. Only the key columns of the batch's partitions are
scanned for matches. Partitions with a match are rewritten; the others are appended to. Existing rows are
copied without a shuffle. If the batch has too many keys to broadcast, the aggregation that finds the matches
also produces their new rows, so a join is only needed for duplicate keys and prefilter false positives.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickermart.errors import AmbiguousMatchError
from tickermart.functions.keys import all_not_null
from tickermart.operators.merge import (
    MATCHED_CONDITION,
    MergeRule,
    OnMatch,
    find_matches,
    add_run_timestamp,
    select_and_update_rows,
    update_matched,
    upsert_unique,
    exclude_matched_rows,
)
from tickermart.operators.pinning import Pinned, pin, pin_table
from tickermart.schemas import STAGING, RUN_TIMESTAMP_COLUMN, TableLayout
from tickermart.sources.table import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Merge metrics. `matched` counts target rows; `received` and `inserted` count batch rows."""

    received: int
    matched: int
    inserted: int
    version: int


def build_affected_months_agg(layout: TableLayout = STAGING) -> Column:
    """Build an aggregate expression that collects the rows' month partitions under the given layout."""
    return F.expr(f"collect_set({layout.month})")


def materialize_batch(df: DataFrame, layout: TableLayout = STAGING) -> Pinned:
    """Materialize a DataFrame as a batch, recording its affected months in the `months` metric."""
    return pin(df, months=build_affected_months_agg(layout))


def split_by_month(table: StoredTable, batch: Pinned) -> tuple[Pinned, DataFrame]:
    """Split the batch into rows in the table's existing months and rows in new months, which cannot match."""
    existing_months = table.months.intersection(batch.metrics["months"])
    may_match = (
        F.lit(True)
        if len(existing_months) == len(batch.metrics["months"])
        else F.expr(table.layout.in_months(existing_months))
    )
    return batch.reduced_to(batch.rows.where(may_match)), batch.rows.where(~may_match)


def get_candidate_rows(
    table: StoredTable, batch: Pinned, keys: Sequence[str]
) -> DataFrame:
    """Return target rows that match the batch, plus false positives that would take a shuffle to exclude."""
    candidates, _ = split_by_month(table, batch)
    return _split_stored_rows(
        table.around(batch.rows), batch.metrics["months"], candidates, keys
    )[0]


def merge_into(
    table: StoredTable,
    batch: Pinned,
    rule: MergeRule,
    run_time: datetime,
    marks: Mapping[str, Any] | None = None,
) -> MergeReport:
    """Merge a batch (see `materialize_batch`) into the table. The merge keys must determine month and ticker.

    Raises:
        AmbiguousMatchError: Multiple batch rows would modify the same target row. Nothing is written.
    """
    modifies_matches = rule.on_match is not OnMatch.KEEP
    candidates, new_months_df = split_by_month(table, batch)
    key_matches = (pin if batch.small else pin_table)(
        find_matches(
            get_candidate_rows(table, batch, rule.keys),
            candidates.rows,
            rule,
            unmatched_too=True,
        ),
        months=F.expr(
            f"collect_set(if({MATCHED_CONDITION}, {table.layout.month}, NULL))"
        ),
        matches=F.expr(f"count(if({MATCHED_CONDITION}, 1, NULL))"),
        batch_rows=F.expr(f"coalesce(sum(if({MATCHED_CONDITION}, batch_rows, 0)), 0)"),
        stored_rows=F.expr(
            f"coalesce(sum(if({MATCHED_CONDITION}, stored_rows, 0)), 0)"
        ),
    )
    matched_df = key_matches.rows.where(MATCHED_CONDITION)
    if (
        modifies_matches
        and key_matches.metrics["batch_rows"] > key_matches.metrics["matches"]
    ):
        raise _build_ambiguous_match_error(matched_df, rule)

    inserted_count = (
        batch.count - key_matches.metrics["batch_rows"] if rule.insert else 0
    )
    inserts_df = None
    if inserted_count:
        unmatched_df = _get_unmatched_rows(
            candidates.rows.select(*rule.columns), key_matches, rule
        ).unionByName(new_months_df.select(*rule.columns))
        inserts_df = add_run_timestamp(
            unmatched_df, rule, run_time if rule.stamp_inserts else None
        )

    if modifies_matches and key_matches.metrics["matches"]:
        table = table.around(matched_df)
        to_repartition_df, in_place_df = _rewrite_matched_partitions(
            table, candidates, key_matches, rule, run_time
        )
        output_df = (
            inserts_df
            if to_repartition_df is None
            else _union(inserts_df, to_repartition_df)
        )
        merged_table = table.commit(
            output_df,
            in_place=in_place_df,
            replacing=key_matches.metrics["months"],
            marks=marks,
        )
    else:
        merged_table = table.commit(inserts_df, marks=marks)
    report = MergeReport(
        batch.count,
        key_matches.metrics["stored_rows"],
        inserted_count,
        merged_table.version,
    )
    log.info("Merged into %s: %s", table.location, report)
    return report


def upsert_aggregates(
    table: StoredTable,
    aggregates_df: DataFrame,
    batch: Pinned,
    rule: MergeRule,
    run_time: datetime | None = None,
    marks: Mapping[str, Any] | None = None,
    *,
    precomputed_df: DataFrame | None = None,
    precomputed_months: Collection[int] = (),
) -> None:
    """Upsert recomputed aggregates into a table with one row per key.

    Args:
        batch: The batch that triggered the recomputation. The aggregates must fall within its partitions,
            and their keys must pass its `narrow` filter.
        precomputed_df: The final rows for the batch's `precomputed_months`, already partitioned by month.
            If given, the table must be scoped to the full batch, and `batch` may omit rows for those months.
    """
    if table.scope is None:
        table = table.around(batch.rows)
    months = batch.metrics["months"]
    target_candidates_df, unaffected_df = batch.split(
        table.read(set(months).difference(precomputed_months)), rule.keys
    )
    upserted_df = upsert_unique(target_candidates_df, aggregates_df, rule, run_time)
    table.commit(
        upserted_df,
        in_place=_union(precomputed_df, unaffected_df),
        replacing=months,
        marks=marks,
    )


def _split_stored_rows(
    table: StoredTable, months: Collection[int], candidates: Pinned, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the target rows in the given months into possible matches and non-matches; see `Pinned.split`."""
    target_df = table.read(months)
    if not candidates.overfills_filter:
        return candidates.split(target_df, keys)
    # (ticker, month) has lower cardinality than the full key, so a filter of the same size stays selective.
    month = F.expr(table.layout.month).alias("_month")
    ticker_months = candidates.reduced_to(
        candidates.rows.select("name", month).distinct()
    )
    prefiltered_df, excluded_df = (
        df.drop("_month")
        for df in ticker_months.split(
            target_df.select("*", month), ticker_months.rows.columns
        )
    )
    target_candidates_df, unaffected_df = candidates.split(prefiltered_df, keys)
    return target_candidates_df, unaffected_df.union(excluded_df)


def _get_unmatched_rows(
    batch_df: DataFrame, key_matches: Pinned, rule: MergeRule
) -> DataFrame:
    """Return batch rows with no match in the target. For unique keys, `key_matches` holds the full row."""
    if key_matches.small:
        return exclude_matched_rows(
            batch_df,
            key_matches.as_join_side(key_matches.rows.where(MATCHED_CONDITION)),
            rule,
        )
    unique_df = key_matches.rows.where("stored_rows = 0 AND batch_rows = 1").select(
        *rule.columns
    )
    duplicate_keys = pin(
        key_matches.rows.where("stored_rows = 0 AND batch_rows > 1").select(*rule.keys)
    )
    duplicates_df = duplicate_keys.matching(
        _prefilter_for_join(batch_df, duplicate_keys, rule), rule.keys
    )
    return unique_df.unionByName(duplicates_df).unionByName(
        batch_df.where(~all_not_null(rule.keys))
    )


def _rewrite_matched_partitions(
    table: StoredTable,
    candidates: Pinned,
    key_matches: Pinned,
    rule: MergeRule,
    run_time: datetime,
) -> tuple[DataFrame | None, DataFrame]:
    """Return the new contents of matched months as (rows to repartition by month, rows to write in place)."""
    months = key_matches.metrics["months"]
    if key_matches.small:
        target_df = table.read(months)
        matched_df = key_matches.rows.where(MATCHED_CONDITION)
        if rule.on_match is OnMatch.UPDATE:
            return None, update_matched(
                target_df, key_matches.as_join_side(matched_df), rule, run_time
            )
        return add_run_timestamp(matched_df, rule, run_time), exclude_matched_rows(
            target_df, key_matches.as_join_side(matched_df), rule
        )

    target_candidates_df, unaffected_df = _split_stored_rows(
        table, months, candidates, rule.keys
    )
    target_keys_df = key_matches.rows.where(
        f"stored_rows > 0 AND {table.layout.in_months(months)}"
    )
    replacements_df = None
    if rule.on_match is OnMatch.REPLACE or {*rule.columns, RUN_TIMESTAMP_COLUMN} == set(
        table.layout.columns
    ):
        # When a key has a single target row, updating every column is equivalent to replacing the row.
        should_replace = F.expr(
            MATCHED_CONDITION
            if rule.on_match is OnMatch.REPLACE
            else f"{MATCHED_CONDITION} AND stored_rows = 1"
        )
        target_keys_df, replacements_df = target_keys_df.where(
            ~should_replace
        ), add_run_timestamp(target_keys_df.where(should_replace), rule, run_time)
    remaining_keys = pin(target_keys_df)
    joined_df = select_and_update_rows(
        _prefilter_for_join(target_candidates_df, remaining_keys, rule),
        remaining_keys.as_join_side(),
        rule,
        run_time,
    )
    return _union(replacements_df, joined_df), unaffected_df


def _prefilter_for_join(df: DataFrame, join_keys: Pinned, rule: MergeRule) -> DataFrame:
    """Prefilter `df` to possible matches if joining it to `join_keys` would require a shuffle."""
    return df if join_keys.small else join_keys.narrow(df, rule.keys)


def _union(left_df: DataFrame | None, right_df: DataFrame) -> DataFrame:
    return right_df if left_df is None else left_df.unionByName(right_df)


def _build_ambiguous_match_error(
    matched_df: DataFrame, rule: MergeRule
) -> AmbiguousMatchError:
    count, example = (
        matched_df.where("batch_rows > 1")
        .agg(F.count("*"), F.to_json(F.min(F.struct(*rule.keys))))
        .first()
    )
    return AmbiguousMatchError(
        f"{count} stored key(s) are matched by more than one row of the batch, such as {example}."
    )

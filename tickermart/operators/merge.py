"""SQL MERGE implemented with joins, since Spark does not support it for plain Parquet.

Keys are compared with `=`, so a row with a null in its key never matches. Updates are unconditional: a
null in the batch overwrites a stored value, and a matched row gets the run timestamp even if nothing changed.
"""

from dataclasses import dataclass
from datetime import datetime
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.functions.calendar import timestamp_ntz_literal
from tickermart.functions.keys import all_not_null
from tickermart.schemas import BAR_KEY, FACT_KEY, MEANS, PRICES, RUN_TIMESTAMP_COLUMN


class OnMatch(Enum):
    """The action applied to target rows that match a batch row."""

    UPDATE = auto()  # Update each matched row with the batch row's values.
    REPLACE = auto()  # Replace all matched rows with the single batch row.
    KEEP = auto()  # Leave matched rows unchanged.


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging a batch into a table.

    Attributes:
        keys: The merge key columns.
        values: The columns updated from the batch on a match.
        insert: Whether to insert unmatched batch rows, including duplicates.
        stamp_inserts: Whether inserted rows get the run timestamp, as matched rows do, instead of null.
    """

    keys: tuple[str, ...]
    values: tuple[str, ...]
    on_match: OnMatch = OnMatch.UPDATE
    insert: bool = True
    stamp_inserts: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return self.keys + self.values


STAGING_RULE = MergeRule(BAR_KEY, PRICES)
FACT_RULE = MergeRule(FACT_KEY, tuple(MEANS))

# Selects the `find_matches` rows whose key exists in both the batch and the target.
MATCHED_CONDITION = "batch_rows > 0 AND stored_rows > 0"


def find_matches(
    target: DataFrame, batch: DataFrame, rule: MergeRule, *, unmatched_too: bool = False
) -> DataFrame:
    """Return one row per matched key, with the batch values and the counts `batch_rows` and `stored_rows`.

    The values are meaningful only where `batch_rows` is 1. Aggregating a union instead of joining
    avoids a sort and collapses duplicate keys before the shuffle.

    Args:
        unmatched_too: Also return the non-null keys that exist on only one side.
    """
    incoming = batch.selectExpr(*rule.columns, "true AS _incoming")
    return (
        incoming.unionByName(target.select(*rule.keys), allowMissingColumns=True)
        .where(all_not_null(rule.keys))
        .groupBy(*rule.keys)
        .agg(
            F.expr("count(_incoming) AS batch_rows"),
            F.expr("count(*) - count(_incoming) AS stored_rows"),
            *(F.expr(f"max({column}) AS {column}") for column in rule.values),
        )
        .where("true" if unmatched_too else MATCHED_CONDITION)
    )


def update_matched(
    target: DataFrame, matches: DataFrame, rule: MergeRule, run_time: datetime
) -> DataFrame:
    """Return all target rows, with the new values and run timestamp applied to matched rows."""
    joined = target.join(_pack_incoming_values(matches, rule), list(rule.keys), "left")
    return _apply_update_with_timestamp(joined, rule, run_time).select(*target.columns)


def select_and_update_rows(
    target: DataFrame, key_summary: DataFrame, rule: MergeRule, run_time: datetime
) -> DataFrame:
    """Select the target rows whose key is in `key_summary` (from `find_matches`), updating those in the batch."""
    incoming = F.when(F.col("batch_rows") > 0, F.struct(*rule.values)).alias(
        "_incoming"
    )
    joined = target.join(key_summary.select(*rule.keys, incoming), list(rule.keys))
    return _apply_update_with_timestamp(joined, rule, run_time).select(*target.columns)


def exclude_matched_rows(
    df: DataFrame, matches: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the rows whose key is not in `matches`."""
    return df.join(matches.select(*rule.keys), list(rule.keys), "left_anti")


def add_run_timestamp(
    df: DataFrame, rule: MergeRule, run_time: datetime | None
) -> DataFrame:
    """Project batch rows to the target schema, adding the run timestamp."""
    return df.select(
        *rule.columns, timestamp_ntz_literal(run_time).alias(RUN_TIMESTAMP_COLUMN)
    )


def upsert_unique(
    target: DataFrame,
    batch: DataFrame,
    rule: MergeRule,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert a batch into the target when both have unique keys, as in an aggregate table.

    The merge cannot be ambiguous or skewed, so a single outer join suffices and reuses the
    aggregate's shuffle. `run_time` is not needed if the target has no run timestamp column.
    """
    joined = target.withColumn("_stored", F.lit(True)).join(
        _pack_incoming_values(batch, rule), list(rule.keys), "full"
    )
    if RUN_TIMESTAMP_COLUMN in target.columns:
        needs_timestamp = F.isnotnull("_incoming") & (
            F.isnotnull("_stored") | F.lit(rule.stamp_inserts)
        )
        joined = joined.withColumn(
            RUN_TIMESTAMP_COLUMN,
            F.when(needs_timestamp, timestamp_ntz_literal(run_time)).otherwise(
                F.col(RUN_TIMESTAMP_COLUMN)
            ),
        )
    return _apply_incoming_values(joined, rule).select(*target.columns)


def _pack_incoming_values(df: DataFrame, rule: MergeRule) -> DataFrame:
    """Pack the values into a struct to distinguish a match with null values from no match."""
    return df.select(*rule.keys, F.struct(*rule.values).alias("_incoming"))


def _apply_update_with_timestamp(
    joined: DataFrame, rule: MergeRule, run_time: datetime
) -> DataFrame:
    run_timestamp = F.when(
        F.isnotnull("_incoming"), timestamp_ntz_literal(run_time)
    ).otherwise(F.col(RUN_TIMESTAMP_COLUMN))
    return _apply_incoming_values(joined, rule).withColumn(
        RUN_TIMESTAMP_COLUMN, run_timestamp
    )


def _apply_incoming_values(joined: DataFrame, rule: MergeRule) -> DataFrame:
    return joined.withColumns(
        {c: F.expr(f"if(_incoming IS NULL, {c}, _incoming.{c})") for c in rule.values}
    )

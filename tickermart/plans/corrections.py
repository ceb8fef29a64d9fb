"""Merge received bars into staging: ordered backlog processing and correction strategies.

`received` is always a DataFrame with schema `schemas.RECEIVED_SCHEMA`.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.errors import AmbiguousMatchError
from tickermart.functions.calendar import MONTH_OF_DATE
from tickermart.functions.keys import all_not_null
from tickermart.functions.numbers import all_rows_equal
from tickermart.operators.daily import replace_nan_prices
from tickermart.operators.keyed import get_max_row_per_key
from tickermart.operators.merge import STAGING_RULE, MergeRule, OnMatch
from tickermart.plans.mart import Mart
from tickermart.plans.merging import (
    MergeReport,
    merge_into,
    materialize_batch,
    get_candidate_rows,
    split_by_month,
)
from tickermart.plans.refresh import refresh_touched_groups
from tickermart.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    CUTOFF_DATE,
    PRICES,
    RECEIPT_ORDER,
    STAGING,
    TableLayout,
)
from tickermart.scratch import scratch_scope
from tickermart.sources.table import MARKS_PER_KIND, StoredTable

log = logging.getLogger(__name__)

CHANGE_FEED = TableLayout(
    "change_feed",
    "run_id string, date date, volume bigint, name string, action string, stored_rows bigint,"
    " open double, high double, low double, close double, old_close double",
    MONTH_OF_DATE,
    ("name", "date"),
)

DAILY_BAR_RULE = MergeRule(("date", "name"), (*PRICES, "volume"), OnMatch.REPLACE)


def get_latest_received_bars(
    received: DataFrame, keys: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Return the most recently received bar for each key, excluding keys that contain a null."""
    value_columns = [column for column in BAR_COLUMNS if column not in keys]
    return get_max_row_per_key(
        received.where(all_not_null(keys)), keys, RECEIPT_ORDER, value_columns
    )


def merge_backlog(
    mart: Mart, received: DataFrame, feed: str = "backlog"
) -> dict[int, str]:
    """Upsert each load in order, using its last `received_at` as the run timestamp, and return the outcomes.

    A load in which two rows match one stored row is rejected entirely ('refused'); the others are 'applied'.
    Each outcome is committed atomically with its load, so a restart resumes from the first unfinished
    one. Staging retains the last `MARKS_PER_KIND` outcomes; older loads are skipped and reported as
    'forgotten'. `feed` identifies the source that assigns the batch numbers.
    """
    outcomes = {}
    loads = received.groupBy("batch_no").agg(F.max("received_at")).orderBy("batch_no")
    for batch_no, end_time in loads.toLocalIterator():
        staging = mart.open(STAGING)
        marker = f"{feed}/{batch_no}"
        recorded_outcome = _get_recorded_outcome(staging, feed, batch_no)
        outcomes[batch_no] = recorded_outcome or "applied"
        if recorded_outcome:
            continue
        bars = received.where(F.col("batch_no") == batch_no).select(*BAR_COLUMNS)
        try:
            with scratch_scope():
                merge_into(
                    staging,
                    materialize_batch(bars),
                    STAGING_RULE,
                    end_time,
                    {marker: "applied"},
                )
        except AmbiguousMatchError as error:
            log.warning("Refused load %d: %s", batch_no, error)
            staging.commit(marks={marker: "refused"})
            outcomes[batch_no] = "refused"
    return outcomes


def _get_recorded_outcome(staging: StoredTable, feed: str, batch_no: int) -> str | None:
    parsed_markers = (
        (marker.rpartition("/"), outcome) for marker, outcome in staging.marks.items()
    )
    outcomes = {
        int(number): outcome
        for (prefix, _, number), outcome in parsed_markers
        if prefix == feed
    }
    return (
        "forgotten"
        if len(outcomes) >= MARKS_PER_KIND and batch_no < min(outcomes)
        else outcomes.get(batch_no)
    )


@scratch_scope()
def correct_stored_bars(
    mart: Mart, received: DataFrame, run_time: datetime
) -> MergeReport:
    """Update existing staging bars with their latest received prices. No rows are inserted."""
    batch = materialize_batch(get_latest_received_bars(received))
    return merge_into(
        mart.open(STAGING), batch, replace(STAGING_RULE, insert=False), run_time
    )


@scratch_scope()
def add_missing_bars(
    mart: Mart, received: DataFrame, run_time: datetime
) -> MergeReport:
    """Insert every received row whose key is not in staging. No existing files are rewritten."""
    batch = materialize_batch(received.select(*BAR_COLUMNS))
    return merge_into(
        mart.open(STAGING),
        batch,
        replace(STAGING_RULE, on_match=OnMatch.KEEP),
        run_time,
    )


@scratch_scope()
def replace_days(mart: Mart, received: DataFrame, run_time: datetime) -> MergeReport:
    """Make the bar last received for a ticker and day its only one, so a restated volume adds no row."""
    batch = materialize_batch(get_latest_received_bars(received, DAILY_BAR_RULE.keys))
    return merge_into(mart.open(STAGING), batch, DAILY_BAR_RULE, run_time)


@scratch_scope()
def merge_and_refresh(
    mart: Mart, received: DataFrame, run_time: datetime, *, since: date = CUTOFF_DATE
) -> MergeReport:
    """Upsert the latest received bars, then refresh only the affected fact table groups.

    Batch keys are non-null and unique, so an interrupted run is safe to retry.
    """
    batch = materialize_batch(get_latest_received_bars(received))
    report = merge_into(mart.open(STAGING), batch, STAGING_RULE, run_time)
    refresh_touched_groups(mart, batch, report, run_time, since=since)
    return report


@scratch_scope()
def merge_and_publish_changes(
    mart: Mart, received: DataFrame, run_time: datetime, run_id: str
) -> None:
    """Upsert the latest received bars and append each key's change record to the change feed.

    NaN is treated as null. Rerunning with the same `run_id` skips steps that already committed.
    """
    staging = mart.open(STAGING)
    change_feed = mart.open(CHANGE_FEED)
    marker = f"run/{run_id}"
    markers = {marker: run_time.isoformat()}
    batch = materialize_batch(
        replace_nan_prices(get_latest_received_bars(received)).select(*BAR_COLUMNS)
    )
    if marker not in change_feed.marks:
        candidates, new_bars = split_by_month(staging, batch)
        changes = classify_changes(
            get_candidate_rows(staging, batch, BAR_KEY), candidates.rows
        ).unionByName(_label_as_inserts(new_bars))
        change_feed.commit(changes.withColumn("run_id", F.lit(run_id)), marks=markers)
    if marker not in staging.marks:
        merge_into(staging, batch, STAGING_RULE, run_time, markers)


def classify_changes(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Classify each batch key's merge action as 'insert', 'update' or 'unchanged'. Batch keys must be unique."""
    tagged_dfs = [
        df.select(*BAR_COLUMNS, F.lit(is_new).alias("new"))
        for df, is_new in ((target, False), (batch, True))
    ]
    action_expr = "CASE WHEN stored_rows = 0 THEN 'insert' WHEN agree THEN 'unchanged' ELSE 'update' END AS action"
    return (
        replace_nan_prices(DataFrame.union(*tagged_dfs).where(all_not_null(BAR_KEY)))
        .groupBy(*BAR_KEY)
        .agg(
            F.expr("bool_or(new) AS in_batch"),
            F.expr("count_if(NOT new) AS stored_rows"),
            F.expr("max(if(new, NULL, close)) AS old_close"),
            all_rows_equal(PRICES).alias("agree"),
            *(F.expr(f"max(if(new, {price}, NULL)) AS {price}") for price in PRICES),
        )
        .where("in_batch")
        .selectExpr(*BAR_KEY, action_expr, "stored_rows", *PRICES, "old_close")
    )


def _label_as_inserts(bars: DataFrame) -> DataFrame:
    """Label bars whose keys are known to be new as inserts, using the `classify_changes` output schema."""
    return bars.selectExpr(
        *BAR_KEY,
        "'insert' AS action",
        "0L AS stored_rows",
        *PRICES,
        "double(NULL) AS old_close",
    )

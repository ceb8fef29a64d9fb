"""Table maintenance: deduplication, key repair, version history and control totals."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.functions.calendar import MONTH_OF_DATE, timestamp_ntz_literal
from tickermart.functions.keys import all_not_null
from tickermart.functions.numbers import finite_or_null
from tickermart.operators.daily import TICKER_DAY_KEY, replace_nan_prices
from tickermart.operators.history import build_bar_versions
from tickermart.operators.keyed import get_max_row_per_key
from tickermart.operators.pinning import pin
from tickermart.plans.mart import Mart
from tickermart.plans.merging import materialize_batch, get_candidate_rows
from tickermart.schemas import (
    BAR_KEY,
    FACT,
    FACT_KEY,
    STAGING,
    RUN_TIMESTAMP_COLUMN,
    TableLayout,
)
from tickermart.scratch import checkpoint, scratch_scope

ARCHIVE = TableLayout(
    "archive", f"{STAGING.schema}, compaction int", STAGING.month, STAGING.sort
)
HISTORY = TableLayout(
    "history",
    "name string, date date, version_no int, open double, high double, low double, close double,"
    " volume bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
    MONTH_OF_DATE,
    ("name", "date", "version_no"),
)

# Volume is cumulative within a day, so the bar with the highest volume is the final one.
_FINAL_BAR_ORDER = (
    "volume",
    RUN_TIMESTAMP_COLUMN,
    "close",
    "open",
    "high",
    "low",
    "position",
)


def deduplicate_daily_bars(mart: Mart) -> DataFrame:
    """Deduplicate staging to the final bar per ticker and day, archiving duplicates and rows with null keys.

    NaN prices become null. Returns the retained rows, each with its count of removed duplicates in `n_removed`.
    The archive and staging commits both record the compaction ID. If only the archive has it, the previous
    attempt was interrupted and its archived rows are replaced.
    """
    staging = mart.open(STAGING)
    archive = mart.open(ARCHIVE)
    bars_df = replace_nan_prices(staging.read(with_position=True))
    valid_df = bars_df.where(all_not_null(BAR_KEY))
    deduplicated_df = checkpoint(
        get_max_row_per_key(
            valid_df, TICKER_DAY_KEY, _FINAL_BAR_ORDER, n_removed=F.expr("count(*) - 1")
        )
    )

    duplicate_keys = pin(
        deduplicated_df.where("n_removed > 0").selectExpr(
            *TICKER_DAY_KEY, "position AS kept_position"
        )
    )
    duplicates_df = valid_df.join(
        duplicate_keys.as_join_side(), list(TICKER_DAY_KEY)
    ).where("position <> kept_position")
    removed_df = duplicates_df.drop("kept_position").unionByName(
        bars_df.where(~all_not_null(BAR_KEY))
    )

    compaction_id = staging.marks.get("compaction", 0) + 1
    commit_metadata = {"compaction": compaction_id}
    retry_months = (
        archive.months_changed_since(archive.version - 1)
        if archive.marks == commit_metadata
        else set()
    )
    prior_archive_df = archive.read(retry_months).where(
        F.col("compaction") < compaction_id
    )
    archive.commit(
        removed_df.withColumn("compaction", F.lit(compaction_id)),
        in_place=prior_archive_df,
        replacing=retry_months,
        marks=commit_metadata,
    )
    staging.overwrite(deduplicated_df, commit_metadata)
    return deduplicated_df.select(*STAGING.columns, "n_removed")


@scratch_scope()
def repair_volume_keys(mart: Mart) -> None:
    """Normalize fact volume keys such as '1200.0' to '1200', dropping the row if that key already exists.

    These keys come from tools that cast volumes to floating point, and a refresh never matches them.
    """
    fact = mart.open(FACT)
    has_decimal_suffix = F.col("volume").rlike(r"\A-?[0-9]+\.0\z")
    repaired = materialize_batch(
        fact.read()
        .where(has_decimal_suffix)
        .withColumn("volume", F.substring_index("volume", ".", 1)),
        FACT,
    )
    if months := repaired.metrics["months"]:
        unmatched_df = repaired.rows.join(
            get_candidate_rows(fact, repaired, FACT_KEY), list(FACT_KEY), "left_anti"
        )
        fact.commit(
            unmatched_df,
            in_place=fact.read(months).where(~has_decimal_suffix),
            replacing=months,
        )


@scratch_scope()
def record_history(mart: Mart, received: DataFrame) -> None:
    """Rebuild the history table from all bars received to date."""
    mart.open(HISTORY).overwrite(build_bar_versions(received))


def compute_control_totals(mart: Mart, run_time: datetime) -> DataFrame:
    """Compute control totals per table and ticker: row count, rows with this run's timestamp and sum of closes."""
    staging_df = mart.read(STAGING).selectExpr(
        "'staging' AS table_name", "name", "close", RUN_TIMESTAMP_COLUMN
    )
    fact_df = mart.read(FACT).selectExpr(
        "'fact' AS table_name", "name", "media_close AS close", RUN_TIMESTAMP_COLUMN
    )
    return (
        staging_df.union(fact_df)
        .groupBy("table_name", "name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(
                F.col(RUN_TIMESTAMP_COLUMN) == timestamp_ntz_literal(run_time)
            ).alias("n_stamped"),
            F.sum(finite_or_null("close")).alias("close_sum"),
        )
    )

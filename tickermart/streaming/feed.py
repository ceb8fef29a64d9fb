"""Incrementally update tables from the feed, a folder of incoming Parquet files with `schemas.RECEIVED_SCHEMA`.

Late data is always accepted, so no watermarks are used. State that is bounded by the number of tickers or
days is kept in Spark's state store. State that would grow with every bar is stored in the mart instead,
where each micro-batch reads only the affected months.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermart.functions.calendar import MONTH_OF_DATE, MONTH_OF_WEEK_KEY, year_week
from tickermart.functions.keys import all_not_null
from tickermart.operators.daily import TICKER_DAY_KEY, replace_nan_prices
from tickermart.operators.keyed import get_max_row_per_key, join_aggregate
from tickermart.operators.merge import MergeRule
from tickermart.operators.weekly_means import filter_since, build_mean_price_aggs
from tickermart.plans.corrections import get_latest_received_bars
from tickermart.plans.mart import Mart
from tickermart.plans.merging import (
    materialize_batch,
    get_candidate_rows,
    split_by_month,
    upsert_aggregates,
)
from tickermart.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_SCHEMA,
    CUTOFF_DATE,
    MEANS_SCHEMA,
    PRICES,
    RECEIPT_ORDER,
    RECEIVED_SCHEMA,
    STAGING,
    TableLayout,
)
from tickermart.sources.filesystem import escape_glob
from tickermart.sources.folder import create_file_stream_reader
from tickermart.streaming.runs import MicroBatch, drain

BOARD = TableLayout(
    "latest_bars",
    "name string, date date, open double, high double, low double, close double, volume bigint,"
    " received_at timestamp_ntz, n_rows bigint",
    sort=("name",),
    buckets=16,
)
FEED_HEALTH = TableLayout(
    "feed_health",
    "received_day date, n_rows bigint, n_null_key bigint, n_late bigint, n_before_cutoff bigint, max_delay_days int",
    sort=("received_day",),
)
LIVE_MEANS = TableLayout(
    "live_means",
    f"year_week string, name string, n_bars bigint, {MEANS_SCHEMA}",
    MONTH_OF_WEEK_KEY,
    ("name",),
)
LIVE_MEANS_INPUT = TableLayout(
    "live_means_input",
    f"{BAR_SCHEMA}, received_at timestamp_ntz, row_id bigint",
    MONTH_OF_DATE,
    TICKER_DAY_KEY,
)
DISTINCT_BARS = TableLayout(
    "distinct_bars", f"row_id bigint, {BAR_SCHEMA}", MONTH_OF_DATE, TICKER_DAY_KEY
)
ALERTS = TableLayout(
    "restatement_alerts",
    "row_id bigint, kind string, name string, date date, volume bigint, close double, stored_close double",
    sort=("row_id",),
)

# Allow for a weekend plus a holiday before counting a bar as late.
LATE_AFTER_DAYS = 3


def read_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed as a streaming DataFrame. The functions below accept any stream with this schema."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(RECEIVED_SCHEMA)
        .parquet(escape_glob(folder))
    )


def update_board(
    mart: Mart, feed: DataFrame, state_partitions: int | None = None
) -> None:
    """Upsert the latest bar for each ticker, ordered by date and then by arrival."""
    valid_df = feed.where(all_not_null(TICKER_DAY_KEY))
    latest_df = get_max_row_per_key(
        valid_df,
        ["name"],
        ("date", *RECEIPT_ORDER),
        (*PRICES, "volume"),
        n_rows=F.count("*"),
    )
    _upsert_streaming_aggregate(mart, latest_df, BOARD, ("name",), state_partitions)


def update_feed_health(
    mart: Mart,
    feed: DataFrame,
    since: date = CUTOFF_DATE,
    state_partitions: int | None = None,
) -> None:
    """Update the total, null-key, late and pre-cutoff row counts and the maximum delay for each arrival date."""
    daily_metrics_df = (
        feed.withColumn("received_day", F.col("received_at").cast("date"))
        .withColumn("delay", F.datediff("received_day", "date"))
        .groupBy("received_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~all_not_null(BAR_KEY)).alias("n_null_key"),
            F.count_if(F.col("delay") > LATE_AFTER_DAYS).alias("n_late"),
            F.count_if(F.col("date") < since).alias("n_before_cutoff"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    _upsert_streaming_aggregate(
        mart, daily_metrics_df, FEED_HEALTH, ("received_day",), state_partitions
    )


def update_live_means(mart: Mart, feed: DataFrame, since: date = CUTOFF_DATE) -> None:
    """Update mean prices per week key and ticker, using the latest received record for each bar key.

    A correction must retract the prices it replaces, which a running mean cannot do. Instead, bars are
    appended to a log table, and each week affected by a micro-batch is recomputed from that log.
    """
    group_keys = ("year_week", "name")

    def process_batch(batch: MicroBatch) -> None:
        log_table = mart.open(LIVE_MEANS_INPUT)
        means_table = mart.open(LIVE_MEANS)
        if not batch.is_due(means_table):
            return
        bars = materialize_batch(get_latest_received_bars(batch.rows))
        if batch.is_due(log_table):
            log_table = log_table.commit(bars.rows, marks=batch.marks)
        log_df = (
            log_table.around(bars.rows)
            .read(bars.metrics["months"])
            .withColumn("year_week", year_week())
        )
        affected_groups = bars.reduced_to(
            bars.rows.select(year_week().alias("year_week"), "name")
        )
        latest_df = get_max_row_per_key(
            affected_groups.narrow(log_df, group_keys),
            ("year_week", *BAR_KEY),
            RECEIPT_ORDER,
            PRICES,
        )
        means_df = latest_df.groupBy(*group_keys).agg(
            F.count("*").alias("n_bars"), *build_mean_price_aggs()
        )
        upsert_aggregates(
            means_table,
            means_df,
            affected_groups,
            _build_upsert_rule(LIVE_MEANS, group_keys),
            marks=batch.marks,
        )

    drain(
        filter_since(feed, since),
        mart.stream_checkpoint(LIVE_MEANS.name),
        process_batch,
    )


def pass_distinct_bars(mart: Mart, feed: DataFrame) -> None:
    """Deduplicate the feed and append new bars, no matter how late a duplicate arrives. NaN is treated as null."""

    def process_batch(batch: MicroBatch) -> None:
        distinct_table = mart.open(DISTINCT_BARS)
        if not batch.is_due(distinct_table):
            return
        bars = materialize_batch(
            batch.rows.groupBy(*BAR_COLUMNS).agg(F.min("row_id").alias("row_id"))
        )
        join_condition = F.expr(
            " AND ".join(
                f"incoming.{column} <=> known.{column}" for column in BAR_COLUMNS
            )
        )
        incoming_df = bars.rows.alias("incoming")
        stored_df = (
            distinct_table.around(bars.rows).read(bars.metrics["months"]).alias("known")
        )
        if bars.small:
            stored_df = stored_df.join(
                bars.as_join_side(incoming_df), join_condition, "left_semi"
            )
        distinct_table.commit(
            incoming_df.join(stored_df, join_condition, "left_anti"), marks=batch.marks
        )

    drain(
        replace_nan_prices(feed),
        mart.stream_checkpoint(DISTINCT_BARS.name),
        process_batch,
    )


def raise_restatement_alerts(mart: Mart, feed: DataFrame) -> None:
    """Append an alert for every incoming row that restates a ticker and date already in staging."""

    def process_batch(batch: MicroBatch) -> None:
        alerts_table = mart.open(ALERTS)
        if batch.is_due(alerts_table):
            staging_table = mart.open(STAGING)
            bars, _ = split_by_month(
                staging_table,
                materialize_batch(batch.rows.select("row_id", *BAR_COLUMNS)),
            )
            stored_df, stored_days_df = (
                get_candidate_rows(staging_table, bars, keys)
                for keys in (BAR_KEY, TICKER_DAY_KEY)
            )
            alerts_table.commit(
                find_restatements(bars.rows, stored_df, stored_days_df),
                marks=batch.marks,
            )

    drain(
        feed.where(all_not_null(BAR_KEY)),
        mart.stream_checkpoint(ALERTS.name),
        process_batch,
    )


def find_restatements(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    stored_days_df: DataFrame | None = None,
) -> DataFrame:
    """Return incoming rows with a 'new_volume' for a stored ticker and date, or a 'new_close' for a stored key.

    Args:
        stored_days_df: Rows identifying the stored tickers and dates. If provided, `stored_df` only needs
            the rows that match an incoming key, not those with other volumes for the same ticker and date.
    """
    days_df = (
        (stored_df if stored_days_df is None else stored_days_df)
        .select(*TICKER_DAY_KEY)
        .distinct()
    )
    # Wrap close in a struct for a null-safe join; plain join keys never match on null.
    incoming_df, stored_df = (
        replace_nan_prices(df).withColumn("quote", F.struct("close"))
        for df in (incoming_df, stored_df)
    )
    quotes_df = (
        stored_df.where(all_not_null(TICKER_DAY_KEY))
        .select(*BAR_KEY, "quote")
        .distinct()
    )
    max_quotes_df = quotes_df.groupBy(*BAR_KEY).agg(F.max("quote").alias("greatest"))
    candidates_df = join_aggregate(incoming_df, days_df, TICKER_DAY_KEY, "left_semi")
    restated_df = join_aggregate(
        candidates_df, quotes_df, (*BAR_KEY, "quote"), "left_anti"
    )
    return join_aggregate(restated_df, max_quotes_df, BAR_KEY).selectExpr(
        "row_id",
        "if(greatest IS NULL, 'new_volume', 'new_close') AS kind",
        "name",
        "date",
        "volume",
        "close",
        "greatest.close AS stored_close",
    )


def _upsert_streaming_aggregate(
    mart: Mart,
    aggregate_df: DataFrame,
    layout: TableLayout,
    keys: tuple[str, ...],
    state_partitions: int | None,
) -> None:
    """Upsert a streaming aggregate's updated rows into the affected partitions. This operation is idempotent."""

    def process_batch(batch: MicroBatch) -> None:
        updates = materialize_batch(batch.rows, layout)
        upsert_aggregates(
            mart.open(layout), updates.rows, updates, _build_upsert_rule(layout, keys)
        )

    drain(
        aggregate_df,
        mart.stream_checkpoint(layout.name),
        process_batch,
        stateful=True,
        state_partitions=state_partitions,
    )


def _build_upsert_rule(layout: TableLayout, keys: tuple[str, ...]) -> MergeRule:
    return MergeRule(
        keys, tuple(column for column in layout.columns if column not in keys)
    )

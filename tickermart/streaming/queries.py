"""Run the streaming jobs against a snapshot.

Each function splits the snapshot's input into two batches by arrival time, replays them in order and
runs the stream after each. The second run restarts from the first run's checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermart.functions.calendar import timestamp_ntz_literal
from tickermart.plans.mart import Mart
from tickermart.plans.sandbox import RUN_TIME, Sandbox
from tickermart.schemas import FACT, TableLayout
from tickermart.streaming import feed


def stream_weekly_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly mean prices per ticker after streaming all bars and their corrections."""
    return _replay(Sandbox(spark, sf_dir), feed.update_live_means, feed.LIVE_MEANS)


def stream_latest_bar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest bar for each ticker."""
    return _replay(Sandbox(spark, sf_dir), feed.update_board, feed.BOARD)


def stream_drop_resent_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated bars from the feed."""
    return _replay(Sandbox(spark, sf_dir), feed.pass_distinct_bars, feed.DISTINCT_BARS)


def stream_late_row_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily counts of received rows, rows with null keys and late rows."""
    return _replay(Sandbox(spark, sf_dir), feed.update_feed_health, feed.FEED_HEALTH)


def stream_restatement_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return incoming rows that would change a stored close or add a new volume for a stored ticker and date."""
    return _replay(
        Sandbox(spark, sf_dir).restore("staging_bars"),
        feed.raise_restatement_alerts,
        feed.ALERTS,
    )


def _replay(
    sandbox: Sandbox,
    run_stream: Callable[[Mart, DataFrame], None],
    output_layout: TableLayout,
) -> DataFrame:
    for batch_df in _split_by_time(sandbox.snapshot.bar_batches, "received_at"):
        batch_df.write.parquet(sandbox.folder, mode="append")
        run_stream(sandbox.mart, feed.read_feed(sandbox.spark, sandbox.folder))
    return sandbox.mart.read(output_layout)


def _split_by_time(df: DataFrame, time_column: str) -> tuple[DataFrame, DataFrame]:
    min_time, max_time = df.agg(F.min(time_column), F.max(time_column)).first()
    is_first_half = F.col(time_column) <= timestamp_ntz_literal(
        min_time and min_time + (max_time - min_time) / 2
    )
    return df.where(is_first_half), df.where(~is_first_half)

"""Report queries that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tickermart.operators.daily import daily_bars, complete_daily_bars
from tickermart.plans.sandbox import Sandbox
from tickermart.reports import fact, market
from tickermart.reports.dashboard import DASHBOARD, build_dashboard_panels
from tickermart.sources.snapshot import Snapshot


def fact_rollup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the fact table rollup: overall, by year, by month and by ticker within a month."""
    sandbox = Sandbox(spark, sf_dir)
    return (
        sandbox.mart.open(fact.ROLLUP)
        .overwrite(fact.rollup(sandbox.snapshot.weekly_fact))
        .read()
    )


def dashboard_report_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the dashboard panels: headline figures and totals by month, week, ticker and volume band."""
    sandbox = Sandbox(spark, sf_dir)
    return (
        sandbox.mart.open(DASHBOARD)
        .overwrite(build_dashboard_panels(sandbox.snapshot.weekly_fact))
        .read()
    )


def fact_week_over_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ticker's mean close per week key and its relative change from the previous key."""
    return fact.compute_week_over_week(Snapshot(spark, sf_dir).weekly_fact)


def fact_top_volume_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each month's top ten tickers by volume."""
    return fact.get_volume_leaders(Snapshot(spark, sf_dir).weekly_fact)


def weekly_and_monthly_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly and monthly candles for every ticker."""
    return market.resample_candles(
        complete_daily_bars(Snapshot(spark, sf_dir).staging_bars)
    )


def weekly_top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each week's top ten gainers and losers."""
    return market.get_top_movers(Snapshot(spark, sf_dir).staging_bars)


def market_index_and_breadth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an equal-weighted index with daily counts of advancing and declining tickers."""
    return market.compute_index_and_breadth(
        daily_bars(Snapshot(spark, sf_dir).staging_bars)
    )

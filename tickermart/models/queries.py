"""Queries that train and apply each model on a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickermart.models.anomalies import rank_anomalous_bars
from tickermart.models.forecasts import forecast_volatility, forecast_volume
from tickermart.models.imputation import impute_prices
from tickermart.models.segments import assign_segments
from tickermart.operators.daily import daily_bars, complete_daily_bars
from tickermart.sources.snapshot import Snapshot


def forecast_daily_volume(
    spark: SparkSession, sf_dir: str, test_from: date = date(2015, 10, 1)
) -> DataFrame:
    """Return next-day volume forecasts per ticker, with actual values and a naive baseline."""
    return forecast_volume(daily_bars(Snapshot(spark, sf_dir).staging_bars), test_from)


def forecast_weekly_volatility(
    spark: SparkSession, sf_dir: str, test_from: date = date(2015, 10, 5)
) -> DataFrame:
    """Return next-week volatility forecasts per ticker, with actual values and a naive baseline."""
    return forecast_volatility(
        complete_daily_bars(Snapshot(spark, sf_dir).staging_bars), test_from
    )


def impute_missing_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute open, high and low for close-only bars and for the holdout set (the 15th of each month)."""
    return impute_prices(complete_daily_bars(Snapshot(spark, sf_dir).staging_bars))


def segment_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ticker's volatility, volume and price level, and assign it to one of five segments."""
    return assign_segments(daily_bars(Snapshot(spark, sf_dir).staging_bars))


def score_unusual_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank pending bars for review by anomaly score."""
    snapshot = Snapshot(spark, sf_dir)
    return rank_anomalous_bars(snapshot.bar_batches, snapshot.staging_bars)

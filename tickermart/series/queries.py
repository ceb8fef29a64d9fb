"""Price series analytics queries that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tickermart.operators.daily import (
    daily_bars,
    daily_bars_by_ticker,
    complete_daily_bars,
)
from tickermart.series import backtest, continuity, risk, signals
from tickermart.sources.snapshot import Snapshot


def filled_daily_closes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ticker's daily closes, forward-filled over missing market days."""
    return continuity.fill_market_days(Snapshot(spark, sf_dir).staging_bars)


def split_adjusted_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily bars adjusted for detected stock splits."""
    return continuity.adjust_for_splits(
        complete_daily_bars(Snapshot(spark, sf_dir).staging_bars)
    )


def daily_returns_and_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily returns and their annualised 20-bar rolling volatility."""
    return risk.compute_rolling_volatility(
        daily_bars(Snapshot(spark, sf_dir).staging_bars)
    )


def max_drawdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date."""
    return risk.compute_max_drawdown(daily_bars(Snapshot(spark, sf_dir).staging_bars))


def ticker_beta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ticker's market beta."""
    return risk.compute_market_beta(daily_bars(Snapshot(spark, sf_dir).staging_bars))


def outlier_free_return_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ticker's mean return and volatility, excluding outliers such as bad ticks and splits."""
    return risk.compute_trimmed_return_stats(
        daily_bars(Snapshot(spark, sf_dir).staging_bars)
    )


def moving_average_crossovers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the days on which a ticker's 20-day moving average crosses its 50-day moving average."""
    return signals.find_crossovers(daily_bars(Snapshot(spark, sf_dir).staging_bars))


def year_high_low_breakouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the days on which a ticker closes at a new 52-week high or low."""
    return signals.find_breakouts(
        daily_bars_by_ticker(Snapshot(spark, sf_dir).staging_bars)
    )


def volume_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the days on which a ticker's volume exceeds three times its trailing median."""
    return signals.find_volume_spikes(daily_bars(Snapshot(spark, sf_dir).staging_bars))


def exponential_price_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ticker's exponential moving averages, MACD and signal line."""
    return signals.compute_macd(daily_bars(Snapshot(spark, sf_dir).staging_bars))


def backtest_momentum_portfolios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly return, turnover and growth for five portfolios ranked by past split-adjusted return."""
    return backtest.build_momentum_portfolios(split_adjusted_prices(spark, sf_dir))

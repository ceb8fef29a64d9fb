"""Ticker relationship queries that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tickermart.operators.daily import daily_bars
from tickermart.relations.factor import compute_factor_exposures
from tickermart.relations.renames import find_renamed_ticker_groups
from tickermart.relations.similarity import (
    find_comoving_groups,
    find_approx_similar_pairs,
)
from tickermart.relations.vectors import build_return_vectors
from tickermart.sources.snapshot import Snapshot


def renamed_ticker_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find securities stored under multiple ticker names."""
    return find_renamed_ticker_groups(Snapshot(spark, sf_dir).staging_bars)


def comoving_ticker_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group tickers that are connected, directly or transitively, by highly similar returns."""
    return find_comoving_groups(
        build_return_vectors(daily_bars(Snapshot(spark, sf_dir).staging_bars))
    )


def approx_similar_ticker_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ticker pairs with highly similar daily returns. The search is approximate and may miss a few pairs."""
    return find_approx_similar_pairs(
        build_return_vectors(daily_bars(Snapshot(spark, sf_dir).staging_bars))
    )


def leading_return_factor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ticker's exposure to the leading common factor in returns."""
    return compute_factor_exposures(
        build_return_vectors(daily_bars(Snapshot(spark, sf_dir).staging_bars))
    )

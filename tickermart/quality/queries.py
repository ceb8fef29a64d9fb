"""Entry points for running the data quality checks against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tickermart.operators.daily import daily_bars
from tickermart.plans.sandbox import Sandbox
from tickermart.quality import coverage, deliveries, reconciliation, stored_bars
from tickermart.sources.snapshot import Snapshot


def infer_file_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the columns and inferred types of each incoming file."""
    return deliveries.infer_schemas(
        spark, Sandbox(spark, sf_dir).restore("arriving_files").folder
    )


def file_load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines in each incoming file by expected load outcome."""
    sandbox = Sandbox(spark, sf_dir).restore("arriving_files")
    return deliveries.audit_files(sandbox.folder, sandbox.snapshot.staging_bars)


def merge_conflict_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicate keys within each pending batch."""
    snapshot = Snapshot(spark, sf_dir)
    return deliveries.find_duplicate_keys(snapshot.bar_batches, snapshot.staging_bars)


def reconcile_folder_with_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report differences between the landing folder and staging per ticker."""
    sandbox = Sandbox(spark, sf_dir).restore("landing_files")
    return reconciliation.compare_folder(sandbox.folder, sandbox.snapshot.staging_bars)


def reconcile_fact_with_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report differences between the fact table and staging per ticker."""
    snapshot = Snapshot(spark, sf_dir)
    return reconciliation.compare_fact(snapshot.weekly_fact, snapshot.staging_bars)


def staging_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each staging column by year: null, NaN and distinct counts, and value range."""
    return stored_bars.profile_columns(Snapshot(spark, sf_dir).staging_bars)


def price_rule_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find staging bars with missing or invalid values."""
    return stored_bars.find_rule_violations(Snapshot(spark, sf_dir).staging_bars)


def missing_trading_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ranges of trading days missing from each ticker's history."""
    return stored_bars.find_gaps(Snapshot(spark, sf_dir).staging_bars)


def stale_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find tickers whose latest row is at least five trading days old."""
    return stored_bars.find_inactive_tickers(Snapshot(spark, sf_dir).staging_bars)


def slipped_decimal_closes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return close prices with a misplaced decimal point, along with their corrected values."""
    return stored_bars.find_decimal_shift_errors(Snapshot(spark, sf_dir).staging_bars)


def ticker_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ticker names that differ from another only in case or spacing."""
    return stored_bars.find_ticker_name_variants(Snapshot(spark, sf_dir).staging_bars)


def frozen_price_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of three or more days with the same close and volume."""
    return stored_bars.find_stale_price_runs(
        daily_bars(Snapshot(spark, sf_dir).staging_bars)
    )


def approx_volume_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 volumes per week key."""
    return coverage.estimate_volume_quantiles(Snapshot(spark, sf_dir).staging_bars)


def approx_distinct_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct counts of tickers, ticker-days and merge keys per period."""
    return coverage.estimate_distinct_keys(Snapshot(spark, sf_dir).staging_bars)


def approx_heavy_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find tickers that account for at least one percent of a year's rows."""
    return coverage.find_heavy_hitter_tickers(Snapshot(spark, sf_dir).staging_bars)

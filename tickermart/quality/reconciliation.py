"""Reconcile the landing folder, the staging table and the fact table.

Each comparison unions its two inputs and groups by key. This needs one shuffle and no sort, and partial
aggregation collapses duplicate keys before the shuffle.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.functions.keys import all_not_null
from tickermart.functions.numbers import all_rows_equal, finite_or_null
from tickermart.operators.daily import replace_nan_prices
from tickermart.operators.lines import parse_bars
from tickermart.operators.weekly_means import add_fact_key
from tickermart.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    CUTOFF_DATE,
    FACT_KEY,
    MEANS,
    PRICES,
)
from tickermart.scratch import checkpoint
from tickermart.sources.folder import PRICE_FILE_PATTERN, folder_lines


def compare_folder(
    folder: str, staging_df: DataFrame, pattern: str = PRICE_FILE_PATTERN
) -> DataFrame:
    """Compare a folder's price files with staging, skipping malformed lines; see `compare_bars`."""
    with folder_lines(staging_df.sparkSession, folder, pattern) as lines_df:
        source_df = checkpoint(parse_bars(lines_df).select(*BAR_COLUMNS, "damaged"))
    return compare_bars(source_df.where("NOT damaged"), staging_df)


def compare_bars(source_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Count, per ticker, keys found on only one side and shared keys with matching or mismatched prices."""
    combined_df = source_df.selectExpr(*BAR_COLUMNS, "false AS stored").union(
        staging_df.selectExpr(*BAR_COLUMNS, "true")
    )
    return (
        replace_nan_prices(combined_df.where(all_not_null(BAR_KEY)))
        .groupBy(*BAR_KEY)
        .agg(
            F.expr("bool_or(NOT stored) AS in_folder"),
            F.expr("bool_or(stored) AS in_staging"),
            all_rows_equal(PRICES).alias("agree"),
        )
        .groupBy("name")
        .agg(
            F.expr("count_if(NOT in_staging) AS n_folder_only"),
            F.expr("count_if(NOT in_folder) AS n_staging_only"),
            F.expr("count_if(in_folder AND in_staging AND agree) AS n_same"),
            F.expr("count_if(in_folder AND in_staging AND NOT agree) AS n_different"),
        )
    )


def compare_fact(
    fact_df: DataFrame, staging_df: DataFrame, since: date = CUTOFF_DATE
) -> DataFrame:
    """Return per-ticker counts of missing, orphaned and shared fact keys, and the largest absolute error in a mean."""
    expected_df = add_fact_key(staging_df, since).select(
        *FACT_KEY,
        F.lit(False).alias("stored"),
        *(
            finite_or_null(price_col).alias(mean_col)
            for mean_col, price_col in MEANS.items()
        ),
    )
    actual_df = fact_df.select(
        *FACT_KEY, F.lit(True), *(finite_or_null(mean_col) for mean_col in MEANS)
    )
    difference_exprs = (
        f"abs(avg(if(stored, NULL, {mean_col})) - max(if(stored, {mean_col}, NULL)))"
        for mean_col in MEANS
    )
    return (
        expected_df.union(actual_df)
        .groupBy(*FACT_KEY)
        .agg(
            F.expr("bool_or(NOT stored) AS in_staging"),
            F.expr("bool_or(stored) AS in_fact"),
            F.expr(f"greatest({', '.join(difference_exprs)}) AS difference"),
        )
        .groupBy("name")
        .agg(
            F.expr("count_if(NOT in_fact) AS n_missing"),
            F.expr("count_if(NOT in_staging) AS n_orphaned"),
            F.expr("count_if(in_fact AND in_staging) AS n_shared"),
            F.expr("max(difference) AS max_difference"),
        )
    )

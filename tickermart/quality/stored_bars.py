"""Data quality checks on staging bars: column profiling, rule violations, gaps and stale prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickermart.functions.calendar import is_weekday
from tickermart.functions.keys import all_not_null
from tickermart.functions.numbers import finite_or_null
from tickermart.operators.daily import TICKER_DAY_KEY, ticker_date_window, lag_by_date
from tickermart.operators.keyed import join_aggregate
from tickermart.schemas import BAR_COLUMNS, PRICES, STAGING

# Maps each rule to its violation condition. The `f` struct holds the prices, with non-finite values set to null.
RULES = {
    "null_key": "date IS NULL OR volume IS NULL OR name IS NULL",
    "missing_price": "f.open IS NULL OR f.high IS NULL OR f.low IS NULL OR f.close IS NULL",
    "non_positive_price": "least(f.open, f.high, f.low, f.close) <= 0",
    "low_above_high": "f.low > f.high",
    "outside_range": "least(f.open, f.close) < f.low OR greatest(f.open, f.close) > f.high",
    "negative_volume": "volume < 0",
    "weekend": "weekday(date) >= 5",
}


def profile_columns(staging_df: DataFrame) -> DataFrame:
    """Profile each column by calendar year: row, null, NaN and distinct counts, and the finite min and max."""
    # Unpivot with one field per data type, so all columns share a single shuffle and values keep their types.
    field_types = sorted(set(STAGING.types.values()))

    def build_struct_sql(index: int, column: str, data_type: str) -> str:
        fields = (
            f"cast({column if dtype == data_type else 'NULL'} AS {dtype}) AS as_{dtype}"
            for dtype in field_types
        )
        return f"struct({index} AS index, {column} IS NULL AS is_null, {', '.join(fields)})"

    structs_sql = ", ".join(
        build_struct_sql(index, *column)
        for index, column in enumerate(STAGING.types.items())
    )
    unpivoted_df = staging_df.selectExpr(
        "year(date) AS year", f"inline(array({structs_sql}))"
    )
    return (
        unpivoted_df.groupBy(unpivoted_df.columns)
        .agg(F.count("*").alias("n"))
        .withColumn(
            "number", F.coalesce(finite_or_null("as_double"), F.col("as_bigint"))
        )
        .groupBy("year", F.get(F.lit(STAGING.columns), "index").alias("column_name"))
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(is_null, n, 0)) AS n_null"),
            F.expr("sum(if(isnan(as_double), n, 0)) AS n_nan"),
            F.expr("count_if(NOT is_null AND NOT isnan(as_double)) AS n_distinct"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
        )
    )


def find_rule_violations(bars_df: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule (see `RULES`)."""
    checks_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in RULES.items()
    )
    return (
        bars_df.withColumn(
            "f", F.struct(*(finite_or_null(price).alias(price) for price in PRICES))
        )
        .where(" OR ".join(RULES.values()))
        .selectExpr(f"explode(array({checks_sql})) AS rule", *BAR_COLUMNS)
        .where("rule IS NOT NULL")
    )


def find_decimal_shift_errors(bars_df: DataFrame) -> DataFrame:
    """Find bars whose close is outside the low-high range but falls within it after a decimal shift.

    `places` is the number of places to shift the decimal point right, and `repaired_close` is the corrected close.
    """
    return (
        bars_df.where(
            "close > 0 AND low > 0 AND high >= low AND high + close < double('inf')"
        )
        .where("close NOT BETWEEN low AND high")
        .selectExpr(
            *BAR_COLUMNS,
            "int(rint((log10(low) + log10(high)) / 2 - log10(close))) AS places",
        )
        .withColumn("repaired_close", F.expr("round(close * pow(10, places), 8)"))
        .where("repaired_close BETWEEN low AND high")
    )


def find_ticker_name_variants(bars_df: DataFrame) -> DataFrame:
    """Find ticker names that differ from a more frequent name only in case or leading/trailing spaces.

    The mart treats them as distinct, but a database with a case- or space-insensitive collation would merge them.
    """
    name_counts_df = (
        bars_df.where("name IS NOT NULL")
        .groupBy("name")
        .agg(F.count("*").alias("n_rows"))
    )
    name_counts_df = name_counts_df.withColumn("folded", F.upper(F.trim("name")))
    canonical_df = name_counts_df.groupBy("folded").agg(
        F.expr("min(struct(-n_rows, name, n_rows)) AS usual")
    )
    return (
        join_aggregate(name_counts_df, canonical_df, ["folded"], "inner")
        .where("name <> usual.name")
        .selectExpr(
            "name", "n_rows", "usual.name AS usual_name", "usual.n_rows AS usual_rows"
        )
    )


def find_gaps(bars_df: DataFrame) -> DataFrame:
    """Find runs of missing trading days within each ticker's history.

    Gaps are detected as jumps in the trading day number, so the missing dates are never materialized.
    """
    ticker_days_df = _get_weekday_rows(bars_df)
    return (
        ticker_days_df.distinct()
        .join(_build_market_calendar(ticker_days_df), "date")
        .select(
            "name",
            lag_by_date("day_after").alias("first_missing"),
            F.col("day_before").alias("last_missing"),
            (F.col("day_no") - lag_by_date("day_no") - 1)
            .cast("bigint")
            .alias("n_days"),
        )
        .where("n_days > 0")
    )


def find_inactive_tickers(bars_df: DataFrame, min_days: int = 5) -> DataFrame:
    """Find tickers with no rows in the last `min_days` trading days: delisted, renamed or dropped from the feed."""
    ticker_days_df = _get_weekday_rows(bars_df)
    return (
        ticker_days_df.groupBy("name")
        .agg(F.max("date").alias("date"))
        .join(_build_market_calendar(ticker_days_df), "date")
        .selectExpr(
            "name", "date AS last_date", "bigint(last_day_no - day_no) AS n_days"
        )
        .where(F.col("n_days") >= min_days)
    )


def find_stale_price_runs(daily_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each ticker's runs of at least `min_days` consecutive daily bars with the same close and volume."""
    is_unchanged = (F.col("close") == lag_by_date("close")) & (
        F.col("volume") == lag_by_date("volume")
    )
    return (
        daily_df.withColumn(
            "run_start", F.when(is_unchanged, None).otherwise(F.col("date"))
        )
        .withColumn("first_date", F.max("run_start").over(ticker_date_window()))
        .where("run_start IS NULL")
        .groupBy("name", "first_date", "close", "volume")
        .agg(F.expr("max(date) AS last_date"), F.expr("count(*) + 1 AS n_days"))
        .where(F.col("n_days") >= min_days)
        .select("name", "first_date", "last_date", "n_days", "close", "volume")
    )


def _get_weekday_rows(bars_df: DataFrame) -> DataFrame:
    return bars_df.where(all_not_null(TICKER_DAY_KEY) & is_weekday()).select(
        *TICKER_DAY_KEY
    )


def _build_market_calendar(ticker_days_df: DataFrame) -> DataFrame:
    """Build a calendar of the weekdays on which any ticker has a row, with day numbers and previous/next dates.

    It has at most one row per date, so an unpartitioned window and a broadcast are safe at any data volume.
    """
    window = Window.orderBy("date")
    columns = {
        "day_no": F.row_number().over(window),
        "last_day_no": F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        "day_before": F.lag("date").over(window),
        "day_after": F.lead("date").over(window),
    }
    return F.broadcast(ticker_days_df.select("date").distinct().withColumns(columns))

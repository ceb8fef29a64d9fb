"""Weekly mean price aggregations for the fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickermart.functions.calendar import year_week
from tickermart.functions.keys import all_not_null
from tickermart.functions.numbers import nan_to_null
from tickermart.schemas import BAR_COLUMNS, BAR_KEY, CUTOFF_DATE, FACT_KEY, MEANS


def filter_since(bars: DataFrame, since: date) -> DataFrame:
    """Return the bars dated on or after `since`. Bars with a null date are dropped."""
    return bars.where(f"date >= DATE '{since.isoformat()}'")


def add_calendar_columns(bars: DataFrame, since: date = CUTOFF_DATE) -> DataFrame:
    """Filter to bars on or after the cutoff and add the calendar year, month, ISO week and week key."""
    calendar_columns = {
        "year": F.year("date"),
        "month": F.month("date"),
        "week": F.weekofyear("date"),
        "year_week": year_week(),
    }
    return filter_since(bars, since).select(*BAR_COLUMNS).withColumns(calendar_columns)


def add_fact_key(bars: DataFrame, since: date = CUTOFF_DATE) -> DataFrame:
    """Filter to bars eligible for the fact table, add the week key and cast volume to string."""
    eligible_bars = filter_since(bars, since).where(all_not_null(BAR_KEY))
    return eligible_bars.withColumns(
        {"year_week": year_week(), "volume": F.col("volume").cast("string")}
    )


def build_mean_price_aggs() -> list[Column]:
    """Build the four mean price aggregates. Each ignores null and NaN, and is null if no values remain."""
    return [F.avg(nan_to_null(price)).alias(mean) for mean, price in MEANS.items()]


def compute_means_by_volume(bars: DataFrame, since: date = CUTOFF_DATE) -> DataFrame:
    """Compute the fact table rows: mean prices per week key, ticker and volume.

    Days are grouped together only if their volumes are equal, so there is almost one row per bar.
    """
    return add_fact_key(bars, since).groupBy(*FACT_KEY).agg(*build_mean_price_aggs())


def compute_means_by_ticker(bars: DataFrame, since: date = CUTOFF_DATE) -> DataFrame:
    """Compute mean prices, row count and distinct day count per week key and ticker, regardless of volume."""
    # Dates within a week key have distinct weekdays, so a 7-bit mask counts them without a second shuffle.
    n_days = F.expr("bigint(bit_count(bit_or(shiftleft(1, weekday(date))))) AS n_days")
    return (
        filter_since(bars, since)
        .where("name IS NOT NULL")
        .groupBy(year_week().alias("year_week"), "name")
        .agg(*build_mean_price_aggs(), F.count("*").alias("n_rows"), n_days)
    )

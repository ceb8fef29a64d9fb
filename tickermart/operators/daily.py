"""Build the deduplicated daily bars and returns that all price series are based on.

Staging may contain any number of rows per ticker, even for a single day. These are first deduplicated with
an aggregation, which distributes the work across all tasks. Each ticker then has at most one row per
calendar day, which bounds the size of per-ticker windows and arrays.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickermart.functions.numbers import clip, finite_or_null, nan_to_null
from tickermart.operators.keyed import get_max_row_per_key
from tickermart.operators.sizing import tasks_for
from tickermart.schemas import PRICES

TICKER_DAY_KEY = ("name", "date")

# Clip log returns to this bound so that stock splits and misplaced decimal points do not dominate statistics.
RETURN_BOUND = 0.1


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("name").orderBy("date")


def lag_by_date(column: str | Column) -> Column:
    """Return the column's value from the ticker's previous row, regardless of date gaps."""
    return F.lag(column).over(ticker_date_window())


def replace_nan_prices(bars: DataFrame) -> DataFrame:
    return bars.withColumns({price: nan_to_null(price) for price in PRICES})


def filter_valid_rows(bars: DataFrame) -> DataFrame:
    """Keep rows with a non-null ticker and date, a non-negative volume and a finite, positive close."""
    return bars.where(
        "name IS NOT NULL AND date IS NOT NULL AND volume >= 0 AND close > 0 AND close < double('inf')"
    )


def daily_bars(bars: DataFrame, extra_prices: Sequence[str] = ()) -> DataFrame:
    """Deduplicate valid bars by ticker and date, keeping the row with the highest volume, then close.

    The output has name, date, volume and close columns, plus any `extra_prices`.

    Args:
        extra_prices: Additional price columns to keep, in tiebreaker order. Non-finite values become null.
    """
    valid_bars = filter_valid_rows(bars).withColumns(
        {price: finite_or_null(price) for price in extra_prices}
    )
    return get_max_row_per_key(
        valid_bars, TICKER_DAY_KEY, ("volume", "close", *extra_prices)
    )


def daily_bars_by_ticker(bars: DataFrame) -> DataFrame:
    """Return daily bars repartitioned by ticker, for steps that require multiple sorts.

    The partition count scales with the input, so partition size does not grow with the table.
    """
    return daily_bars(bars).repartition(tasks_for(bars), "name")


def complete_daily_bars(bars: DataFrame) -> DataFrame:
    """Return daily bars with all four OHLC price columns."""
    return daily_bars(bars, ("open", "high", "low"))


def with_returns(daily: DataFrame, bound: float | None = RETURN_BOUND) -> DataFrame:
    """Add `previous_close` and `log_return` (clipped unless `bound` is None). Both are null on a ticker's first bar."""
    log_return = F.expr("ln(close / previous_close)")
    lagged = daily.withColumn("previous_close", lag_by_date("close"))
    return lagged.withColumn(
        "log_return", log_return if bound is None else clip(log_return, bound)
    )


def daily_returns(daily: DataFrame, bound: float | None = RETURN_BOUND) -> DataFrame:
    """Apply `with_returns` and drop each ticker's first bar."""
    return with_returns(daily, bound).where("previous_close IS NOT NULL")

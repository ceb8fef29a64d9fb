"""Represent each ticker's returns as a sparse vector indexed by day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.operators.daily import daily_returns
from tickermart.operators.pinning import Pinned, pin


def build_return_vectors(daily_df: DataFrame, min_returns: int = 60) -> Pinned:
    """Build one vector of clipped returns per ticker: name, days (since the Unix epoch) and returns.

    Tickers with fewer than `min_returns` returns, or with only zero returns, are excluded.
    """
    return pin(
        daily_returns(daily_df)
        .groupBy("name")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(unix_date(date) AS day, log_return))) AS series"
            )
        )
        .selectExpr("name", "series.day AS days", "series.log_return AS returns")
        .where(
            f"size(days) >= {min_returns} AND (array_min(returns) < 0 OR array_max(returns) > 0)"
        )
    )

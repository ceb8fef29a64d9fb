"""Momentum backtest that assigns tickers to monthly portfolios by past return."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickermart.operators.pinning import pin
from tickermart.operators.slices import add_global_rank

NUM_PORTFOLIOS = 5


def build_momentum_portfolios(
    daily_df: DataFrame, lookback_months: int = 7, skip_months: int = 2
) -> DataFrame:
    """Compute n_tickers, n_entered, mean_return and cumulative growth per month and quintile.

    Momentum is the close `skip_months` earlier divided by the close `lookback_months` earlier. Tickers are
    ranked by momentum, with ties broken by name; quintile 1 has the lowest momentum. `n_entered` counts the
    tickers that were not in the quintile the previous month.

    Each holding is bought at the previous month's close and returns 0 if it has no close in the holding
    month. The monthly close is the last close that falls within its daily low-high range.

    Args:
        daily_df: Complete daily bars, adjusted for splits.
    """
    monthly_closes = pin(
        daily_df.where("(close < low OR close > high) IS NOT TRUE")
        .groupBy("name", F.expr("year(date) * 12 + month(date) - 1 AS month_no"))
        .agg(F.max_by("close", "date").alias("close")),
        last_month=F.max("month_no"),
    )
    momentum_df = monthly_closes.rows.select(
        "name",
        F.expr("month_no + 1 AS held_in"),
        F.round(
            _get_close_at_month_offset(1 - skip_months)
            / _get_close_at_month_offset(1 - lookback_months),
            9,
        ).alias("momentum"),
        F.zeroifnull(_get_close_at_month_offset(1) / F.col("close") - 1).alias("gain"),
    )
    holdings_df = _assign_quintiles(
        momentum_df.where(
            F.isnotnull("momentum")
            & (F.col("held_in") <= monthly_closes.metrics["last_month"])
        )
    )
    previous_holding = F.lag(F.struct("held_in", "quintile")).over(
        Window.partitionBy("name").orderBy("held_in")
    )
    return (
        holdings_df.withColumn("last", previous_holding)
        .groupBy(
            F.expr("make_date(held_in div 12, held_in % 12 + 1, 1) AS month"),
            "quintile",
        )
        .agg(
            F.expr("count(*) AS n_tickers"),
            F.expr(
                "count(*) - count_if(last.held_in = held_in - 1 AND last.quintile = quintile) AS n_entered"
            ),
            F.expr("avg(gain) AS mean_return"),
        )
        .withColumn(
            "growth",
            F.product(1 + F.col("mean_return")).over(
                Window.partitionBy("quintile").orderBy("month")
            ),
        )
    )


def _get_close_at_month_offset(offset: int) -> Column:
    return F.max("close").over(
        Window.partitionBy("name").orderBy("month_no").rangeBetween(offset, offset)
    )


def _assign_quintiles(momentum_df: DataFrame) -> DataFrame:
    """Assign monthly quintiles using a distributed rank, as a month may be too large for one window partition."""
    ranked_df = add_global_rank(momentum_df, ["held_in", "momentum", "name"], "rank")
    # Small enough to broadcast: one row per calendar month.
    month_stats_df = F.broadcast(
        ranked_df.groupBy("held_in").agg(
            F.min("rank").alias("first"), F.count("*").alias("n")
        )
    )
    quintile = F.expr(f"int(1 + {NUM_PORTFOLIOS} * (rank - first) div n)")
    return ranked_df.join(month_stats_df, "held_in").withColumn("quintile", quintile)

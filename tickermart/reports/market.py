"""Market reports built from staging bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickermart.functions.calendar import week_start
from tickermart.operators.daily import daily_returns, filter_valid_rows
from tickermart.operators.keyed import get_max_row_per_key, get_top_n_per_key

INDEX_BASE = 100


def resample_candles(daily_df: DataFrame) -> DataFrame:
    """Resample full daily bars to 'week' (starting Monday) and 'month' candles, with a volume-weighted close."""
    return (
        daily_df.withColumn("period", F.explode(F.lit(["week", "month"])))
        .groupBy("name", "period", F.expr("trunc(date, period) AS period_start"))
        .agg(
            F.expr("min_by(open, if(open IS NULL, NULL, date)) AS open"),
            F.expr("max(high) AS high"),
            F.expr("min(low) AS low"),
            F.expr("max_by(close, date) AS close"),
            F.expr("sum(volume) AS volume"),
            F.expr("count(*) AS n_days"),
            F.expr("try_divide(sum(close * volume), sum(volume)) AS vwap"),
        )
    )


def get_top_movers(bars_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's `top_n` gainers and losers by close-to-close return from the previous week."""
    # A week's last daily bar is its max row by (date, volume, close), so skip daily deduplication and its shuffle.
    weekly_df = get_max_row_per_key(
        filter_valid_rows(bars_df).withColumn("week_start", week_start()),
        ["name", "week_start"],
        ["date", "volume", "close"],
    )
    week_window = Window.partitionBy("name").orderBy("week_start")
    returns_df = (
        weekly_df.withColumn(
            "before", F.lag(F.struct("week_start", "close")).over(week_window)
        )
        .where("datediff(week_start, before.week_start) = 7")
        .withColumn("week_return", F.expr("close / before.close - 1"))
        .where("week_return <> 0")
        .selectExpr(
            "week_start",
            "if(week_return > 0, 'gain', 'loss') AS side",
            "name",
            "week_return",
        )
    )
    ranked_df = get_top_n_per_key(
        returns_df, ["week_start", "side"], [F.abs("week_return").desc(), "name"], top_n
    )
    return ranked_df.select("week_start", "side", "place", "name", "week_return")


def compute_index_and_breadth(daily_df: DataFrame) -> DataFrame:
    """Compute a daily equal-weighted index of clipped returns, with advancing, declining and unchanged counts."""
    # An unpartitioned window is safe here: its input has one row per date, regardless of the ticker count.
    cumulative_window = Window.orderBy("date")
    return (
        daily_returns(daily_df)
        .groupBy("date")
        .agg(
            F.expr("count_if(close > previous_close) AS n_up"),
            F.expr("count_if(close < previous_close) AS n_down"),
            F.expr("count_if(close = previous_close) AS n_flat"),
            F.expr("avg(log_return) AS mean_return"),
        )
        .withColumn(
            "index_level",
            INDEX_BASE * F.exp(F.sum("mean_return").over(cumulative_window)),
        )
    )

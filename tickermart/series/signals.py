"""Technical indicators and signals: moving average crossovers, breakouts, volume spikes and MACD."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tickermart.operators.daily import ticker_date_window

# Relative tolerance for treating moving averages as equal, so rounding errors cannot trigger a crossover.
_EQUALITY_TOLERANCE = 1e-9


def find_crossovers(
    daily_df: DataFrame, fast_period: int = 20, slow_period: int = 50
) -> DataFrame:
    """Find bars where the fast moving average of the close crosses above ('up') or below ('down') the slow one."""
    fast_col = f"mean_{fast_period}"
    slow_col = f"mean_{slow_period}"
    preceding_window = ticker_date_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_df.withColumns(
            {
                "bar_no": F.row_number().over(ticker_date_window()),
                fast_col: F.sum("close").over(
                    ticker_date_window().rowsBetween(1 - fast_period, 0)
                )
                / fast_period,
                slow_col: F.sum("close").over(
                    ticker_date_window().rowsBetween(1 - slow_period, 0)
                )
                / slow_period,
            }
        )
        .where(
            f"bar_no >= {slow_period} AND abs({fast_col} - {slow_col}) > {_EQUALITY_TOLERANCE} * {slow_col}"
        )
        .withColumn("direction", F.expr(f"if({fast_col} > {slow_col}, 'up', 'down')"))
        .withColumn("direction_before", F.last("direction").over(preceding_window))
        .where("direction <> direction_before")
        .select("name", "date", "direction", fast_col, slow_col)
    )


def find_breakouts(daily_df: DataFrame, lookback_days: int = 364) -> DataFrame:
    """Find bars that close above ('high') or below ('low') every close in the prior `lookback_days` calendar days.

    Spark would recompute a sliding window frame for every row. Instead, the history is split into blocks of
    `lookback_days`, so each lookback is a prefix of one block plus a suffix of the previous block, and both
    can use a running min/max. This takes four sorts in one task, so large inputs should come from
    `daily_bars_by_ticker`.
    """
    block_window = (
        Window.partitionBy("name", "block")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    highs = [F.max("close").over(block_window)]
    lows = [F.min("close").over(block_window)]
    for parity in (0, 1):
        # Pair each block of this parity with the previous block, and scan both by descending day offset.
        pair_window = Window.partitionBy(
            "name", F.expr(f"block + pmod(block + {parity}, 2)")
        ).orderBy(F.desc("day"))
        is_later_block = F.expr(f"pmod(block, 2) = {parity}")
        earlier_block_close = F.when(~is_later_block, F.col("close"))
        highs.append(
            F.when(is_later_block, F.max(earlier_block_close).over(pair_window))
        )
        lows.append(
            F.when(is_later_block, F.min(earlier_block_close).over(pair_window))
        )
    return (
        daily_df.withColumn(
            "age", F.datediff("date", F.first("date").over(ticker_date_window()))
        )
        .selectExpr(
            "name",
            "date",
            "close",
            f"age div {lookback_days} AS block",
            f"pmod(age, {lookback_days}) AS day",
        )
        .withColumns({"highest": F.greatest(*highs), "lowest": F.least(*lows)})
        .where("block > 0 AND (close > highest OR close < lowest)")
        .selectExpr(
            "name",
            "date",
            "if(close > highest, 'high', 'low') AS side",
            "close",
            "if(close > highest, highest, lowest) AS previous_extreme",
        )
    )


def find_volume_spikes(
    daily_df: DataFrame, window_size: int = 20, factor: float = 3.0
) -> DataFrame:
    """Find bars whose volume exceeds `factor` times the median of the previous `window_size` bars."""
    median_sql = f"(double(recent[{(window_size - 1) // 2}]) + double(recent[{window_size // 2}])) / 2"
    return (
        daily_df.withColumn(
            "recent",
            F.collect_list("volume").over(
                ticker_date_window().rowsBetween(-window_size, -1)
            ),
        )
        # Pre-filter on the minimum volume, which is cheaper to compute than the median and rules out most bars.
        .where(
            f"size(recent) = {window_size} AND volume > {factor}D * array_min(recent)"
        )
        .withColumn("recent", F.sort_array("recent"))
        .selectExpr("name", "date", "volume", f"{median_sql} AS usual_volume")
        .where(f"usual_volume > 0 AND volume > {factor}D * usual_volume")
        .withColumn("ratio", F.expr("volume / usual_volume"))
    )


def compute_macd(
    daily_df: DataFrame,
    fast_period: int = 12,
    slow_period: int = 26,
    signal_period: int = 9,
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference (`macd`) and its EMA (`signal`).

    An exponential moving average (EMA) is recursive, which window functions cannot express. Each ticker's
    closes are collected into an array, and NumPy steps through the bars, vectorised across a batch of tickers.
    """
    field_names = [f"ema_{fast_period}", f"ema_{slow_period}", "macd", "signal"]

    @F.arrow_udf(
        ArrayType(StructType([StructField(name, DoubleType()) for name in field_names]))
    )
    def compute_macd_lines(closes: pa.Array) -> pa.Array:
        lengths = closes.value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        indices_by_step = [
            offsets[:-1][lengths > step] + step
            for step in range(1, lengths.max(initial=0))
        ]

        def compute_ema(values, span):
            ema = values.copy()
            for indices in indices_by_step:
                ema[indices] = ema[indices - 1] + 2 / (span + 1) * (
                    values[indices] - ema[indices - 1]
                )
            return ema

        fast, slow = (
            compute_ema(closes.flatten().to_numpy(), span)
            for span in (fast_period, slow_period)
        )
        lines = pa.StructArray.from_arrays(
            [fast, slow, fast - slow, compute_ema(fast - slow, signal_period)],
            field_names,
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines)

    return (
        daily_df.groupBy("name")
        .agg(F.expr("sort_array(collect_list(struct(date, close))) AS bars"))
        .select(
            "name",
            F.col("bars.date").alias("date"),
            compute_macd_lines("bars.close").alias("lines"),
        )
        .selectExpr("name", "inline(arrays_zip(date, lines))")
        .select("name", "date", "lines.*")
    )

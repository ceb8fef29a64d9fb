"""Cheap figures on how much staging holds, mostly from sketches of a fixed size that tasks can merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.functions.calendar import year_week
from tickermart.functions.keys import all_not_null
from tickermart.operators.daily import TICKER_DAY_KEY
from tickermart.schemas import BAR_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size errs by less than 0.001 in rank, 99 times in 100.
_KLL_SIZE = 4096
# An HLL sketch of 2 ** 14 registers has a standard error of 0.8 percent.
_HLL_BITS = 14


def estimate_volume_quantiles(bars: DataFrame) -> DataFrame:
    """Per week key the number of rows and the approximate median and tail volumes, each one that occurs."""
    return (
        bars.where(all_not_null(["date", "volume"]))
        .groupBy(year_week().alias("year_week"))
        .agg(
            F.count("*").alias("n_rows"),
            F.kll_sketch_agg_bigint("volume", _KLL_SIZE).alias("sketch"),
        )
        .selectExpr(
            "year_week",
            "n_rows",
            *(
                f"kll_sketch_get_quantile_bigint(sketch, {rank}D) AS {name}"
                for name, rank in QUANTILES.items()
            ),
        )
    )


def estimate_distinct_keys(bars: DataFrame) -> DataFrame:
    """Estimated numbers of tickers, ticker-days and merge keys per month ('yyyy-MM'), year and for 'all'.

    The rows are sketched once, by month; the longer periods are unions of these sketches.
    """
    counted = {
        "n_tickers": ["name"],
        "n_ticker_days": TICKER_DAY_KEY,
        "n_keys": BAR_KEY,
    }
    monthly = (
        bars.where(all_not_null(BAR_KEY))
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(F.xxhash64(*columns), _HLL_BITS).alias(name)
                for name, columns in counted.items()
            ),
        )
    )
    periods = F.expr(
        "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all'))"
    )
    return (
        monthly.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in counted
            ),
        )
    )


def find_heavy_hitter_tickers(bars: DataFrame, min_share: float = 0.01) -> DataFrame:
    """The tickers that hold at least a given share of a year's rows.

    The counts are exact: tasks count before the shuffle, so a sketch would save next to nothing.
    """
    rows = bars.where(all_not_null(TICKER_DAY_KEY)).select(
        F.year("date").alias("year"), "name"
    )
    counts = rows.groupBy("year", "name").agg(F.count("*").alias("n_rows"))
    # One row per calendar year.
    years = counts.groupBy("year").agg(F.sum("n_rows").alias("year_rows"))
    return (
        counts.join(F.broadcast(years), "year")
        .where(F.expr("n_rows / year_rows") >= min_share)
        .select("year", "name", "year_rows", "n_rows")
    )

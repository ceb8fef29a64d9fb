"""Reports on the stored weekly fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickermart.functions.calendar import week_key_order
from tickermart.functions.numbers import finite_or_null
from tickermart.operators.keyed import get_top_n_per_key
from tickermart.schemas import MEANS, TableLayout

TOTALS_SCHEMA = (
    "n_rows bigint, n_tickers bigint, total_volume bigint,"
    " avg_open double, avg_close double, avg_high double, avg_low double"
)
ROLLUP = TableLayout(
    "fact_rollup",
    f"level string, year string, month string, name string, {TOTALS_SCHEMA}",
    sort=("level", "year", "month", "name"),
)


def parse_volume() -> Column:
    """Parse `volume` as a bigint if it is 1 to 15 digits. Other strings, such as '1200.0' or '-1', become null."""
    return F.when(
        F.col("volume").rlike(r"\A[0-9]{1,15}\z"), F.col("volume").try_cast("bigint")
    )


def has_week_key() -> Column:
    """Check whether `year_week` is exactly eight digits."""
    return F.col("year_week").rlike(r"\A[0-9]{8}\z")


def build_subtotal_aggs() -> list[Column]:
    """Build partial aggregates of fact rows for `build_total_aggs` to merge. Means are kept as sums and counts."""
    return [
        F.count("*").alias("n_rows"),
        F.sum(parse_volume()).alias("volume"),
        *(
            F.sum(finite_or_null(mean_col)).alias(f"sum_{price}")
            for mean_col, price in MEANS.items()
        ),
        *(
            F.count(finite_or_null(mean_col)).alias(f"n_{price}")
            for mean_col, price in MEANS.items()
        ),
    ]


def build_total_aggs(ticker_col: str) -> list[Column]:
    """Build the `TOTALS_SCHEMA` aggregates from the output of `build_subtotal_aggs`, weighting fact rows equally."""
    return [
        F.expr("sum(n_rows) AS n_rows"),
        F.expr(f"count(DISTINCT {ticker_col}) AS n_tickers"),
        F.expr("coalesce(sum(volume), 0) AS total_volume"),
        *(
            F.expr(f"try_divide(sum(sum_{price}), sum(n_{price})) AS avg_{price}")
            for price in MEANS.values()
        ),
    ]


def rollup(fact_df: DataFrame) -> DataFrame:
    """Roll up the fact table at four levels: 'ticker' within a month, 'month', 'year' and 'all'.

    Rows are pre-aggregated by ticker and month, so only the subtotals are expanded for each level.
    """
    level = F.expr(
        "elt(bit_count(grouping_id()) + 1, 'ticker', 'month', 'year', 'all') AS level"
    )
    return (
        fact_df.groupBy(
            F.expr("left(year_week, 4) AS year"),
            F.expr("substr(year_week, 5, 2) AS month"),
            "name",
        )
        .agg(*build_subtotal_aggs())
        .withColumn("ticker", F.col("name"))
        .rollup("year", "month", "name")
        .agg(level, *build_total_aggs("ticker"))
        .select(*ROLLUP.columns)
    )


def compute_week_over_week(fact_df: DataFrame) -> DataFrame:
    """Compute each ticker's mean close per week key and its relative change from the chronologically previous key."""
    week_window = Window.partitionBy("name").orderBy(week_key_order())
    return (
        fact_df.where(has_week_key() & (finite_or_null("media_close") > 0))
        .groupBy("name", "year_week")
        .agg(F.avg("media_close").alias("avg_close"))
        .select(
            "*",
            F.lag("year_week").over(week_window).alias("prev_year_week"),
            (F.col("avg_close") / F.lag("avg_close").over(week_window) - 1).alias(
                "change"
            ),
        )
    )


def get_volume_leaders(fact_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` tickers by volume, with their share of the month's total volume."""
    ticker_volumes_df = (
        fact_df.groupBy(F.expr("left(year_week, 6) AS year_month"), "name")
        .agg(F.sum(parse_volume()).alias("total_volume"))
        .where("total_volume > 0")
    )
    month_totals_df = ticker_volumes_df.groupBy("year_month").agg(
        F.expr("sum(double(total_volume)) AS month_volume")
    )
    return (
        get_top_n_per_key(
            ticker_volumes_df, ["year_month"], [F.desc("total_volume"), "name"], top_n
        )
        .join(month_totals_df, "year_month")
        .selectExpr(
            "year_month",
            "place",
            "name",
            "total_volume",
            "total_volume / month_volume AS share",
        )
    )

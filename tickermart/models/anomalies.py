"""Rank incoming bars by anomaly score relative to each ticker's history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickermart.functions.keys import all_not_null
from tickermart.functions.numbers import finite_or_null
from tickermart.operators.daily import (
    RETURN_BOUND,
    TICKER_DAY_KEY,
    ticker_date_window,
    daily_bars,
    filter_valid_rows,
)
from tickermart.operators.keyed import join_aggregate
from tickermart.operators.pinning import Pinned, pin
from tickermart.operators.slices import add_global_rank
from tickermart.schemas import BAR_COLUMNS, PRICES
from tickermart.scratch import checkpoint

# Feature name -> (SQL expression, minimum stddev). Each feature's mean and stddev are estimated per ticker.
FEATURES = {
    "body": ("ln(close) - ln(open)", 0.002),
    "range": ("ln(high) - ln(low)", 0.002),
    "volume": ("ln(volume)", 0.2),
}

# Prior weight, in bars, used to shrink per-ticker statistics toward the market average.
_PRIOR_BARS = 10

# Rule name -> (violation condition, penalty). Violations have no natural magnitude, so each counts as a
# fixed number of standard deviations.
_VALIDATION_RULES = {
    "null_key": ("date IS NULL OR volume IS NULL OR name IS NULL", 8.0),
    "missing_price": ("open + high + low + close IS NULL", 6.0),
    "no_trades": ("volume = 0", 4.0),
    "impossible_value": ("least(open, high, low, close) <= 0 OR volume < 0", 12.0),
    "outside_range": (
        "least(open, close, high) < low OR greatest(open, close) > high",
        8.0,
    ),
}


def rank_anomalous_bars(incoming: DataFrame, staging: DataFrame) -> DataFrame:
    """Return each incoming row with an anomaly `score`, its top contributing `reason` and a 1-based `review_rank`.

    The score is a Euclidean distance in standard deviations. It combines the feature z-scores (see `FEATURES`),
    the deviation from the nearest stored close (`price_level`) and any validation penalties. Typical bars
    score below 3. New tickers are compared against the market baseline.
    """
    stats = _compute_baseline_stats(staging)
    rows = join_aggregate(
        incoming, _find_nearest_closes(incoming, staging), TICKER_DAY_KEY
    ).join(stats.as_join_side(), "name", "left")

    def smoothed_sql(moment: str) -> str:
        market_avg = stats.metrics[moment] or 0.0
        return f"(coalesce(n * {moment}, 0) + {_PRIOR_BARS} * {market_avg!r}D) / (coalesce(n, 0) + {_PRIOR_BARS})"

    def stddev_sql(feature: str) -> str:
        variance = f"{smoothed_sql(f'{feature}_square')} - pow({smoothed_sql(f'{feature}_mean')}, 2)"
        return f"sqrt(greatest({variance}, {FEATURES[feature][1] ** 2!r}D))"

    terms = {
        name: f"({expr} - {smoothed_sql(f'{name}_mean')}) / {stddev_sql(name)}"
        for name, (expr, _) in FEATURES.items()
    }
    # Under a random walk, price changes scale with the square root of elapsed time.
    terms["price_level"] = (
        f"ln(close / nearest.close) / {stddev_sql('body')} / sqrt(1 + abs(datediff(date, nearest.date)))"
    )
    terms |= {
        rule: f"if({condition}, {penalty}D, 0)"
        for rule, (condition, penalty) in _VALIDATION_RULES.items()
    }
    structs = ", ".join(
        f"struct(coalesce(abs({expr}), 0D) AS size, '{name}' AS reason)"
        for name, expr in terms.items()
    )
    scored = (
        rows.withColumn("bar", F.struct("row_id", "batch_no", *BAR_COLUMNS))
        .withColumns({price: finite_or_null(price) for price in PRICES})
        .withColumn("parts", F.expr(f"array({structs})"))
        .selectExpr(
            "bar.*",
            "sqrt(aggregate(parts, 0D, (total, part) -> total + part.size * part.size)) AS score",
            "array_max(parts).reason AS reason",
        )
    )
    return add_global_rank(
        checkpoint(scored), [F.desc("score"), "row_id"], "review_rank"
    )


def _compute_baseline_stats(staging: DataFrame) -> Pinned:
    """Compute the valid row count and the first two moments of each feature per ticker.

    The result's metrics hold the average of each moment across tickers.
    """
    valid_bars = filter_valid_rows(staging).where(
        f"""volume > 0 AND low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
            AND high <= low * exp({3 * RETURN_BOUND})"""
    )
    moments = {f"{feature}_mean": expr for feature, (expr, _) in FEATURES.items()}
    moments |= {
        f"{feature}_square": f"pow({expr}, 2)"
        for feature, (expr, _) in FEATURES.items()
    }
    averages = (F.expr(f"avg({expr}) AS {moment}") for moment, expr in moments.items())
    stats = valid_bars.groupBy("name").agg(F.expr("count(*) AS n"), *averages)
    return pin(stats, **{moment: F.avg(moment) for moment in moments})


def _find_nearest_closes(incoming: DataFrame, staging: DataFrame) -> DataFrame:
    """Find the latest stored close as of each incoming ticker and date, falling back to the earliest later one."""
    stored_closes = daily_bars(staging).selectExpr(
        *TICKER_DAY_KEY, "struct(date, close) AS stored"
    )
    lookup_keys = (
        incoming.where(all_not_null(TICKER_DAY_KEY)).select(*TICKER_DAY_KEY).distinct()
    )
    full_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        stored_closes.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn(
            "nearest",
            F.coalesce(
                F.max("stored").over(ticker_date_window()),
                F.min("stored").over(full_window),
            ),
        )
        .where("stored IS NULL")
        .drop("stored")
    )

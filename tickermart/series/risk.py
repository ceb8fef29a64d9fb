"""Per-ticker risk metrics: volatility, drawdown and market beta."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickermart.operators.daily import ticker_date_window, daily_returns, with_returns

TRADING_DAYS_A_YEAR = 252

# Returns within this tolerance are treated as equal, to allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-15


def compute_rolling_volatility(daily_df: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute each bar's simple and log return, and the annualised rolling standard deviation of log returns."""
    rolling_std = F.stddev_samp("log_return").over(
        ticker_date_window().rowsBetween(1 - window_size, 0)
    )
    volatility = F.when(
        F.row_number().over(ticker_date_window()) > window_size,
        rolling_std * math.sqrt(TRADING_DAYS_A_YEAR),
    )
    return with_returns(daily_df, bound=None).select(
        "name",
        "date",
        "close",
        F.expr("close / previous_close - 1 AS simple_return"),
        "log_return",
        volatility.alias("volatility"),
    )


def compute_max_drawdown(daily_df: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown from closing prices, with its peak, trough and recovery dates."""
    history_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Structs compare field by field, so the minimum is the earliest bar with the largest drawdown.
    drawdown = F.expr(
        "if(close < peak, struct(close / peak - 1 AS change, date, peak), NULL)"
    )
    return (
        daily_df.withColumn("peak", F.max("close").over(ticker_date_window()))
        .withColumn("trough", F.min(drawdown).over(history_window))
        .groupBy("name")
        .agg(
            F.expr("coalesce(-min(trough.change), 0) AS max_drawdown"),
            F.expr("min(if(close = trough.peak, date, NULL)) AS peak_date"),
            F.expr("min(trough.date) AS trough_date"),
            F.expr(
                "min(if(date > trough.date AND close >= trough.peak, date, NULL)) AS recovery_date"
            ),
        )
    )


def compute_market_beta(daily_df: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute each ticker's least-squares beta, alpha and correlation against the equal-weighted market return."""
    returns_df = daily_returns(daily_df).selectExpr("name", "date", "log_return AS own")
    # Small enough to broadcast: at most one row per calendar day.
    market_df = F.broadcast(
        returns_df.groupBy("date").agg(F.avg("own").alias("market"))
    )
    return (
        returns_df.join(market_df, "date")
        .groupBy("name")
        .agg(
            F.expr("count(*) AS n_returns"),
            F.expr("avg(own) AS own_mean"),
            F.expr("avg(market) AS market_mean"),
            F.expr("covar_pop(own, market) AS covariance"),
            F.expr(
                f"if(max(own) - min(own) > {_ROUNDING_TOLERANCE}, var_pop(own), NULL) AS own_variance"
            ),
            F.expr(
                f"if(max(market) - min(market) > {_ROUNDING_TOLERANCE}, var_pop(market), NULL) AS market_variance"
            ),
        )
        .where(F.col("n_returns") >= min_returns)
        .selectExpr(
            "name",
            "n_returns",
            "covariance / market_variance AS beta",
            "own_mean - market_mean * covariance / market_variance AS alpha",
            "covariance / sqrt(own_variance * market_variance) AS correlation",
        )
    )


def compute_trimmed_return_stats(
    daily_df: DataFrame, max_z_score: float = 4.0, min_returns: int = 20
) -> DataFrame:
    """Compute each ticker's mean and standard deviation of log returns after iterative sigma clipping.

    Each iteration removes returns more than `max_z_score` standard deviations from the mean, until no
    outliers remain. The iterations fold over an array of the ticker's returns, so the data is scanned once.
    """
    mean_sql = "aggregate(state.kept, 0D, (total, r) -> total + r) / size(state.kept)"
    std_sql = "sqrt(aggregate(state.kept, 0D, (total, r) -> total + (r - m) * (r - m)) / (size(state.kept) - 1))"
    inliers_sql = f"filter(state.kept, r -> abs(r - m) <= {max_z_score}D * s + 1e-12)"
    # `transform` over a single-element array binds a value to a variable, so it is not recomputed for every return.
    iteration_sql = f"""transform(array({mean_sql}), m -> transform(array({std_sql}), s -> named_struct(
        'kept', {inliers_sql}, 'size_before', size(state.kept), 'rounds', state.rounds + 1, 'mean', m, 'std', s))[0])[0]"""
    initial_state_sql = "named_struct('kept', returns, 'size_before', -1, 'rounds', -1, 'mean', 0D, 'std', 0D)"
    # Every iteration except the last removes a return, so the array length bounds the number of iterations.
    clipping_sql = f"aggregate(returns, {initial_state_sql}, (state, _) -> if(size(state.kept) = state.size_before, state, {iteration_sql}))"
    return (
        daily_returns(daily_df, bound=None)
        .groupBy("name")
        .agg(F.collect_list("log_return").alias("returns"))
        .where(F.size("returns") >= min_returns)
        .withColumn("result", F.expr(clipping_sql))
        .selectExpr(
            "name",
            "result.rounds AS n_rounds",
            "bigint(size(result.kept)) AS n_kept",
            "bigint(size(returns) - size(result.kept)) AS n_removed",
            "result.mean AS mean_return",
            "result.std AS std_return",
        )
    )

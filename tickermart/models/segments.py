"""Cluster tickers into segments by volatility, trading volume and price level."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.operators.daily import with_returns
from tickermart.operators.pinning import pin
from tickermart.session import run_concurrently

FEATURES = ("volatility", "log_volume", "log_close")

# A standard deviation at or below this is rounding error, so the feature is treated as constant.
_ROUNDING_TOLERANCE = 1e-12


def assign_segments(
    daily: DataFrame, n_segments: int = 5, min_returns: int = 20, n_init: int = 3
) -> DataFrame:
    """Return each ticker's features and segment, using k-means on features scaled to unit variance.

    A single run can converge to a poor local optimum, so the lowest-cost model of `n_init` runs is used.
    """
    tickers = pin(
        with_returns(daily)
        .groupBy("name")
        .agg(
            F.expr("count(log_return) AS n_returns"),
            F.expr("stddev_samp(log_return) AS volatility"),
            F.expr("avg(log1p(volume)) AS log_volume"),
            F.expr("avg(ln(close)) AS log_close"),
        )
        .where(F.col("n_returns") >= min_returns)
        .select("name", *FEATURES),
        **{feature: F.stddev_pop(feature) for feature in FEATURES},
    )
    scaled = [
        F.col(name) / stddev
        for name, stddev in tickers.metrics.items()
        if stddev and stddev > _ROUNDING_TOLERANCE
    ]
    if not scaled:
        return tickers.rows.withColumn("segment", F.lit(0))
    features_df = tickers.rows.withColumn("features", array_to_vector(F.array(*scaled)))
    estimators = (
        KMeans(k=n_segments, predictionCol="segment", maxIter=100, tol=0.02, seed=seed)
        for seed in range(n_init)
    )
    models = run_concurrently(
        daily.sparkSession,
        (partial(estimator.fit, features_df) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )

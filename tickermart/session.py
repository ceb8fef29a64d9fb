"""Helpers for configuring and sharing a Spark session. Every job also accepts a user-provided session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    # Adaptive query execution splits skewed and oversized partitions at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression dominates the run time of small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch overflows the default 100-class codegen cache, forcing the next to recompile everything.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "tickermart") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master, memory and partitions are left to the caller."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def get_or_create_session() -> SparkSession:
    """Return the active session, or create one with the recommended settings."""
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor() as pool:
        # Wrap each action separately so every thread gets its own copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def overriding(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> AbstractContextManager:
    """Temporarily apply settings like `overriding`, skipping any the user has already set."""
    return overriding(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )

"""Catalog of snapshot queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("plans", "streaming", "quality", "reports", "series", "relations", "models")


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }


def get_package_queries(
    package: str,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in a package's `queries` module, keyed by name."""
    module = import_module(f"tickermart.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

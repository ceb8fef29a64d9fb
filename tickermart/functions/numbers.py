"""Guards against NaN and infinity, which Spark sorts above all other numbers and propagates through sums."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(column: str) -> Column:
    return F.nanvl(column, F.lit(None))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) < math.inf, F.col(column))


def clip(value: Column, bound: float) -> Column:
    """Clip the value to [-bound, bound], preserving nulls."""
    return F.when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def all_rows_equal(columns: Iterable[str]) -> Column:
    """Return an aggregate that checks whether all rows in a group match on `columns`, using null-safe equality."""
    return F.expr(
        " AND ".join(
            f"(count({c}) = 0 OR count({c}) = count(*) AND min({c}) = max({c}))"
            for c in columns
        )
    )

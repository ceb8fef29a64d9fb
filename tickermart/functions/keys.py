"""Predicates on key columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all given columns are non-null. A join key containing a null never matches."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))

"""Per-key operations that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED_PARTITIONS = 2**30


def get_max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_columns: Sequence[str] = (),
    **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order` values for each key. Nulls sort lowest.

    The result contains `keys`, `order`, `extra_columns` and the named aggregates over all rows of
    the key. Unlike a ranking window, this uses partial aggregation before the shuffle.
    """
    max_struct = F.max(F.struct(*order, *extra_columns)).alias("_greatest")
    aliased_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        df.groupBy(*keys)
        .agg(max_struct, *aliased_aggs)
        .select(*keys, "_greatest.*", *aggregates)
    )


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key in the given order, with their 1-based rank in `place`.

    Spark applies the limit in each task before the shuffle, so a hot key does not overload one task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(F.col("place") <= n)


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to an aggregate with one row per key, allowing skew join optimization to split hot keys.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from a
    shuffle, which an aggregate on the same keys does not. The `coalesce` keeps every partition but
    hides the partitioning from the planner, forcing a separate shuffle of the aggregate.
    """
    return df.join(aggregate_df.coalesce(_UNBOUNDED_PARTITIONS), list(keys), how)

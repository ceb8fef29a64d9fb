"""Ordered operations that scale to groups of any size.

A window processes a whole group in one task. Instead, rows are range-partitioned into slices of similar
size. Windows run within each slice, and one summary row per slice is used to combine the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickermart.scratch import checkpoint


def assign_range_slices(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition by `order` and add the shuffle partition ID as `slice`, which is non-decreasing in that order.

    Range boundaries are sampled, so checkpoint the result, or a DataFrame derived from it, before reuse.
    """
    return df.repartitionByRange(*order).withColumn("slice", F.spark_partition_id())


def add_global_rank(
    df: DataFrame, order: Sequence[str | Column], rank_column: str
) -> DataFrame:
    """Add a global row number starting at 1. The ordering must have no ties."""
    sliced = checkpoint(assign_range_slices(df, order))
    # The unpartitioned window and the broadcast handle only one row per slice.
    row_offset = F.sum("count").over(Window.orderBy("slice")) - F.col("count")
    offsets = (
        sliced.groupBy("slice").count().select("slice", row_offset.alias("_earlier"))
    )
    rank = F.col("_earlier") + F.row_number().over(
        Window.partitionBy("slice").orderBy(*order)
    )
    return (
        sliced.join(F.broadcast(offsets), "slice")
        .withColumn(rank_column, rank)
        .drop("slice", "_earlier")
    )

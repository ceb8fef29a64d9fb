"""Fault injection helpers that simulate commit failures and executor cache loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from tickermart.schemas import TableLayout
from tickermart.sources.table import StoredTable


class SimulatedFailure(Exception):
    pass


@contextmanager
def failing_commits(
    layout: TableLayout, successes: int = 0, after_committing: bool = False
) -> Iterator[list[int]]:
    """Fail commits to tables with this layout after the first `successes`. Yield each attempt's base version."""
    original_commit = StoredTable.commit
    base_versions = []

    def failing_commit(table, *args, **kwargs):
        if table.layout != layout:
            return original_commit(table, *args, **kwargs)
        base_versions.append(table.version)
        if len(base_versions) <= successes:
            return original_commit(table, *args, **kwargs)
        if after_committing:
            original_commit(table, *args, **kwargs)
        raise SimulatedFailure(f"simulated failure at {layout.name}")

    with patch.object(StoredTable, "commit", failing_commit):
        yield base_versions


def drop_cached_blocks(spark: SparkSession) -> int:
    """Evict all cached partitions directly from the block manager, bypassing unpersist, and return their count."""
    spark_package = spark._jvm.org.apache.spark
    block_manager = spark_package.SparkEnv.get().blockManager()
    n_evicted = 0
    for rdd in spark._jsc.sc().getRDDStorageInfo():
        for partition in range(rdd.numPartitions()):
            block_id = spark_package.storage.RDDBlockId(rdd.id(), partition)
            n_evicted += block_manager.getStatus(block_id).isDefined()
            block_manager.removeBlock(block_id, True)
            assert block_manager.getStatus(block_id).isEmpty()
    return n_evicted

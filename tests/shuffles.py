"""Helpers for counting the rows shuffled by a job on stored tables."""

from collections.abc import Callable
from unittest.mock import patch

from tickermart.operators import pinning
from tickermart.sources.table import StoredTable


def count_shuffled_rows(job: Callable[[], object]) -> int:
    """Run a job and sum the shuffle records written for every DataFrame it checkpoints or writes."""
    counts = []
    original_write = StoredTable._write
    original_checkpoint = pinning.checkpoint

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        counts.append(_sum_shuffle_records(df._jdf.queryExecution().executedPlan()))
        return checkpointed_df

    with (
        patch.object(pinning, "checkpoint", checkpoint_and_count),
        patch.object(pinning, "store", checkpoint_and_count),
        patch.object(
            StoredTable,
            "_write",
            lambda table, df, write_id: original_write(
                table, checkpoint_and_count(df), write_id
            ),
        ),
    ):
        job()
    return sum(counts)


def _sum_shuffle_records(node) -> int:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _sum_shuffle_records(node.executedPlan())
    if name.endswith("QueryStage"):
        return _sum_shuffle_records(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    children = node.children()
    return records_written + sum(
        _sum_shuffle_records(children.apply(n)) for n in range(children.size())
    )

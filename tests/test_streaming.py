"""Tests for streaming queries under mid-batch failures, restarts and out-of-order input."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    MONDAY,
    bar,
    make_received_df,
    collect_row_counts,
    make_staging_df,
)
from tests.failing import failing_commits
from tickermart.schemas import STAGING
from tickermart.streaming import feed

YEAR = 365 * 24 * 3600


@pytest.mark.parametrize(
    ("stream", "layout", "columns", "expected"),
    [
        (
            feed.update_live_means,
            feed.LIVE_MEANS,
            ("n_bars", "media_close"),
            [(2, 4.0)],
        ),
        (feed.update_board, feed.BOARD, ("close", "n_rows"), [(5.0, 4)]),
        (
            feed.pass_distinct_bars,
            feed.DISTINCT_BARS,
            ("close",),
            [(1.0,), (3.0,), (5.0,)],
        ),
        (feed.update_feed_health, feed.FEED_HEALTH, ("n_rows", "n_late"), [(4, 4)]),
        (
            feed.raise_restatement_alerts,
            feed.ALERTS,
            ("row_id", "kind"),
            [(2, "new_close"), (3, "new_close")],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restart_processes_rows_exactly_once(
    spark, mart, landing, nothing_is_small, stream, layout, columns, expected
):
    mart.open(STAGING).commit(make_staging_df(spark, [bar(1.0)]))
    folder = str(landing)
    make_received_df(spark, [bar(3.0)], first_id=3).write.parquet(folder, mode="append")
    with failing_commits(layout, after_committing=True), pytest.raises(
        StreamingQueryException
    ):
        stream(mart, feed.read_feed(spark, folder))

    out_of_order_rows = [bar(5.0, date=MONDAY + timedelta(1)), bar(1.0), bar(3.0)]
    make_received_df(spark, out_of_order_rows).write.parquet(folder, mode="append")
    stream(mart, feed.read_feed(spark, folder))
    assert collect_row_counts(mart.read(layout), *columns) == Counter(expected)


@pytest.mark.parametrize(("asked", "expected"), [(None, 8), (3, 3)])
def test_board_uses_requested_state_partitions_and_rewrites_only_changed_buckets(
    spark, mart, landing, asked, expected
):
    names, files = [f"T{i}" for i in range(100)], []
    for first_id, bars in (
        (0, [bar(1.0, name=name) for name in names]),
        (100, [bar(2.0, name="T0")]),
    ):
        make_received_df(spark, bars, first_id).write.parquet(
            str(landing), mode="append"
        )
        feed.update_board(mart, feed.read_feed(spark, str(landing)), asked)
        files.append(set(mart.read(feed.BOARD).inputFiles()))
    assert (len(files[0]), len(files[0] & files[1])) == (
        feed.BOARD.buckets,
        feed.BOARD.buckets - 1,
    )
    assert collect_row_counts(mart.read(feed.BOARD), "name", "close") == Counter(
        (name, 1.0 + (name == "T0")) for name in names
    )
    assert (
        len(list(Path(mart.stream_checkpoint(feed.BOARD.name)).glob("state/0/[0-9]*")))
        == expected
    )

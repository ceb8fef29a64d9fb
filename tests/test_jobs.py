"""Tests for the state that batch jobs persist, especially after rejected input, failures and reruns."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from tests.building import (
    NOW,
    bar,
    make_df,
    make_received_df,
    collect_row_counts,
    make_staging_df,
    write_price_file,
)
from tests.failing import SimulatedFailure, failing_commits
from tickermart.plans import corrections, upkeep
from tickermart.plans.full_run import load_and_refresh
from tickermart.plans.sandbox import Sandbox
from tickermart.schemas import FACT, STAGING
from tickermart.scratch import checkpoint
from tickermart.sources.snapshot import FILES_SCHEMA
from tickermart.sources.table import MARKS_PER_KIND

VALID_LINE = "2016-01-04,1,2,0.5,1.5,10,A"
NULL_KEY_LINE = "2016-01-04,1,2,0.5,1.5,,A"
# Synthetic test data.
MALFORMED_LINE = "2016-01-04,1,2,0.5,oops,10,A"


def test_run_fails_after_two_retries_and_restart_does_not_reload(mart, landing):
    write_price_file(landing, "a.csv", VALID_LINE, NULL_KEY_LINE)
    with failing_commits(FACT) as attempts, pytest.raises(SimulatedFailure):
        load_and_refresh(mart, landing, NOW, run_id="nightly")
    assert len(attempts) == 3
    assert mart.read(FACT).isEmpty()

    load_and_refresh(mart, landing, NOW, run_id="nightly")
    load_and_refresh(mart, landing, NOW, run_id="nightly")
    assert collect_row_counts(mart.read(STAGING), "volume", "created_at") == Counter(
        [(10, None), (None, None)]
    )
    assert collect_row_counts(mart.read(FACT)) == Counter(
        [("20160101", "A", "10", 1.0, 1.5, 2.0, 0.5, None)]
    )


def test_step_that_fails_after_commit_is_not_reapplied(mart, landing):
    write_price_file(landing, "a.csv", VALID_LINE, NULL_KEY_LINE)
    with failing_commits(STAGING, after_committing=True):
        load_and_refresh(mart, landing, NOW, stamp_inserts=True)
    assert collect_row_counts(mart.read(STAGING), "volume", "created_at") == Counter(
        [(10, NOW), (None, NOW)]
    )
    assert collect_row_counts(mart.read(FACT), "volume", "created_at") == Counter(
        [("10", NOW)]
    )


def test_backlog_resumes_after_failure(spark, mart):
    first_batch = [bar(1.0), bar(1.0, volume=None)]
    second_batch = [bar(2.0, batch_no=2)] * 2
    received_df = make_received_df(
        spark, [*first_batch, *second_batch, bar(3.0, batch_no=3, received_at=NOW)]
    )
    with failing_commits(STAGING, successes=2), pytest.raises(SimulatedFailure):
        corrections.merge_backlog(mart, received_df)
    assert corrections.merge_backlog(mart, received_df) == {
        1: "applied",
        2: "refused",
        3: "applied",
    }
    assert collect_row_counts(
        mart.read(STAGING), "volume", "close", "created_at"
    ) == Counter([(10, 3.0, NOW), (None, 1.0, None)])


def test_backlog_skips_load_whose_commit_marker_was_evicted(spark, mart):
    mart.open(STAGING).commit(
        marks={
            f"backlog/{batch_no}": "applied" for batch_no in range(MARKS_PER_KIND + 1)
        }
    )
    received_df = make_received_df(
        spark, [bar(batch_no=batch_no) for batch_no in (0, 1, 999)]
    )
    assert corrections.merge_backlog(mart, received_df) == {
        0: "forgotten",
        1: "applied",
        999: "applied",
    }
    assert collect_row_counts(mart.read(STAGING), "created_at") == Counter([(None,)])


def test_retry_publishes_change_feed_once_and_updates_staging(spark, mart):
    mart.open(STAGING).commit(make_staging_df(spark, [bar(1.0), bar(1.0, name="B")]))
    received_df = make_received_df(
        spark, [bar(9.0), bar(2.0), bar(1.0, name="B"), bar(3.0, name="C")]
    )
    with failing_commits(STAGING), pytest.raises(SimulatedFailure):
        corrections.merge_and_publish_changes(mart, received_df, NOW, "first")
    corrections.merge_and_publish_changes(mart, received_df, NOW, "first")
    feed_counts = collect_row_counts(
        mart.read(corrections.CHANGE_FEED), "name", "action"
    )
    assert feed_counts == Counter(
        [("A", "update"), ("B", "unchanged"), ("C", "insert")]
    )
    staging_counts = collect_row_counts(
        mart.read(STAGING), "name", "close", "created_at"
    )
    assert staging_counts == Counter(
        [("A", 2.0, NOW), ("B", 1.0, NOW), ("C", 3.0, None)]
    )


def test_deduplication_archives_each_removed_row_once(spark, mart, either_size):
    first_df = make_staging_df(spark, [bar(name="B"), bar(name="B", volume=1)])
    second_df = make_staging_df(
        spark, [bar(volume=11), bar(volume=11), bar(9.0), bar(name=None)]
    )
    third_df = make_staging_df(spark, [bar(volume=12), bar(date=None)])
    mart.open(STAGING).commit(first_df)
    upkeep.deduplicate_daily_bars(mart)
    for batch_df in (second_df, third_df):
        mart.open(STAGING).commit(batch_df)
        with failing_commits(STAGING), pytest.raises(SimulatedFailure):
            upkeep.deduplicate_daily_bars(mart)
    assert set(
        collect_row_counts(
            upkeep.deduplicate_daily_bars(mart), "name", "volume", "n_removed"
        )
    ) == {("A", 12, 3), ("B", 10, 0)}
    assert collect_row_counts(upkeep.deduplicate_daily_bars(mart), "n_removed") == {
        (0,): 2
    }
    archived_counts = collect_row_counts(mart.read(upkeep.ARCHIVE), *STAGING.columns)
    assert collect_row_counts(
        mart.read(STAGING)
    ) + archived_counts == collect_row_counts(first_df.union(second_df).union(third_df))


def test_sandbox_rejects_path_traversal_in_snapshot_file_names(spark, tmp_path):
    files_df = make_df(spark, FILES_SCHEMA, [("../escaped.csv", NOW, "")])
    with pytest.raises(Exception, match="not the name of a file"):
        Sandbox(spark, str(tmp_path)).deliver_files(files_df)

"""Tests for shuffle volume when a batch is too large to broadcast but much smaller than the stored tables."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import (
    MONDAY,
    NOW,
    bar,
    make_df,
    make_received_df,
    collect_row_counts,
    make_staging_df,
    write_price_file,
)
from tests.shuffles import count_shuffled_rows
from tickermart.operators.pinning import BROADCAST_SETTING
from tickermart.operators.sieve import split_by_bloom_filter
from tickermart.plans import corrections
from tickermart.plans.full_run import load_and_refresh
from tickermart.plans.sandbox import Sandbox
from tickermart.schemas import FACT, PRICES, STAGING
from tickermart.streaming import feed

N_STORED = 20_000

# 200 bars update an existing row, and another 200 add a new volume for an existing ticker and date.
BATCH = [
    bar(2.0, name=f"T{n}", volume=volume) for n in range(200) for volume in (0, 99)
]
LINES = [f"{MONDAY},2,2,2,2,{row['volume']},{row['name']}" for row in BATCH]

# Bars for a month partition that does not exist yet.
NEW_MONTH_BARS = [bar(3.0, name=f"T{n}", date=date(2016, 2, 1)) for n in range(5000)]


@pytest.fixture
def stocked(spark, mart, configure):
    """Return a mart with 20 days of 1,000 tickers in staging, with one bar per aggregation group."""
    configure({BROADCAST_SETTING: "4000", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    bars_df = spark.range(N_STORED).selectExpr(
        f"date_add(DATE '{MONDAY}', int(id % 20)) AS date",
        *(f"1D AS {price}" for price in PRICES),
        "id % 20 AS volume",
        "concat('T', id div 20) AS name",
        "NULL AS created_at",
    )
    mart.open(STAGING).commit(bars_df)
    return mart


@pytest.mark.parametrize(
    ("max_bytes", "most_passed"), [(10_000, 450), (0, 4001)], ids=["roomy", "overfull"]
)
def test_bloom_filter_split_is_lossless_with_no_false_negatives_across_key_types(
    spark, max_bytes, most_passed
):
    bars_df = make_staging_df(
        spark, [bar(volume=volume) for volume in [None, *range(2000), *range(2000)]]
    )
    keys_df = spark.range(200).selectExpr("int(id) AS volume", "'A' AS name")
    candidates, excluded = (
        collect_row_counts(df, "volume")
        for df in split_by_bloom_filter(bars_df, keys_df, 200, max_bytes)
    )
    assert (
        candidates + excluded == collect_row_counts(bars_df, "volume")
        and not candidates & excluded
    )
    assert (
        all(candidates[volume,] == 2 for volume in range(200))
        and candidates.total() <= most_passed
    )


def test_alerts_do_not_shuffle_unrelated_stored_days(spark, stocked, tmp_path):
    make_received_df(spark, BATCH).write.parquet(feed_dir := str(tmp_path / "feed"))
    stream_df = feed.read_feed(spark, feed_dir)
    assert (
        count_shuffled_rows(lambda: feed.raise_restatement_alerts(stocked, stream_df))
        < N_STORED / 2
    )
    assert collect_row_counts(stocked.read(feed.ALERTS), "kind") == {
        ("new_close",): 200,
        ("new_volume",): 200,
    }


def test_change_feed_does_not_shuffle_unrelated_stored_rows(spark, stocked):
    received_df = make_received_df(spark, BATCH)
    assert (
        count_shuffled_rows(
            lambda: corrections.merge_and_publish_changes(
                stocked, received_df, NOW, "a"
            )
        )
        < N_STORED / 2
    )
    assert collect_row_counts(stocked.read(corrections.CHANGE_FEED), "action") == {
        ("update",): 200,
        ("insert",): 200,
    }


def test_backlog_does_not_shuffle_stored_keys_per_load(spark, stocked):
    received_df = make_received_df(spark, BATCH).withColumn(
        "batch_no", F.expr("int(row_id div 200)")
    )
    assert (
        count_shuffled_rows(lambda: corrections.merge_backlog(stocked, received_df))
        < N_STORED / 2
    )
    assert collect_row_counts(stocked.read(STAGING), "close") == {
        (1.0,): N_STORED - 200,
        (2.0,): 400,
    }


def test_main_job_shuffles_staging_once(stocked, landing):
    write_price_file(landing, "a.csv", *LINES)
    assert (
        count_shuffled_rows(lambda: load_and_refresh(stocked, str(landing), NOW))
        < 1.5 * N_STORED
    )
    assert collect_row_counts(stocked.read(FACT), "media_close") == {
        (1.0,): N_STORED - 200,
        (2.0,): 400,
    }


def test_resumed_run_shuffles_staging_only_for_refresh(stocked, landing):
    write_price_file(landing, "a.csv", *LINES)

    def run_and_count_shuffled_rows(**options) -> int:
        return count_shuffled_rows(
            lambda: load_and_refresh(stocked, str(landing), NOW, run_id="a", **options)
        )

    assert run_and_count_shuffled_rows(stop_after_load=True) < N_STORED / 2
    assert run_and_count_shuffled_rows() < 1.5 * N_STORED
    assert collect_row_counts(stocked.read(FACT), "media_close") == {
        (1.0,): N_STORED - 200,
        (2.0,): 400,
    }


def test_alerts_do_not_shuffle_new_months_or_other_same_day_volumes(
    spark, stocked, tmp_path
):
    stocked.open(STAGING).commit(
        make_staging_df(spark, [bar(volume=volume) for volume in range(5000)])
    )
    incoming = [bar(1.0), bar(2.0), bar(volume=-1), *NEW_MONTH_BARS]
    make_received_df(spark, incoming).write.parquet(feed_dir := str(tmp_path / "feed"))
    assert (
        count_shuffled_rows(
            lambda: feed.raise_restatement_alerts(
                stocked, feed.read_feed(spark, feed_dir)
            )
        )
        < 100
    )
    expected = {(1, "new_close", 1.0): 1, (2, "new_volume", None): 1}
    assert (
        collect_row_counts(stocked.read(feed.ALERTS), "row_id", "kind", "stored_close")
        == expected
    )


def test_snapshot_is_fully_restored_without_shuffle(spark, tmp_path):
    bars_df = make_staging_df(
        spark, [bar(), bar(), bar(date=None), bar(name=None), *NEW_MONTH_BARS[:3]]
    )
    bars_df.write.parquet(str(tmp_path / "staging_bars.parquet"))
    sandbox = Sandbox(spark, str(tmp_path))
    assert count_shuffled_rows(lambda: sandbox.restore("staging_bars")) == 0
    assert collect_row_counts(sandbox.mart.read(STAGING)) == collect_row_counts(bars_df)


def test_change_feed_shuffles_new_month_bars_only_to_deduplicate_and_write(
    spark, stocked
):
    received_df = make_received_df(spark, [BATCH[0], *NEW_MONTH_BARS])
    shuffled_rows = count_shuffled_rows(
        lambda: corrections.merge_and_publish_changes(stocked, received_df, NOW, "a")
    )
    # One shuffle to select the latest record per key, plus one for each of the two tables.
    assert shuffled_rows < 3.1 * len(NEW_MONTH_BARS)
    changes = collect_row_counts(
        stocked.read(corrections.CHANGE_FEED),
        "action",
        "stored_rows",
        "close",
        "old_close",
    )
    assert changes == {
        ("update", 1, 2.0, 1.0): 1,
        ("insert", 0, 3.0, None): len(NEW_MONTH_BARS),
    }
    expected = {
        (1.0, None): N_STORED - 1,
        (2.0, NOW): 1,
        (3.0, None): len(NEW_MONTH_BARS),
    }
    assert collect_row_counts(stocked.read(STAGING), "close", "created_at") == expected


def test_incremental_refresh_shuffles_new_month_groups_once(spark, stocked):
    received_df = make_received_df(spark, [BATCH[0], *NEW_MONTH_BARS])
    # One shuffle to select the latest record per key, plus one for each of the two tables.
    assert count_shuffled_rows(
        lambda: corrections.merge_and_refresh(stocked, received_df, NOW)
    ) < 3.1 * len(NEW_MONTH_BARS)
    assert collect_row_counts(stocked.read(FACT), "media_close", "created_at") == {
        (2.0, None): 1,
        (3.0, None): len(NEW_MONTH_BARS),
    }


def test_incremental_refresh_preserves_unaffected_fact_rows_in_new_staging_month(
    spark, mart, nothing_is_small
):
    mart = replace(mart, buckets=4)
    fact_rows = [("20160205", f"T{n}", "10", *[9.0] * 4, None) for n in range(1, 21)]
    mart.open(FACT).commit(make_df(spark, FACT.schema, fact_rows))
    corrections.merge_and_refresh(
        mart, make_received_df(spark, NEW_MONTH_BARS[:2]), NOW
    )
    assert collect_row_counts(mart.read(FACT), "media_close", "created_at") == {
        (3.0, None): 1,
        (3.0, NOW): 1,
        (9.0, None): 19,
    }


@pytest.mark.parametrize("filter_bytes", ["40000", "1500"], ids=["roomy", "overfull"])
def test_reload_shuffles_bars_only_to_match_and_write(
    stocked, landing, configure, filter_bytes
):
    configure({BROADCAST_SETTING: filter_bytes})
    lines = [
        f"{MONDAY + timedelta(day)},2,2,2,2,{day},T{n}"
        for n in range(250)
        for day in range(20)
    ]
    write_price_file(landing, "a.csv", *lines)
    shuffled_rows = count_shuffled_rows(
        lambda: load_and_refresh(
            stocked, str(landing), NOW, run_id="a", stop_after_load=True
        )
    )
    # The hashes are shuffled twice; the source keys, target keys and new rows once each.
    assert shuffled_rows < 5.5 * len(lines)
    load_and_refresh(stocked, str(landing), NOW, run_id="a")
    assert collect_row_counts(stocked.read(FACT), "media_close") == {
        (1.0,): N_STORED - len(lines),
        (2.0,): len(lines),
    }

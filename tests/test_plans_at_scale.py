"""Tests for the physical plan properties needed to scale to large datasets."""

import re
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.building import NOW, bar, get_final_plan, make_staging_df, write_price_file
from tickermart.catalog import get_all_queries
from tickermart.operators.keyed import join_aggregate
from tickermart.operators.lines import defect, parse_bars
from tickermart.operators.merge import (
    STAGING_RULE,
    find_matches,
    update_matched,
    exclude_matched_rows,
)
from tickermart.operators.pinning import BROADCAST_SETTING, pin
from tickermart.plans.merging import merge_into, materialize_batch
from tickermart.schemas import BAR_KEY, PRICES, STAGING
from tickermart.scratch import get_checkpoint_dir
from tickermart.sources.folder import folder_lines
from tickermart.sources.table import StoredTable


@pytest.fixture
def hot_bars(spark, configure, nothing_is_small):
    """Return bars where a third of the rows share one key, and lower the AQE skew threshold to 200 KB."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        }
    )
    return (
        spark.range(0, 60_000, numPartitions=8)
        .selectExpr(
            "DATE '2016-01-04' AS date",
            *(f"double(xxhash64(id, '{price}')) AS {price}" for price in PRICES),
            "greatest(id, 20000) AS volume",
            "'A' AS name",
            "cast(NULL AS timestamp_ntz) AS created_at",
        )
        .checkpoint()
    )


def test_merges_and_lookups_use_skew_join_for_hot_key(hot_bars):
    matches_df = pin(find_matches(hot_bars, hot_bars, STAGING_RULE)).as_join_side()
    for joined_df in (
        update_matched(hot_bars, matches_df, STAGING_RULE, NOW),
        exclude_matched_rows(hot_bars, matches_df, STAGING_RULE),
        join_aggregate(hot_bars, hot_bars.groupBy(*BAR_KEY).count(), BAR_KEY),
    ):
        assert "skew=true" in get_final_plan(
            joined_df.select(F.max(F.xxhash64(*joined_df.columns)))
        )


def test_small_batch_merge_does_not_shuffle_stored_rows(spark, mart):
    table = mart.open(STAGING).commit(make_staging_df(spark, [bar(), bar(name="B")]))
    with patch.object(StoredTable, "_write", return_value=[]) as mock_write:
        merge_into(
            table,
            materialize_batch(make_staging_df(spark, [bar(2.0)])),
            STAGING_RULE,
            NOW,
        )
    plan = get_final_plan(mock_write.call_args.args[0])
    assert "BroadcastHashJoin" in plan and not re.search(r"\bExchange ", plan)


def test_filter_on_parsed_lines_does_not_reparse(spark, landing):
    write_price_file(landing, "a.csv", "2016-01-04,1,1,1,1,10,A")
    with folder_lines(spark, str(landing)) as lines:
        assert (
            get_final_plan(parse_bars(lines).where(defect().isNull())).count("split(")
            == 1
        )


def test_broadcast_depends_on_measured_bytes(spark, configure):
    configure({BROADCAST_SETTING: "1000"})
    assert pin(make_staging_df(spark, [bar()])).small
    assert not pin(make_staging_df(spark, [bar(name="A" * 1000)])).small


def test_weekly_means_push_down_date_filter_and_shuffle_once(
    spark, odd_snapshot, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(get_all_queries()["weekly_volume_means"](spark, odd_snapshot))
    assert "GreaterThanOrEqual(date,2013-01-01)" in plan and "created_at" not in plan
    assert len(re.findall(r"\bExchange ", plan)) == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["year_high_low_breakouts", "max_drawdown", "split_adjusted_prices"]
)
def test_series_are_aggregated_by_day_before_single_shuffle_by_ticker(
    spark, odd_snapshot, name
):
    plan = get_final_plan(get_all_queries()[name](spark, odd_snapshot))
    shuffle_keys = [
        re.sub(r"#\d+", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]
    assert shuffle_keys == ["name", "name, date"]


@pytest.mark.parametrize("name", ["weekly_top_movers", "fact_top_volume_tickers"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_snapshot, name):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_final_plan(get_all_queries()[name](spark, odd_snapshot)),
    )


def test_checkpoint_dir_uses_configured_path(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_session)

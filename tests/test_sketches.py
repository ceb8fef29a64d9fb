"""Tests that sketch-based estimates stay within their error bounds."""

from datetime import date

import numpy as np
import pandas as pd

from tests.building import bar, make_staging_df
from tickermart.quality.coverage import estimate_volume_quantiles
from tickermart.quality.queries import approx_distinct_keys


def test_quantile_rank_error_is_bounded_when_week_exceeds_sketch_capacity(spark):
    bars = spark.range(0, 300_000, numPartitions=7).selectExpr(
        "DATE '2016-01-04' AS date", "xxhash64(id) AS volume"
    )
    volumes = np.sort(bars.toArrow()["volume"].to_numpy())
    [row] = estimate_volume_quantiles(bars).collect()
    assert row.n_rows == len(volumes)
    for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        rank = np.searchsorted(volumes, estimate)
        assert volumes[rank] == estimate
        assert abs(rank / len(volumes) - quantile) <= 0.005


def test_quantiles_are_exact_for_small_inputs(spark):
    bars = [bar(volume=volume, name=None) for volume in (*range(1, 11), None)]
    bars += [bar(date=None), bar(volume=-1, date=date(2012, 1, 2))]
    assert set(estimate_volume_quantiles(make_staging_df(spark, bars)).collect()) == {
        ("20160101", 10, 5, 9, 10),
        ("20120101", 1, -1, -1, -1),
    }


def test_distinct_counts_are_within_five_percent(spark, sample_snapshot, odd_snapshot):
    for snapshot in (sample_snapshot, odd_snapshot):
        bars = pd.read_parquet(f"{snapshot}/staging_bars.parquet").dropna(
            subset=["date", "volume", "name"]
        )
        month = bars["date"].map(lambda day: day.isoformat()[:7])
        periods = {
            "all": bars,
            **dict(list(bars.groupby(month))),
            **dict(list(bars.groupby(month.str[:4]))),
        }
        estimates = approx_distinct_keys(spark, snapshot).collect()
        assert sorted(row.period for row in estimates) == sorted(periods)
        for period, n_rows, *counts in estimates:
            assert n_rows == len(periods[period])
            for estimate, columns in zip(
                counts,
                (["name"], ["name", "date"], ["name", "date", "volume"]),
                strict=True,
            ):
                exact = len(periods[period].drop_duplicates(columns))
                assert abs(estimate - exact) <= max(2, 0.05 * exact)

from datetime import timedelta

import pytest

from tests.building import MONDAY, bar, collect_row_counts, series, make_staging_df
from tickermart.operators.daily import complete_daily_bars
from tickermart.series.continuity import adjust_for_splits
from tickermart.series.queries import split_adjusted_prices


def jump(
    name: str, price_ratio: float, volume_ratio: float = 1, gap_days: int = 0
) -> list[dict]:
    """Build 12 flat bars, then 12 with price divided by `price_ratio` and volume multiplied by `volume_ratio`."""
    post_jump_bars = series(
        [100 / price_ratio] * 12,
        name,
        MONDAY + timedelta(12 + gap_days),
        volume=round(1000 * volume_ratio),
    )
    return series([100.0] * 12, name, volume=1000) + post_jump_bars


NON_SPLIT_CASES = {
    "30% fall": (1 / 0.7,),
    "20% fall": (1 / 0.8,),
    "20% fall in a panic": (1 / 0.8, 6),
    "87% fall": (1 / 0.13,),
    "45% rise across a halt": (1 / 1.45, 1, 200),
    "halving across a halt": (2, 2, 200),
    "point slipped for good": (10,),
}


@pytest.fixture(scope="module")
def adjusted(spark) -> dict[str, list]:
    crash_bars = series([100.0, 100.0, 100.0, 50.0, 50.0, 50.0], "crash")
    crash_bars[3]["open"] = 95.0
    bars = [
        *series(
            [100.0, 102.0, 101.0, 51.0, 50.0, 52.0, 260.0, 255.0, 250.0],
            "two splits",
            volume=100,
        ),
        *series([30.0, 30.3, 30.0, 20.1, 20.0], "three for two", open=None),
        *series([10.0, 10.0, 10.0, 100.0, 10.0, 10.0, 10.0], "slipped point"),
        *series([10.0, 10.0, 10.0, 1.0], "last bar"),
        *series([10.0] * 6 + [100.0] * 2 + [10.0] * 6, "point slipped twice"),
        *series([10.0] * 6 + [5.0] * 2 + [10.0] * 6, "halved for two days"),
        *(row for name, case in NON_SPLIT_CASES.items() for row in jump(name, *case)),
        *jump("five for four", 1.27, 1.2),
        *jump("five for two", 2.43, 2.5),
        *jump("ten for one", 10, 8),
        *crash_bars,
        bar(name="one bar"),
        bar(None, name="two splits", date=MONDAY + timedelta(3), volume=999),
    ]
    rows = (
        adjust_for_splits(complete_daily_bars(make_staging_df(spark, bars)))
        .orderBy("date")
        .collect()
    )
    return {
        name: [row for row in rows if row.name == name]
        for name in {row.name for row in rows}
    }


def test_earlier_bars_are_back_adjusted_for_splits(adjusted):
    rows = adjusted["two splits"]
    assert [row.split_ratio for row in rows] == [
        None,
        None,
        None,
        2.0,
        None,
        None,
        0.2,
        None,
        None,
    ]
    assert [row.close for row in rows] == pytest.approx(
        [250, 255, 252.5, 255, 250, 260, 260, 255, 250]
    )
    assert [row.volume for row in rows] == [40] * 3 + [20] * 3 + [100] * 3


def test_detects_split_without_open_price(adjusted):
    assert [row.split_factor for row in adjusted["three for two"]] == [
        1.5,
        1.5,
        1.5,
        1.0,
        1.0,
    ]


@pytest.mark.parametrize(
    ("name", "ratio"),
    [("five for four", 1.25), ("five for two", 2.5), ("ten for one", 10)],
)
def test_volume_confirms_ambiguous_split(adjusted, name, ratio):
    assert [row.split_factor for row in adjusted[name]] == [ratio] * 12 + [1] * 12


def test_detects_splits_in_sample_data(spark, data_dir):
    splits = split_adjusted_prices(spark, str(data_dir / "sf0.1")).where(
        "split_ratio IS NOT NULL"
    )
    assert collect_row_counts(splits, "split_ratio") == {
        (0.2,): 12,
        (2.0,): 16,
        (3.0,): 2,
    }


@pytest.mark.parametrize(
    "name",
    [
        "slipped point",
        "point slipped twice",
        "halved for two days",
        "last bar",
        "crash",
        "one bar",
        *NON_SPLIT_CASES,
    ],
)
def test_non_split_jumps_are_not_adjusted(adjusted, name):
    assert all(
        row.split_ratio is None and row.close == row.stored_close
        for row in adjusted[name]
    )

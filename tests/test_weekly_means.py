from collections import Counter
from datetime import date, timedelta
from math import nan

from pyspark.sql import functions as F

from tests.building import bar, make_df, collect_row_counts, make_staging_df
from tests.by_hand import rows
from tickermart.functions.calendar import (
    MONTH_OF_DATE,
    MONTH_OF_WEEK_KEY,
    week_key_order,
    year_week,
)
from tickermart.operators.weekly_means import compute_means_by_volume
from tickermart.plans import queries


def test_week_keys_match_calendar_and_can_be_sorted_chronologically(spark):
    days = [date(2009, 12, 20) + timedelta(n) for n in range(4400)]
    keyed_df = make_df(spark, "date date", zip(days)).withColumn(
        "year_week", year_week()
    )
    actual = sorted(keyed_df.withColumn("order", week_key_order()).collect())
    assert [row.year_week for row in actual] == [
        f"{day:%Y%m}{day.isocalendar().week:02}" for day in days
    ]
    assert [row.order for row in actual] == sorted(row.order for row in actual)


def test_bar_and_fact_row_share_partition_month(spark):
    days = [
        date(year, month, 1)
        for year in (1, 21, 216, 999, 1000, 2016, 9999)
        for month in range(1, 13)
    ]
    keyed_df = make_df(spark, "date date", zip(days)).withColumn(
        "year_week", year_week()
    )
    assert keyed_df.where(
        ~F.expr(MONTH_OF_DATE).eqNullSafe(F.expr(MONTH_OF_WEEK_KEY))
    ).isEmpty()


def test_means_skip_missing_prices_and_null_keys(spark):
    bars = [
        *(bar(price) for price in (1.0, 1.0, 4.0, None, nan)),
        bar(None, volume=0),
        bar(volume=3_000_000_000),
        bar(volume=None),
        bar(name=None),
        bar(date=None),
        bar(date=date(2012, 12, 31)),
        bar(5.0, date=date(2013, 1, 1)),
        bar(6.0, date=date(2018, 1, 31)),
        bar(7.0, date=date(2018, 2, 1)),
    ]
    assert collect_row_counts(
        compute_means_by_volume(make_staging_df(spark, bars)),
        "year_week",
        "volume",
        "media_open",
    ) == Counter(
        [
            ("20160101", "10", 2.0),
            ("20160101", "0", None),
            ("20160101", "3000000000", 1.0),
            ("20130101", "10", 5.0),
            ("20180105", "10", 6.0),
            ("20180205", "10", 7.0),
        ]
    )


def test_calendar_columns_start_at_the_cutoff_and_keep_week_53_in_january(answer):
    bars = [
        bar(date=day)
        for day in (
            date(2012, 12, 31),
            date(2013, 1, 1),
            date(2016, 1, 1),
            date(2013, 12, 30),
            None,
        )
    ]
    assert answer(
        queries.bars_with_calendar, "year month week year_week", staging_bars=bars
    ) == rows(
        (2013, 1, 1, "20130101"), (2016, 1, 53, "20160153"), (2013, 12, 1, "20131201")
    )


def test_ticker_means_aggregate_across_volumes_and_split_at_month_boundary(answer):
    friday = date(2016, 4, 1)
    bars = [
        bar(1.0, date=date(2016, 3, 30)),
        bar(2.0, date=date(2016, 3, 31), volume=7),
        bar(9.0, date=friday),
    ]
    assert answer(
        queries.weekly_ticker_means, "year_week name media_close", staging_bars=bars
    ) == rows(("20160313", "A", 1.5), ("20160413", "A", 9.0))

"""Tests for the reports, checked against hand-calculated results."""

from datetime import date
from math import exp, inf, log, nan

from tests.building import bar, series
from tests.by_hand import day, mean, rows
from tickermart.plans.queries import repair_fact_volume_keys
from tickermart.reports import queries

FACT = [
    mean("20160153", "A", "1200", 1.0),
    mean("20160153", "A", "1200.0", 2.0),
    mean("20160101", "B", "30", 6.0),
    mean("20160205", "A", "-1", nan),
]


def test_rollup_averages_rows_not_subtotals_and_sums_only_valid_volumes(answer):
    columns = "level year month name n_rows n_tickers total_volume avg_close"
    assert answer(queries.fact_rollup_report, columns, weekly_fact=FACT) == rows(
        ("ticker", "2016", "01", "A", 2, 1, 1200, 1.5),
        ("ticker", "2016", "01", "B", 1, 1, 30, 6.0),
        ("ticker", "2016", "02", "A", 1, 1, 0, None),
        ("month", "2016", "01", None, 3, 2, 1230, 3.0),
        ("month", "2016", "02", None, 1, 1, 0, None),
        ("year", "2016", None, None, 4, 2, 1230, 3.0),
        ("all", None, None, None, 4, 2, 1230, 3.0),
    )


def test_dashboard_panels_each_account_for_every_row(answer):
    columns = "panel label n_rows total_volume first_week last_week"
    assert answer(
        queries.dashboard_report_tables, columns, weekly_fact=[*FACT, mean("2016-1-1")]
    ) == rows(
        ("headline", "all", 4, 1230, "20160153", "20160205"),
        ("by_month", "201601", 3, 1230, "20160153", "20160101"),
        ("by_month", "201602", 1, 0, "20160205", "20160205"),
        ("by_week", "20160153", 2, 1200, "20160153", "20160153"),
        ("by_week", "20160101", 1, 30, "20160101", "20160101"),
        ("by_week", "20160205", 1, 0, "20160205", "20160205"),
        ("by_ticker", "A", 3, 1200, "20160153", "20160205"),
        ("by_ticker", "B", 1, 30, "20160101", "20160101"),
        ("by_volume_band", "below 100", 1, 30, "20160101", "20160101"),
        ("by_volume_band", "below 10000", 1, 1200, "20160153", "20160153"),
        ("by_volume_band", "unreadable", 2, 0, "20160153", "20160205"),
    )


def test_week_53_sorts_first_in_january_and_week_1_last_in_december(answer):
    fact = [
        mean("20141252", price=8.0),
        mean("20141201", price=4.0),
        mean("20160101", price=6.0),
        *FACT[:2],
    ]
    fact += [mean("20160102", price=0.0), mean("20160103", price=inf), mean("2016014")]
    assert answer(queries.fact_week_over_week, weekly_fact=fact) == rows(
        ("A", "20141252", 8.0, None, None),
        ("A", "20141201", 4.0, "20141252", -0.5),
        ("A", "20160153", 1.5, "20141201", -0.625),
        ("A", "20160101", 6.0, "20160153", 3.0),
    )


def test_top_volume_tickers_break_ties_by_name(answer):
    fact = [mean(name=name, volume="80") for name in "aBCDEFGHIJ"]
    fact += [
        mean(name="Z", volume="1200"),
        mean(name="Z", volume="1200.0"),
        mean("20160205", volume="0"),
    ]
    assert answer(queries.fact_top_volume_tickers, weekly_fact=fact) == rows(
        ("201601", 1, "Z", 1200, 0.6),
        *(("201601", rank, name, 80, 0.04) for rank, name in enumerate("BCDEFGHIJ", 2)),
    )


def test_repair_normalizes_volume_keys_and_keeps_existing_row_on_conflict(answer):
    fact = [*FACT[:2], mean(volume="7.0", price=3.0), mean(volume="7.5", price=4.0)]
    actual = answer(repair_fact_volume_keys, "volume media_close", weekly_fact=fact)
    assert actual == rows(("1200", 1.0), ("7", 3.0), ("7.5", 4.0))


def test_weekly_candle_spans_month_boundary(answer):
    march, april = date(2016, 3, 31), date(2016, 4, 1)
    bars = [
        bar(2.0, date=march, open=nan, high=9.0),
        bar(50.0, date=march, volume=9),
        bar(6.0, date=april, volume=30),
    ]
    assert answer(
        queries.weekly_and_monthly_candles,
        staging_bars=[*bars, bar(name="B", volume=0)],
    ) == rows(
        ("A", "week", date(2016, 3, 28), 6.0, 9.0, 2.0, 6.0, 40, 2, 5.0),
        ("A", "month", date(2016, 3, 1), None, 9.0, 2.0, 2.0, 10, 1, 2.0),
        ("A", "month", april, 6.0, 6.0, 6.0, 6.0, 30, 1, 6.0),
        ("B", "week", day(0), 1.0, 1.0, 1.0, 1.0, 0, 1, None),
        ("B", "month", date(2016, 1, 1), 1.0, 1.0, 1.0, 1.0, 0, 1, None),
    )


def test_top_movers_require_previous_week_and_break_ties_by_name(answer):
    closes = dict.fromkeys("aBCDEFGHIJ", 3.0) | {"Z": 4.0, "flat": 2.0, "down": 1.0}
    bars = [
        row
        for name, close in closes.items()
        for row in series([9.0, 2.0, 7.0, close], name, day(5))
    ]
    bars += [bar(name="paused", date=day(-1)), bar(9.0, name="paused", date=day(7))]
    assert answer(queries.weekly_top_movers, staging_bars=bars) == rows(
        (day(7), "gain", 1, "Z", 1.0),
        *(
            (day(7), "gain", rank, name, 0.5)
            for rank, name in enumerate("BCDEFGHIJ", 2)
        ),
        (day(7), "loss", 1, "down", -0.5),
    )


def test_index_compounds_the_mean_of_clipped_returns(answer):
    bars = series([1.0, 2.0, 1.9]) + series([5.0, 5.0], "B")
    assert answer(queries.market_index_and_breadth, staging_bars=bars) == rows(
        (day(1), 1, 0, 1, 0.05, 100 * exp(0.05)),
        (day(2), 0, 1, 0, log(0.95), 95 * exp(0.05)),
    )

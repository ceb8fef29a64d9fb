"""Tests for the data quality checks against hand-computed results. The malformed lines are synthetic."""

from datetime import date
from math import inf, nan

from tests.building import EARLIER_TIME, HEADER, bar, series
from tests.by_hand import day, mean, rows
from tickermart.quality import queries


def make_price_file(name: str, *lines: str) -> tuple:
    return (name, EARLIER_TIME, "\n".join(lines))


def line(name: str, volume: int | str = 10, price: str = "1", on: int = 0) -> str:
    return f"{day(on)},{price},{price},{price},{price},{volume},{name}"


def test_integer_column_with_null_is_inferred_as_double(answer):
    files = [
        make_price_file(
            "a.csv", "date,volume,high,Name", "2016-01-04,1,2,NA", "2016-01-05,2,NA"
        )
    ]
    files += [make_price_file("b.csv", "x")]
    assert answer(queries.infer_file_schemas, arriving_files=files) == rows(
        ("a.csv", 1, "date", "string", 0, True),
        ("a.csv", 2, "volume", "bigint", 0, False),
        ("a.csv", 3, "high", "double", 1, True),
        ("a.csv", 4, "Name", "string", 1, False),
        ("b.csv", 1, "x", "string", 0, False),
    )


def test_audit_assigns_each_line_to_first_matching_category(answer):
    lines = [
        line("A"),
        line("A"),
        "",
        line("a", on=2),
        line("", on=9),
        line("", price="x", on=9),
    ]
    files = [
        make_price_file("a.csv", HEADER, *lines),
        make_price_file("empty.csv"),
        make_price_file("B.CSV", HEADER, line("A")),
    ]
    assert answer(
        queries.file_load_audit, arriving_files=files, staging_bars=[bar(), bar()]
    ) == rows(
        ("a.csv", 5, 1, 1, 2, 1, day(0), day(2)),
        ("empty.csv", 0, 0, 0, 0, 0, None, None),
    )


def test_conflict_report_lists_duplicate_keys_within_a_load(answer):
    loads = [
        (1, bar()),
        (2, bar(nan)),
        (2, bar(None)),
        (2, bar(2.0)),
        *[(1, bar(name="B")), (1, bar(name=None))] * 2,
    ]
    received = [
        {"row_id": n, "batch_no": batch_no, "received_at": EARLIER_TIME, **row}
        for n, (batch_no, row) in enumerate(loads)
    ]
    assert answer(
        queries.merge_conflict_report, bar_batches=received, staging_bars=[bar(), bar()]
    ) == rows((2, day(0), 10, "A", 3, 2, 2, True), (1, day(0), 10, "B", 2, 1, 0, False))


def test_key_reconciles_only_if_all_its_rows_match(answer):
    lines = [
        line("A", 1),
        line("A", 2, "NaN"),
        line("A", 3),
        line("A", 4),
        line("A", 4),
        line("B", 1, "x"),
    ]
    staging_rows = [
        bar(volume=1),
        bar(nan, volume=2),
        bar(volume=3),
        bar(2.0, volume=3),
        bar(name="B", volume=1),
    ]
    files = [make_price_file("a.csv", HEADER, *lines)]
    actual = answer(
        queries.reconcile_folder_with_staging,
        landing_files=files,
        staging_bars=staging_rows,
    )
    assert actual == rows(("A", 1, 0, 2, 1), ("B", 0, 1, 0, 0))


def test_fact_row_with_decimal_formatted_volume_is_orphaned(answer):
    staging_rows = [
        *series([1.0, 4.0, inf], volume=1200),
        bar(name="B"),
        bar(name="C", date=date(2012, 12, 31)),
    ]
    fact_rows = [mean(volume="1200", price=2.0), mean(volume="1200.0", price=99.0)]
    actual = answer(
        queries.reconcile_fact_with_staging,
        staging_bars=staging_rows,
        weekly_fact=fact_rows,
    )
    assert actual == rows(("A", 0, 1, 1, 0.5), ("B", 1, 0, 0, None))


def test_profile_counts_infinity_as_distinct_but_excludes_it_from_min_max(answer):
    bars = [
        bar(price, name=name)
        for price, name in (
            (0.0, "A"),
            (-0.0, "a"),
            (inf, "A"),
            (nan, None),
            (None, "A"),
        )
    ]
    assert answer(
        queries.staging_column_profile, staging_bars=[*bars, bar(-2.0, volume=3)]
    ) == rows(
        *(
            (2016, price, 6, 1, 1, 3, -2.0, 0.0)
            for price in ("open", "high", "low", "close")
        ),
        (2016, "date", 6, 0, 0, 1, None, None),
        (2016, "volume", 6, 0, 0, 2, 3.0, 10.0),
        (2016, "name", 6, 1, 0, 2, None, None),
        (2016, "created_at", 6, 6, 0, 0, None, None),
    )


def test_bar_is_reported_once_per_violated_rule(answer):
    bars = [
        bar(name="sound", volume=0),
        bar(name=None),
        bar(name=None),
        bar(name="B", low=-inf),
        bar(0.0, name="C"),
    ]
    bars += [bar(name="D", low=2.0), bar(name="E", volume=-1, date=day(6))]
    assert answer(
        queries.price_rule_violations, "name rule", staging_bars=bars
    ) == rows(
        *[(None, "null_key")] * 2,
        ("B", "missing_price"),
        ("C", "non_positive_price"),
        ("D", "low_above_high"),
        ("D", "outside_range"),
        ("E", "negative_volume"),
        ("E", "weekend"),
    )


def test_gaps_and_staleness_are_measured_in_trading_days(answer):
    # Day 2 is a holiday, and days 5 and 6 are a weekend.
    days_by_ticker = {
        "market": [0, 1, 3, 4, 7, 8, 9],
        "A": [0, 5, 8],
        "silent for five": [1, 6],
        "silent for four": [3],
    }
    bars = [
        bar(None, name=name, date=day(n))
        for name in days_by_ticker
        for n in days_by_ticker[name]
    ]
    assert answer(queries.missing_trading_days, staging_bars=bars) == rows(
        ("A", day(1), day(7), 4)
    )
    assert answer(queries.stale_tickers, staging_bars=bars) == rows(
        ("silent for five", day(1), 5)
    )


def test_frozen_price_run_requires_three_bars_and_spans_date_gaps(answer):
    bars = [
        *series([1.0, 1.0, 2.0, 2.0]),
        bar(2.0, date=day(9)),
        bar(2.0, date=day(10), volume=11),
    ]
    assert answer(queries.frozen_price_runs, staging_bars=bars) == rows(
        ("A", day(2), day(9), 3, 2.0, 10)
    )


def test_decimal_shift_is_reported_only_if_repaired_close_is_in_range(answer):
    bars = [
        bar(12.0, high=13.0, close=close) for close in (12.5, 125.0, 0.125, 140.0, 14.0)
    ]
    actual = answer(
        queries.slipped_decimal_closes, "close places repaired_close", staging_bars=bars
    )
    assert actual == rows((125.0, -1, 12.5), (0.125, 2, 12.5))


def test_variants_map_to_most_frequent_spelling_with_lexicographic_tiebreak(answer):
    bars = [bar(name=name) for name in ("ab", "ab", "AB", "AB ", "C", "c", "D", None)]
    actual = answer(queries.ticker_spelling_variants, staging_bars=bars)
    assert actual == rows(("AB", 1, "ab", 2), ("AB ", 1, "ab", 2), ("c", 1, "C", 1))


def test_heavy_hitter_threshold_is_one_percent_of_yearly_rows(answer):
    bars = (
        [bar()] * 296
        + [bar(name="B")] * 3
        + [bar(name="C"), bar(name=None), bar(name="C", date=date(2015, 1, 5))]
    )
    actual = answer(queries.approx_heavy_tickers, staging_bars=bars)
    assert actual == rows((2016, "A", 300, 296), (2016, "B", 300, 3), (2015, "C", 1, 1))

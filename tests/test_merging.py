import random
from collections import Counter
from dataclasses import replace
from datetime import date

import duckdb
import pytest

from tests.building import (
    EARLIER_TIME,
    MONDAY,
    NOW,
    bar,
    collect_row_counts,
    make_staging_df,
)
from tickermart.errors import AmbiguousMatchError
from tickermart.operators.merge import STAGING_RULE, OnMatch
from tickermart.operators.pinning import BROADCAST_SETTING
from tickermart.plans.corrections import DAILY_BAR_RULE
from tickermart.plans.merging import MergeReport, merge_into, materialize_batch
from tickermart.schemas import STAGING

# One ticker per case: target and source (volume, price), then the expected (volume, price, created_at).
CASES = {
    "insert": ([], [(10, 1.0)], [(10, 1.0, None)]),
    "update": ([(10, 1.0)], [(10, 2.0)], [(10, 2.0, NOW)]),
    "replay": ([(10, 1.0)], [(10, 1.0)], [(10, 1.0, NOW)]),
    "null overwrites": ([(10, 1.0)], [(10, None)], [(10, None, NOW)]),
    "untouched": ([(10, 1.0)], [], [(10, 1.0, EARLIER_TIME)]),
    "restated volume": (
        [(10, 1.0)],
        [(11, 1.0)],
        [(10, 1.0, EARLIER_TIME), (11, 1.0, None)],
    ),
    "null key": (
        [(None, 1.0)],
        [(None, 1.0)] * 2,
        [(None, 1.0, EARLIER_TIME), (None, 1.0, None), (None, 1.0, None)],
    ),
    "repeated new key": (
        [],
        [(10, 1.0), (10, 2.0)],
        [(10, 1.0, None), (10, 2.0, None)],
    ),
    "repeated stored key": ([(10, 1.0), (10, 2.0)], [(10, 3.0)], [(10, 3.0, NOW)] * 2),
}


def merge(mart, target_rows, source_rows, rule=STAGING_RULE) -> MergeReport:
    table = mart.open(STAGING).commit(make_staging_df(mart.spark, target_rows))
    return merge_into(
        table, materialize_batch(make_staging_df(mart.spark, source_rows)), rule, NOW
    )


def test_merge_cases(mart, either_size):
    target_rows = [
        bar(p, volume=v, name=name, created_at=EARLIER_TIME)
        for name, case in CASES.items()
        for v, p in case[0]
    ]
    source_rows = [
        bar(p, volume=v, name=name) for name, case in CASES.items() for v, p in case[1]
    ]
    assert merge(mart, target_rows, source_rows) == MergeReport(
        received=10, matched=5, inserted=6, version=2
    )
    expected = Counter((name, *row) for name, case in CASES.items() for row in case[2])
    assert (
        collect_row_counts(mart.read(STAGING), "name", "volume", "open", "created_at")
        == expected
    )


def test_merge_matches_duckdb_merge(spark, mart):
    rng = random.Random(1)
    key_values = {
        "date": [None, MONDAY, date(2015, 3, 2)],
        "volume": [None, *range(9)],
        "name": [None, "A", "a", "A "],
    }

    def generate_bars(count):
        for _ in range(count):
            prices = {
                price: rng.choice([None, rng.random()]) for price in STAGING_RULE.values
            }
            yield {
                key: rng.choice(values) for key, values in key_values.items()
            } | prices

    target_rows = list(generate_bars(120))
    source_rows = list(
        {
            tuple(row[key] for key in key_values): row for row in generate_bars(120)
        }.values()
    )
    merge(mart, target_rows, source_rows)

    with duckdb.connect() as connection:
        connection.register(
            "stored_rows", make_staging_df(spark, target_rows).toArrow()
        )
        connection.register("b", make_staging_df(spark, source_rows).toArrow())
        connection.execute("CREATE TABLE t AS SELECT * FROM stored_rows")
        connection.execute(
            f"""MERGE INTO t USING b ON t.date = b.date AND t.volume = b.volume AND t.name = b.name
                WHEN MATCHED THEN UPDATE
                    SET open = b.open, high = b.high, low = b.low, close = b.close, created_at = '{NOW}'
                WHEN NOT MATCHED THEN INSERT"""
        )
        assert collect_row_counts(mart.read(STAGING)) == Counter(
            connection.sql("SELECT * FROM t").fetchall()
        )


def test_ambiguous_match_raises_before_any_write(mart, tmp_path):
    with pytest.raises(AmbiguousMatchError, match='"name":"A"'):
        merge(mart, [bar(1.0)], [bar(2.0), bar(2.0), bar(name="B")])
    assert mart.open(STAGING).version == 1
    assert len(list((tmp_path / "mart/staging/data").iterdir())) == 1


def test_unmatched_month_partitions_are_not_rewritten(mart):
    march = date(2015, 3, 2)
    merge(mart, [bar(), bar(date=march)], [bar(2.0), bar(date=march, name="B")])
    after = mart.open(STAGING)
    before = after.at_version(1)
    assert set(before.read([201503]).inputFiles()) < set(
        after.read([201503]).inputFiles()
    )
    assert set(before.read([201601]).inputFiles()).isdisjoint(
        after.read([201601]).inputFiles()
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            replace(STAGING_RULE, insert=False),
            [("A", 10, 3.0, NOW), ("A", 11, 2.0, None)],
        ),
        (
            replace(STAGING_RULE, stamp_inserts=True),
            [("A", 10, 3.0, NOW), ("A", 11, 2.0, None), ("B", 10, 4.0, NOW)],
        ),
        (
            replace(STAGING_RULE, on_match=OnMatch.KEEP),
            [("A", 10, 1.0, None), ("A", 11, 2.0, None), ("B", 10, 4.0, None)],
        ),
        (DAILY_BAR_RULE, [("A", 10, 3.0, NOW), ("B", 10, 4.0, None)]),
    ],
)
def test_non_default_merge_rules_without_broadcast(
    mart, nothing_is_small, rule, expected
):
    merge(mart, [bar(1.0), bar(2.0, volume=11)], [bar(3.0), bar(4.0, name="B")], rule)
    assert collect_row_counts(
        mart.read(STAGING), "name", "volume", "close", "created_at"
    ) == Counter(expected)


@pytest.mark.parametrize(
    "rule",
    [
        STAGING_RULE,
        replace(STAGING_RULE, on_match=OnMatch.REPLACE),
        replace(STAGING_RULE, values=("low",), insert=False),
    ],
    ids=["update", "replace", "one column"],
)
def test_merge_with_saturated_bloom_filter_matches_broadcast_merge(
    mart, configure, rule
):
    keys = [
        {"date": d, "volume": v, "name": n}
        for d in (MONDAY, None)
        for v in (None, *range(150))
        for n in "ABC"
    ]
    target_rows = [
        bar(float(n), **key, created_at=EARLIER_TIME)
        for n, key in enumerate(keys[::2] + keys[::10])
    ]
    target_rows += [bar(name=None), bar(name="D"), bar(date=date(2015, 3, 2))]
    source_rows = [bar(-1.0, **key) for key in keys if key["name"] != "C"]
    source_rows += [
        bar(price, name="D", volume=1, date=day)
        for price in (1.0, 2.0)
        for day in (MONDAY, date(2015, 3, 2))
    ]

    results = []
    for threshold in ("1000000", "0"):
        configure({BROADCAST_SETTING: threshold})
        isolated_mart = replace(mart, root=f"{mart.root}/{threshold}", buckets=4)
        results.append(
            (
                merge(isolated_mart, target_rows, source_rows, rule),
                collect_row_counts(isolated_mart.read(STAGING)),
            )
        )
    assert results[0] == results[1]

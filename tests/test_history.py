import random
from collections import Counter
from datetime import timedelta
from itertools import groupby, zip_longest

from tests.building import EARLIER_TIME, bar, make_received_df, collect_row_counts
from tickermart.operators.history import build_bar_versions, prices_as_of_loads


def test_bar_versions_for_hot_key_spanning_many_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "23",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(3)
    # Some runs of equal prices are longer than a partition, so some partitions contain no version change.
    prices = [
        price
        for _ in range(40)
        for price in [rng.choice([None, 1.0, 2.0])] * rng.choice([1, 1, 2, 45])
    ]
    histories = {"A": [1.0, 2.0], "HOT": prices, "Z": [None, None, 1.0]}
    bars = [
        bar(price, name=name, received_at=EARLIER_TIME + timedelta(seconds=n // 3))
        for name, history in histories.items()
        for n, price in enumerate(history)
    ]
    expected = Counter()
    for name, rows in groupby(bars, lambda row: row["name"]):
        run_starts = [next(run) for _, run in groupby(rows, lambda row: row["close"])]
        for version_no, (row, next_row) in enumerate(
            zip_longest(run_starts, run_starts[1:]), 1
        ):
            expected[
                name,
                version_no,
                row["close"],
                row["received_at"],
                next_row and next_row["received_at"],
            ] += 1
    versions_df = build_bar_versions(make_received_df(spark, bars))
    assert (
        collect_row_counts(
            versions_df, "name", "version_no", "close", "valid_from", "valid_to"
        )
        == expected
    )


def test_prices_as_of_overlapping_loads_with_tied_end_times(spark, either_size):
    rng = random.Random(5)
    bars = [
        bar(
            float(n),
            row_id=n,
            name=rng.choice("ABCDEFGH"),
            date=EARLIER_TIME.date() - timedelta(rng.randrange(3)),
            batch_no=rng.randrange(30),
            received_at=EARLIER_TIME + timedelta(hours=9 * rng.randrange(12)),
        )
        for n in range(50)
    ]
    expected = {}
    for batch_no in {row["batch_no"] for row in bars}:
        known_at = max(
            row["received_at"] for row in bars if row["batch_no"] == batch_no
        )
        for row in sorted(
            bars, key=lambda row: (row["date"], row["received_at"], row["row_id"])
        ):
            if row["received_at"] <= known_at:
                expected[batch_no, row["name"], known_at] = row["close"]
    as_of_df = prices_as_of_loads(make_received_df(spark, bars))
    assert collect_row_counts(
        as_of_df, "batch_no", "name", "known_at", "close"
    ) == Counter((*k, v) for k, v in expected.items())

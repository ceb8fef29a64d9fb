"""Tests for the related-ticker searches, checked against brute-force results."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.building import (
    MONDAY,
    bar,
    make_df,
    collect_row_counts,
    series,
    make_staging_df,
)
from tests.comparing import run_sql
from tickermart.crosscheck import load_statement
from tickermart.operators.components import connected_components
from tickermart.operators.daily import daily_bars
from tickermart.relations import renames, similarity
from tickermart.relations.factor import compute_factor_exposures
from tickermart.relations.queries import approx_similar_ticker_pairs
from tickermart.relations.renames import find_renamed_ticker_groups
from tickermart.relations.similarity import (
    find_comoving_groups,
    find_approx_similar_pairs,
)
from tickermart.relations.vectors import build_return_vectors

DAYS = 420


def find_components(edges) -> dict[str, set[str]]:
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(name, ()) for name in edge))
        components |= dict.fromkeys(merged, merged)
    return components


@pytest.fixture(scope="module")
def returns() -> dict[str, np.ndarray]:
    """Daily returns for ticker clusters with staggered date ranges and similarities above and below the threshold."""
    rng = np.random.default_rng(2)
    vectors = {}
    for cluster in range(6):
        common_factor = rng.normal(0, 0.01, DAYS)
        for member in range(10):
            vector = common_factor + rng.normal(0, rng.uniform(0.001, 0.005), DAYS)
            vector[: 25 * cluster + rng.integers(1, 50)] = 0
            vector[DAYS - rng.integers(25) - 20 * (cluster % 2) :] = 0
            vectors[f"T{member}{cluster}"] = vector
    return vectors


@pytest.fixture(scope="module")
def vectors(spark, returns):
    bars = [
        *series([4.0] * 80, "FLAT"),
        *series([1.0, 1.01] * 30, "SHORT"),
        bar(None, name="T00"),
        bar(name=None),
    ]
    for name, vector in returns.items():
        start, end = (np.flatnonzero(vector)[[0, -1]] + [-1, 1]).tolist()
        bars += series(
            np.exp(vector[start:end].cumsum()), name, MONDAY + timedelta(start)
        )
    return build_return_vectors(daily_bars(make_staging_df(spark, bars)))


@pytest.fixture(scope="module")
def similar(returns) -> dict[tuple[str, str], float]:
    normalized = {
        name: vector / np.linalg.norm(vector)
        for name, vector in sorted(returns.items())
    }
    return {
        (a, b): cosine
        for a, b in combinations(normalized, 2)
        if (cosine := normalized[a] @ normalized[b]) >= 0.9
    }


def test_connected_components_of_chains_stars_and_cycles(spark, either_size):
    names = [f"N{n:03}" for n in range(120)]
    random.Random(0).shuffle(names)
    edges = [
        *pairwise(names[:40]),
        *((names[40], other) for other in names[41:90]),
        *pairwise(sorted(names[90:110])),
    ]
    edges += [*combinations(names[110:115], 2), names[115:117], names[115:117][::-1]]
    actual = connected_components(make_df(spark, "name_a string, name_b string", edges))
    assert collect_row_counts(actual.rows) == Counter(
        (name, min(group)) for name, group in find_components(edges).items()
    )


@pytest.mark.parametrize("tile_size", [1, 4, 2000])
def test_comoving_groups_are_exact_across_tiles_and_buckets(
    vectors, returns, similar, tile_size
):
    groups = {name: {name} for name in returns} | find_components(similar)
    assert 6 < len({min(group) for group in groups.values()}) < len(returns)
    expected = Counter((name, min(group), len(group)) for name, group in groups.items())
    assert (
        collect_row_counts(find_comoving_groups(vectors, tile_size=tile_size))
        == expected
    )


def test_prunes_pairs_with_different_end_dates_or_volatile_periods(spark):
    # Per ticker: first day, last day and high-volatility period.
    histories = {
        "whole": (0, 640, slice(None)),
        "short": (0, 320, slice(None)),
        "late": (64, 640, slice(-160, None)),
    }
    rng, bars = np.random.default_rng(0), []
    for name, (start, end, volatile_days) in histories.items():
        log_returns = rng.normal(0, 0.0001, end - start)
        log_returns[volatile_days] *= 100
        bars += series(np.exp(log_returns.cumsum()), name, MONDAY + timedelta(start))
    bucket_members = similarity._bucket_by_common_span(
        build_return_vectors(daily_bars(make_staging_df(spark, bars))), 0.9
    )
    tile_pairs = similarity._prune_tile_pairs_by_norm(bucket_members, 0.9, tile_size=10)
    assert (
        max(
            collect_row_counts(
                tile_pairs, "bucket", "first_tile", "second_tile"
            ).values()
        )
        == 1
    )


def test_lsh_returns_unique_true_pairs_with_high_recall(vectors, similar):
    actual = find_approx_similar_pairs(vectors, tile_size=6).collect()
    assert len({row[:2] for row in actual}) == len(actual) >= 0.9 * len(similar)
    assert [row.similarity for row in actual] == pytest.approx(
        [similar[row[:2]] for row in actual]
    )


def test_lsh_has_high_recall_on_sample_data(spark, sample_snapshot):
    pairs = run_sql(
        load_statement("relations", "similar_tickers"), sample_snapshot
    ).to_pylist()
    exact = {
        (row["name_a"], row["name_b"]) for row in pairs if row["name_a"] < row["name_b"]
    }
    actual = set(
        collect_row_counts(
            approx_similar_ticker_pairs(spark, sample_snapshot), "name_a", "name_b"
        )
    )
    assert actual <= exact and len(exact - actual) <= len(exact) // 10


@pytest.mark.parametrize(
    "block_width", [24, 2 * DAYS], ids=["narrow", "wider than the calendar"]
)
def test_factor_is_the_leading_singular_vector(vectors, returns, block_width):
    matrix = np.array([returns[name] for name in sorted(returns)])
    exposures = matrix @ np.linalg.svd(matrix, full_matrices=False).Vh[0]
    exposures *= np.sign(exposures.sum())
    actual = sorted(compute_factor_exposures(vectors, block_width).collect())
    assert [row.exposure for row in actual] == pytest.approx(exposures, abs=1e-8)
    assert [row.explained for row in actual] == pytest.approx(
        exposures**2 / (matrix**2).sum(axis=1), abs=1e-8
    )


def test_detects_renames_when_many_tickers_share_bars(spark):
    rng = random.Random(4)
    histories = {
        f"N{n:02}": {(day, rng.randrange(6)) for day in (0, *range(8))}
        for n in range(50)
    }
    histories |= {
        f"COPY{n:02}": {(day, 99) for day in range(5)} | {(10 + n % 7, n)}
        for n in range(30)
    }
    bars = [
        bar(1.0 + price, name=name, date=MONDAY + timedelta(day))
        for name in histories
        for day, price in histories[name]
    ]
    bars += bars[:20] + [
        row for name in ("X", "Y") for row in series([1.0] * 6, name, volume=0)
    ]

    groups = find_components(
        pair
        for pair in combinations(histories, 2)
        if len(dict(histories[pair[0]] & histories[pair[1]])) >= 5
    )
    assert len({min(group) for group in groups.values()}) > 3
    expected = Counter(
        (
            name,
            min(group),
            len(group),
            min(group, key=lambda member: (-max(histories[member])[0], member)),
        )
        for name, group in groups.items()
    )
    assert (
        collect_row_counts(find_renamed_ticker_groups(make_staging_df(spark, bars)))
        == expected
    )


@pytest.mark.parametrize("n_names", [500, 1000])
def test_shared_placeholder_bars_generate_no_candidate_pairs(
    spark, monkeypatch, n_names
):
    counts = []
    original_links_among = renames._links_among
    monkeypatch.setattr(
        renames,
        "_links_among",
        lambda *args: counts.append(args[0].count()) or original_links_among(*args),
    )
    placeholders = [
        row
        for n in range(n_names)
        for row in series([1.0, 1.0, 1.0, 2.0 + n % 2], f"N{n}")
    ]
    # Adjacent tickers match on a fifth date, but not on the fourth. Only N0 and N2 match on a sixth.
    extra_bars = [
        bar(5.0 + n // 2, name=f"N{n}", date=MONDAY + timedelta(5))
        for n in range(n_names)
    ]
    extra_bars += [bar(name=name, date=MONDAY + timedelta(6)) for name in ("N0", "N2")]
    assert collect_row_counts(
        find_renamed_ticker_groups(make_staging_df(spark, placeholders + extra_bars)),
        "name",
    ) == Counter([("N0",), ("N2",)])
    assert sum(counts) == n_names + 2

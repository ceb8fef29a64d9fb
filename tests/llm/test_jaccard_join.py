import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.building import collect_row_counts
from tests.llm.building import documents, apply_random_edits, random_text, split_words
from tickermart.llm import jaccard_join
from tickermart.llm.jaccard_join import drop_near_duplicates, group_near_duplicates


def brute_force_components(rows: list[tuple], width: int, threshold: str) -> Counter:
    shingles = []
    for words in (split_words(text) for _, text in rows):
        shingles.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, 1))
            }
            - {()}
        )
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(threshold) * len(
            shingles[a] | shingles[b]
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (rows[index][0], len(shingles[index]), min_ids[index], len(components[index]))
        for index in range(len(rows))
    )


def compute_components(spark, rows, **options) -> Counter:
    members = group_near_duplicates(documents(spark, rows), **options).members
    return collect_row_counts(
        members, "doc_id", "n_shingles", "component_id", "component_size"
    )


@pytest.fixture
def compared_pairs(monkeypatch) -> list[int]:
    """Record the number of pairs in each overlap computation: pivot comparisons, then difference-based ones."""
    pair_counts = []
    original_overlaps = jaccard_join._overlaps

    def overlaps_spy(pairs, shingles):
        pair_counts.append(pairs.count)
        return original_overlaps(pairs, shingles)

    monkeypatch.setattr(jaccard_join, "_overlaps", overlaps_spy)
    return pair_counts


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.6")])
def test_near_duplicate_clusters_match_brute_force(
    spark, compared_pairs, width, threshold
):
    rng = random.Random(width)
    texts, boilerplate = [], random_text(rng, 60)
    for length in (12, 25, 40, 60, 90, 140, 400):
        variants = [random_text(rng, length)]
        for _ in range(40):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + length // (8 * width))
                )
            )
        texts += variants[3:]
    texts += [f"{random_text(rng, rng.randrange(12))} {boilerplate}" for _ in range(40)]
    texts += [random_text(rng, rng.randrange(9), vocabulary=6) for _ in range(60)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    rows += rows[::3] * 2
    assert compute_components(
        spark, rows, width=width, threshold=float(threshold)
    ) == brute_force_components(rows, width, threshold)
    assert all(compared_pairs)


def test_edge_case_rows_match_brute_force(spark, nothing_is_small):
    rng = random.Random(0)
    long_text = random_text(rng, 100_000)
    twelve_words = "a b c d e f g h i j k l"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "one\tTWO"),
        (6, "one"),
        (7, "É x"),
        (8, "é x"),
    ]
    rows += [
        (9, long_text),
        (10, apply_random_edits(rng, long_text, 500)),
        (11, long_text[: len(long_text) // 2]),
    ]
    # The first two share exactly nine of ten shingles; the third is just too short to match either.
    rows += [(12, twelve_words), (13, twelve_words[:-2]), (14, twelve_words[4:])]
    rows += [
        (15, "said twice"),
        (15, "said twice"),
        (4, "another text"),
        (None, twelve_words),
        (None, "no id"),
    ]
    assert compute_components(
        spark, rows, width=3, threshold=0.9, fragments=3
    ) == brute_force_components(rows, 3, "0.9")


def test_large_clusters_and_boilerplate_need_few_comparisons_per_document(
    spark, compared_pairs
):
    rng = random.Random(1)
    original = random_text(rng, 150)
    boilerplate = random_text(rng, 70)
    texts = [original] * 300 + [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(900)
    ]
    texts += [f"{boilerplate} {random_text(rng, 40)}" for _ in range(900)]
    result = group_near_duplicates(
        documents(spark, enumerate(texts)), width=3, threshold=0.9
    )
    assert result.members.where("component_id = 0").count() > 700
    assert result.links.where("similarity < 0.9").isEmpty()
    assert sum(compared_pairs) < 3 * 900


def test_cluster_near_larger_cluster_avoids_all_pairs_comparison(spark, compared_pairs):
    rng = random.Random(3)
    original = random_text(rng, 400)
    variant = apply_random_edits(rng, original, 14)
    texts = [apply_random_edits(rng, original, 2) for _ in range(900)] + [
        apply_random_edits(rng, variant, 1) for _ in range(300)
    ]
    members = group_near_duplicates(
        documents(spark, enumerate(texts)), width=3, threshold=0.9
    ).members
    assert collect_row_counts(members, "component_id") == {(0,): 900, (900,): 300}
    assert sum(compared_pairs) < 3 * len(texts)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = random.Random(2)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    docs = documents(
        spark,
        [
            (5, text),
            (3, apply_random_edits(rng, text, 2)),
            (7, other_text),
            (7, other_text),
            (8, None),
            (9, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_row_counts(deduped_df, "doc_id", "group") == Counter(
        (doc_id, "theirs") for doc_id in (3, 7, 8, 9)
    )

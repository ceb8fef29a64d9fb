import random
import re
from collections import Counter

import pytest

from tests.building import make_df, collect_row_counts
from tests.llm.building import (
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tickermart.llm.decontamination import drop_contaminated, find_leaks


def benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id bigint, text string", rows))


def brute_force_leaks(docs, items) -> Counter:
    def get_shingles(text, width):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    def get_widest_shingles(text):
        return next(
            filter(None, (get_shingles(text, width) for width in range(5, 0, -1))), None
        )

    item_shingles = [
        (item_id, shingles)
        for item_id, text in items
        if (shingles := get_widest_shingles(text))
    ]
    leaks = Counter()
    for doc_id, text in docs:
        doc_shingles = set().union(
            *(get_shingles(text, width) for width in range(1, 6))
        )
        leaks.update(
            (doc_id, n, len(shingles & doc_shingles), len(shingles))
            for n, shingles in item_shingles
            if len(shingles & doc_shingles) >= 0.8 * len(shingles)
        )
    return leaks


@pytest.mark.parametrize(
    "block_bytes", [2**20, 8000], ids=["one block", "several blocks"]
)
def test_leaks_match_brute_force(spark, block_bytes):
    rng = random.Random(0)
    items = list(
        enumerate(
            random_text(rng, length)
            for length in (2, 4, 5, 6, 9, 14, 20, 33, 60, 130, 300) * 3
        )
    )
    docs = []
    for _, item in items:
        words = item.split()
        split_item = f"{' '.join(words[len(words) // 2 :])} {random_text(rng, 700)} {' '.join(words[: len(words) // 2])}"
        for leak in (
            item,
            apply_random_edits(rng, item, 1),
            apply_random_edits(rng, item, 1 + len(words) // 18),
            split_item,
        ):
            prefix = random_text(rng, rng.randrange(300))
            suffix = random_text(rng, rng.randrange(9))
            docs.append((len(docs), f"{prefix} {leak} {suffix}"))
    reformatted_item = "“" + items[7][1].upper().replace(" ", ",\n") + "”"
    docs += [
        (-1, None),
        (-2, ""),
        (-3, "?!"),
        (-4, f"{random_text(rng, 100_000)} {reformatted_item}"),
    ]
    docs += [(None, items[5][1]), docs[0]]
    items += [(-1, None), (-2, "..."), (None, items[6][1]), items[8]]

    expected = brute_force_leaks(docs, items)
    assert (-4, 7, 29, 29) in expected and any(
        n_shared == 0.8 * n_shingles for _, _, n_shared, n_shingles in expected
    )
    leaks_df = find_leaks(
        documents(spark, docs), benchmark(spark, items), block_bytes=block_bytes
    )
    assert (
        collect_row_counts(leaks_df, "doc_id", "item_id", "n_shared", "n_shingles")
        == expected
    )


def test_shared_boilerplate_is_not_flagged_as_leak(spark):
    rng = random.Random(1)
    boilerplate = "which of the following made up answers is the right one"
    items = [(n, f"{boilerplate} {random_text(rng, 20)}") for n in range(2000)]
    docs = [
        (n, f"{random_text(rng, 30)} {boilerplate} {random_text(rng, 30)}")
        for n in range(500)
    ] + [(-1, items[7][1])]
    assert collect_row_counts(
        find_leaks(documents(spark, docs), benchmark(spark, items)), "doc_id", "item_id"
    ) == {(-1, 7): 1}


def test_keeps_clean_documents_and_preserves_columns(spark, either_size):
    item = "which of these made up rivers is the longest"
    rows = [
        (1, f"Quiz: {item}?"),
        (1, "clean"),
        (2, "which of these made up hills"),
        (3, None),
        (None, item),
    ]
    docs = documents(spark, rows)
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert clean_df.columns == docs.columns
    assert collect_row_counts(clean_df, "doc_id", "leaks") == Counter(
        (doc_id, "theirs") for doc_id in (1, 2, 3)
    )


def test_empty_documents_or_benchmark_produce_no_leaks(spark):
    rows = [(1, "a text of at least five words")]
    assert find_leaks(documents(spark, rows), benchmark(spark, [])).isEmpty()
    assert find_leaks(documents(spark, []), benchmark(spark, rows)).isEmpty()
    assert find_leaks(documents(spark, [(1, None)]), benchmark(spark, rows)).isEmpty()

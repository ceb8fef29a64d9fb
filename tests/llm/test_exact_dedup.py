from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.building import collect_row_counts
from tests.llm.building import documents
from tickermart.llm import exact_dedup
from tickermart.llm.exact_dedup import (
    drop_exact_duplicates,
    group_exact_duplicates,
    sha256,
)

LONG_TEXT = "long " * 300_000
ROWS = [
    *[
        (1, "Same text"),
        (2, "same TEXT"),
        (3, "same text "),
        (4, "É"),
        (5, "é"),
        (6, None),
        (7, ""),
    ],
    *[(8, LONG_TEXT + "a"), (9, LONG_TEXT + "A"), (10, LONG_TEXT + "b")],
    *[
        (11, "twice"),
        (11, "twice"),
        (1, "another text under the first id"),
        (None, "same text"),
        (None, "no id"),
    ],
]
EXPECTED_GROUPS = [
    (1, 2, 3),
    (2, 2, 3),
    (3, 3, 1),
    (4, 4, 1),
    (5, 5, 1),
    (6, 7, 2),
    (7, 7, 2),
    (8, 9, 2),
    (9, 9, 2),
]
EXPECTED_GROUPS += [
    (10, 10, 1),
    (11, 11, 2),
    (11, 11, 2),
    (1, 1, 1),
    (None, 2, 3),
    (None, None, 1),
]


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda text: F.length(text) % 2],
    ids=["strong digest", "colliding digest"],
)
def test_groups_by_full_text_regardless_of_hash_collisions(spark, digest):
    groups_df = group_exact_duplicates(documents(spark, ROWS), digest=digest, salts=2)
    expected = Counter(
        (doc_id, keep_id, size, doc_id == keep_id)
        for doc_id, keep_id, size in EXPECTED_GROUPS
    )
    assert (
        collect_row_counts(groups_df, "doc_id", "keep_id", "group_size", "kept")
        == expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark, either_size):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_row_counts(deduped_df, "doc_id", "kept") == Counter(
        (n, "theirs") for n in (2, 3, 4, 5, 7, 9, 10, 11, 1, None)
    )


def test_hot_key_is_aggregated_across_salts(spark):
    docs = spark.range(3000, numPartitions=12).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    groups = collect_row_counts(
        group_exact_duplicates(docs, salts=4).where("group_size > 1"),
        "keep_id",
        "group_size",
    )
    assert groups == {(2997, 1000): 1000}


def test_aggregates_only_texts_with_duplicate_digests(spark, monkeypatch):
    combine_inputs = []
    original_combine = exact_dedup._combine
    monkeypatch.setattr(
        exact_dedup,
        "_combine",
        lambda df, salts: combine_inputs.append(df) or original_combine(df, salts),
    )
    groups_df = group_exact_duplicates(
        documents(spark, enumerate(["once", "twice", "TWICE", "also once"]))
    )
    assert collect_row_counts(*combine_inputs, "content") == {("twice",): 2}
    assert collect_row_counts(
        groups_df.where("kept"), "doc_id", "group_size"
    ) == Counter([(0, 1), (2, 2), (3, 1)])

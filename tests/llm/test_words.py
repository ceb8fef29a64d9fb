"""Compare the vectorized NumPy operations with pure Python equivalents."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import split_words
from tickermart.llm.arrays import Ragged, concat_rowwise, iter_slices
from tickermart.llm.words import Words, hash_shingles

PIECES = [
    "a",
    "B",
    "b",
    "é",
    "É",
    "\0",
    "abcdefgh",
    "\x1c",
    "\xa0",
    " ",
    " ",
    "\n",
    "\v",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=25).map("".join), min_size=1, max_size=6
)
ROWS = st.lists(st.lists(st.integers(0, 5), max_size=6), max_size=6)


def to_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged.of_lists(pa.array(rows, pa.list_(pa.int64())))


def to_lists(ragged: Ragged) -> list[list[int]]:
    return [row.tolist() for row in ragged]


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_shingles_map_one_to_one_to_hashes(texts, width):
    words = Words.between_spaces(pa.array(["skipped", *texts])[1:])
    pairs = set()
    for index, (text, hashes) in enumerate(
        zip(texts, hash_shingles(words.hashes(), width), strict=True)
    ):
        tokens = split_words(text)
        assert words.of_text(index) == [word.encode() for word in tokens]
        starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
        pairs |= set(
            zip(
                (tuple(tokens[start : start + width]) for start in starts),
                hashes.tolist(),
                strict=True,
            )
        )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_normalizes_unicode_punctuation_and_case():
    words = Words.without_punctuation(pa.array(["“ÉTÉ”—x_1,\xa0Ж."]))
    assert words.of_text(0) == [word.encode() for word in ("été", "x", "1", "ж")]


@settings(deadline=None, database=None)
@given(ROWS)
def test_ragged_operations_match_python_lists(rows):
    ragged = to_ragged(rows)
    distinct, counts = ragged.tallies()
    assert ragged.sums().tolist() == [sum(row) for row in rows]
    assert to_lists(ragged.where(ragged.values > 2)) == [
        [value for value in row if value > 2] for row in rows
    ]
    assert to_lists(ragged.take(np.arange(len(rows))[::-1])) == rows[::-1]
    assert to_lists(concat_rowwise(ragged, distinct)) == [
        row + sorted(set(row)) for row in rows
    ]
    assert counts.tolist() == [
        count for row in rows for _, count in sorted(Counter(row).items())
    ]


def test_slices_respect_byte_limit_unless_single_value_exceeds_it():
    texts = pa.array(["a" * 40] * 20 + ["b" * 500, "c"])
    chunks = list(iter_slices(texts, 200))
    assert pa.concat_arrays(chunks) == texts
    assert all(chunk.nbytes <= 200 or len(chunk) == 1 for chunk in chunks)

import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_df
from tests.llm.building import documents, get_executed_plan, random_text
from tickermart.llm.arrays import Ragged
from tickermart.llm.bpe import DEFAULT_VOCABULARY, Tokenizer, decode, encode, round_trip
from tickermart.llm.merge_tree import MergeTable

PIECES = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "'s",
    "'",
    "'LL",
    "the",
    "É",
    "12",
    "...",
    "<|endoftext|>",
    "<|",
]
PIECES += [
    "\0",
    "'l",
    "l",
    "'re",
    "'v",
    "e",
    "'t",
    "'m",
    "'d",
    "\x85",
    "\u2003",
    "½",
    "\u0301",
    "\U0001f600",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES) | st.text(max_size=3), max_size=20).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@pytest.mark.parametrize("n_pieces", [8, 400], ids=["one by one", "in step"])
def test_merge_table_applies_leftmost_lowest_rank_merge_first(n_pieces):
    # Some merges rank ahead of the merges that produce their inputs.
    pairs = [(3, 3), (0, 0), (1, 0), (3, 0), (0, 1), (4, 3), (2, 2), (1, 1), (9, 4)]

    def reference_merge(symbols: list[int]) -> list[int]:
        while candidates := [
            (pairs.index(pair), pos)
            for pos, pair in enumerate(pairwise(symbols))
            if pair in pairs
        ]:
            rank, pos = min(candidates)
            symbols = [*symbols[:pos], rank + 2, *symbols[pos + 2 :]]
        return symbols

    rng = random.Random(0)
    pieces = [rng.choices([0, 0, 1], k=rng.randrange(40)) for _ in range(n_pieces)]
    merges = MergeTable(*np.array(pairs).T, np.arange(len(pairs)) + 2)
    assert [
        row.tolist() for row in merges.apply(Ragged.of_lists(pa.array(pieces)))
    ] == list(map(reference_merge, pieces))


@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS)
def test_token_ids_match_tokenizers_library(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert [row.tolist() for row in ids] == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


def test_round_trip_handles_edge_case_rows(spark, tokenizer, library):
    rng = random.Random(0)
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(rng, 50_000)),
        (4, random_text(rng, 8000).replace(" ", "")),
        (5, " " * 999),
    ]
    docs = documents(spark, [*rows, (6, "twice"), (6, "twice"), (None, "no id")])
    two_step_df = decode(encode(docs, tokenizer), tokenizer)
    round_trip_df = round_trip(docs, tokenizer)
    assert get_executed_plan(round_trip_df).count("ArrowEvalPython") == 1
    for result in (two_step_df.collect(), round_trip_df.collect()):
        assert len(result) == 8
        for row in result:
            assert (
                row.token_ids
                == library.encode(row.text or "", add_special_tokens=False).ids
            )
            assert (row.decoded, row.tokens) == (row.text or "", "theirs")


def test_decoding_arbitrary_ids_matches_tokenizers_library(spark, tokenizer, library):
    id_lists = [[64, 127], [127, 102, 50256, 999_999], [172, 253, 64], []]
    df = make_df(
        spark, "token_ids array<int>", [(ids,) for ids in [*id_lists, None, [64, None]]]
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "a",
    ]
    assert [row.decoded for row in decode(df, tokenizer).collect()] == expected


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

"""Helpers for building small synthetic corpora for the text operator tests."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key content digest salt keep_id kept group node token tokens label lot features score scores found "
    "event count leaks item spans candidates hint_0 token_ids payload page original turns place"
).split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def make_word(word_id: int) -> str:
    return "".join(
        "ba de fi go hu ka le mi no pu".split()[int(digit)] for digit in str(word_id)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply n_edits random word substitutions, deletions or insertions to the text."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[pos : pos + n_deleted] = [make_word(rng.randrange(10**6))] * n_inserted
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", ascii_lower(text))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

"""Unigram language model with additive smoothing, used as a baseline for other language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickermart.llm.arrays import Ragged
from tickermart.llm.scoring import EventExtractor, count_events
from tickermart.llm.words import Words
from tickermart.operators.pinning import pin_table

_END_TOKEN = 0


@dataclass(frozen=True)
class UnigramModel:
    """Word counts keyed by 64-bit hash. See `scoring.score_documents` for usage.

    With N training tokens, vocabulary size V and smoothing s, a token seen c times has probability
    (c + s) / (N + s (V + 1)).
    """

    counts: DataFrame
    n_tokens: int
    n_kinds: int
    smoothing: float

    @classmethod
    def train(cls, docs: DataFrame, smoothing: float = 0.5) -> "UnigramModel":
        """Count ASCII-lowercased tokens split on ASCII whitespace, plus one end token per text."""
        counts = pin_table(
            count_events(docs, _tokenize), total=F.expr("coalesce(sum(count), 0)")
        )
        return cls(counts.rows, counts.metrics["total"], counts.count, smoothing)

    @property
    def events(self) -> EventExtractor:
        return _tokenize

    def known_events(self) -> DataFrame:
        return self.counts.withColumn("log10_p", self._log10_p())

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        with_counts = df.join(self.counts, "event", "left")
        return with_counts.withColumns(
            {"log10_p": self._log10_p(), "known": F.isnotnull("count")}
        ).drop("count")

    def _log10_p(self) -> Column:
        return F.log10(
            (F.zeroifnull("count") + self.smoothing)
            / (self.n_tokens + self.smoothing * (self.n_kinds + 1))
        )


def _tokenize(texts: pa.Array) -> Ragged:
    word_hashes = Words.between_spaces(texts).hashes()
    return Ragged.of_sizes(
        np.insert(word_hashes.values, word_hashes.offsets[1:], _END_TOKEN),
        word_hashes.sizes + 1,
    )

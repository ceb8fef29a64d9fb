"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Pairwise interactions capture patterns that a linear model cannot. For example, a high symbol ratio is
normal alongside some words but indicates low quality alongside others.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tickermart.llm.arrays import Ragged, apply_kernel, sigmoid
from tickermart.llm.documents import sanitize_text
from tickermart.llm.factorisation import FactorisationMachine
from tickermart.llm.training import (
    FEATURES_SCHEMA,
    Features,
    collect_sample,
    sample_labelled_docs,
)
from tickermart.llm.words import Words

# Byte classes whose ratios are used as features: uppercase letters, digits, newlines, punctuation and symbols.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:?",
    "!#$%&*+/<=>@\\^_`{|}~",
)
_N_STATISTICS = len(_BYTE_CLASSES) + 5
# Statistics are clipped to this many standard deviations from the mean.
_MAX_Z_SCORE = 6


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier.

    Attributes:
        buckets: Number of hash buckets for word and metadata features. In the feature vector they are
            followed by the text statistics and then a bias term.
        centres: Mean of each statistic, subtracted before dividing by the matching entry of `spreads`.
    """

    metadata: tuple[str, ...]
    buckets: int
    centres: np.ndarray
    spreads: np.ndarray
    machine: FactorisationMachine

    def probabilities(self, inputs: pa.StructArray) -> pa.Array:
        features = _standardise(
            _extract_features(inputs, self.buckets), self.centres, self.spreads
        )
        return pa.array(sigmoid(self.machine.logits(features)))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    buckets: int = 2**17,
    epochs: int = 2,
    max_rows: int = 10_000,
    max_cells: int = 4_000_000,
) -> QualityModel:
    """Fit a model on a bounded sample of the labelled documents. If there are none, every score is 0.5.

    Args:
        labels: doc_id and quality (1 for a good document, 0 for a bad one). Nulls are ignored.
        metadata: Additional columns of `docs` to use as features. Numeric values are bucketed by order of
            magnitude, and null is treated as its own value.
        rank: Number of latent factors per feature.
        max_rows: Maximum number of documents in the sample.
        max_cells: Maximum number of feature values in the sample.
    """
    inputs = docs.select("doc_id", _build_inputs(docs, metadata).alias("inputs"))
    sample = sample_labelled_docs(
        inputs, labels.selectExpr("doc_id", "int(boolean(quality)) AS label"), max_rows
    )
    features_col = apply_kernel(
        lambda batch: _extract_features(batch, buckets).to_structs(),
        F.col("inputs"),
        FEATURES_SCHEMA,
    )
    features, targets = collect_sample(
        sample.withColumn("features", features_col), max_cells
    )

    statistics = (
        features.values[_statistic_indices(features)]
        if len(features)
        else np.zeros((1, _N_STATISTICS))
    )
    means = statistics.mean(axis=0)
    stds = statistics.std(axis=0) + 1e-3
    n_features = buckets + _N_STATISTICS + 1
    fm = FactorisationMachine.fit(
        _standardise(features, means, stds),
        targets.to_numpy(),
        n_features,
        rank,
        epochs,
    )
    return QualityModel(tuple(metadata), buckets, means, stds, fm)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace a `score` column with the probability that each document is high quality.

    Null text is scored as an empty string, and long text is not truncated. Rows are scored independently:
    equal inputs get equal scores, other columns and duplicate rows are preserved, and empty input gives
    empty output.
    """
    return docs.withColumn(
        "score",
        apply_kernel(
            model.probabilities, _build_inputs(docs, model.metadata), "double"
        ),
    )


def _build_inputs(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Build a struct of the text and a hash of each metadata column's name and value."""

    def bucket_if_numeric(column: str) -> Column:
        is_numeric = isinstance(docs.schema[column].dataType, NumericType)
        return F.rint(F.asinh(column)) if is_numeric else F.col(column)

    hashes = F.array(
        *(F.xxhash64(F.lit(column), bucket_if_numeric(column)) for column in metadata)
    ).cast("array<bigint>")
    return F.struct(sanitize_text().alias("text"), hashes.alias("metadata"))


def _extract_features(inputs: pa.StructArray, buckets: int) -> Features:
    """Extract square-rooted term frequencies (unit L2 norm), metadata, text statistics and a bias term per text."""
    texts = inputs.field("text")
    words = Words.between_spaces(texts)
    hashes = words.hashes()
    columns, counts = hashes.holding(
        (hashes.values % buckets).astype(np.int32)
    ).tallies()
    n_words = np.maximum(hashes.sizes, 1)
    term_freqs = counts / n_words[columns.owners]

    repeats_previous = np.append(
        False, (np.diff(hashes.values) == 0) & (np.diff(hashes.owners) == 0)
    )
    statistics = [
        np.log(n_words),
        np.log1p(hashes.holding(words.lengths).sums() / n_words),
        columns.sizes / n_words,
        columns.holding(term_freqs**2).sums(),
        hashes.holding(repeats_previous[: len(hashes.values)]).sums(np.int64) / n_words,
        *_byte_class_ratios(Ragged.of_bytes(texts)),
    ]
    metadata = (
        Ragged.of_lists(inputs.field("metadata")).values.reshape(len(inputs), -1)
        % buckets
    )
    return (
        Features(columns, np.sqrt(term_freqs).astype(np.float32))
        .extended(metadata, np.ones(metadata.shape))
        .extended(
            buckets + np.arange(_N_STATISTICS + 1),
            np.column_stack([*statistics, np.ones(len(inputs))]),
        )
    )


def _byte_class_ratios(texts: Ragged) -> np.ndarray:
    """Return, for each byte class, the fraction of each text's bytes in that class."""
    lookup_table = bytearray(256)
    for class_id, chars in enumerate(_BYTE_CLASSES, 1):
        for byte in chars.encode():
            lookup_table[byte] = class_id
    class_ids = np.frombuffer(texts.values.tobytes().translate(lookup_table), np.uint8)
    matched = texts.holding(class_ids).where(class_ids > 0)
    counts = np.bincount(
        matched.owners * len(_BYTE_CLASSES) + matched.values - 1,
        minlength=len(texts) * len(_BYTE_CLASSES),
    )
    return counts.reshape(len(texts), -1).T / np.maximum(texts.sizes, 1)


def _statistic_indices(features: Features) -> np.ndarray:
    return features.columns.offsets[1:, None] + np.arange(-_N_STATISTICS - 1, -1)


def _standardise(features: Features, means: np.ndarray, stds: np.ndarray) -> Features:
    values = features.values.copy()
    indices = _statistic_indices(features)
    values[indices] = ((values[indices] - means) / stds).clip(
        -_MAX_Z_SCORE, _MAX_Z_SCORE
    )
    return Features(features.columns, values)

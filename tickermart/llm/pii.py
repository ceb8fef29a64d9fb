"""PII detection by weak supervision, using only built-in Spark functions.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on them (see `pii_labelers`).
Candidates across the corpus are counted by combination of votes and features, giving at most a few hundred
combinations per PII type. From these counts, expectation-maximisation estimates each labeler's reliability
and trains a span classifier (see `label_model`), which is then applied as a column expression.

Texts are read once and never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickermart.llm.documents import sanitize_text
from tickermart.llm.label_model import SpanClassifier
from tickermart.llm.pii_labelers import PII_TYPES, PiiType
from tickermart.scratch import store

# Number of characters of context before a candidate.
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class PiiResult:
    """The result of `detect_pii`.

    Attributes:
        documents: One row per input row with doc_id and spans. Spans are sorted by PII type order, then by start.
            Each has kind, start, end (zero-based code point offsets, end exclusive), value, probability and certain.
        classifiers: The fitted classifier for each PII type that had candidates.
    """

    documents: DataFrame
    classifiers: dict[str, SpanClassifier]


def detect_pii(
    docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES, threshold: float = 0.5
) -> PiiResult:
    """Detect PII spans in the full text of each document.

    For types marked `certain`, the regex labeler alone decides whether a candidate is accepted. Other candidates
    need a positive vote and a probability strictly above the threshold, and must not be nested in another span.
    Null and empty texts have no spans. Every row is returned, including those with null or duplicate ids.
    Extra columns are ignored, and empty input produces an empty result.
    """
    hint_columns = {
        hint: f"hint_{i}"
        for i, hint in enumerate(dict.fromkeys(pii_type.hint for pii_type in pii_types))
    }
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    with_hints = texts.withColumns(
        {column: F.col("text").rlike(hint) for hint, column in hint_columns.items()}
    )
    per_type = (
        F.when(F.col(hint_columns[pii_type.hint]), _candidates(pii_type, i))
        for i, pii_type in enumerate(pii_types)
    )
    candidates_col = F.flatten(F.array_compact(F.array(*per_type))).alias("candidates")
    rows = store(
        with_hints.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", candidates_col
        )
    )

    candidates = rows.select("row", F.inline("candidates"))
    classifiers = _fit_classifiers(candidates)
    spans = _select_spans(
        candidates.withColumn("probability", _predict_probability(classifiers)),
        pii_types,
        threshold,
    )
    documents = rows.join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )
    return PiiResult(
        documents,
        {
            pii_types[type_id].name: classifier
            for type_id, classifier in classifiers.items()
        },
    )


def _candidates(pii_type: PiiType, type_id: int) -> Column:
    """Extract a text's candidates for one PII type. `advance` is each end offset relative to the previous one."""

    def build_candidate(value: Column, index: Column, gaps: Column) -> Column:
        before = F.right(gaps[index], F.lit(_CONTEXT_CHARS))
        after = F.left(gaps[index + 1], F.lit(1))
        votes = (
            F.coalesce(2 * vote.cast("int") - 1, F.lit(0))
            for vote in pii_type.votes(value, before)
        )
        return F.struct(
            F.lit(type_id).alias("kind_no"),
            index.alias("place"),
            (F.length(gaps[index]) + F.length(value)).alias("advance"),
            value.alias("value"),
            F.array(*votes).alias("votes"),
            F.array(*_span_features(value, before, after))
            .cast("array<int>")
            .alias("traits"),
        )

    def build_candidates(matches: Column) -> Column:
        gaps = F.split("text", pii_type.pattern)
        candidates = _let(
            gaps,
            lambda gaps: F.transform(
                matches, lambda value, i: build_candidate(value, i, gaps)
            ),
        )
        return F.when(F.size(matches) > 0, candidates)

    return _let(
        F.regexp_extract_all("text", F.lit(pii_type.pattern), 0), build_candidates
    )


def _let(value: Column, func) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _span_features(value: Column, before: Column, after: Column) -> list[Column]:
    """Flag whether a span is delimited, follows a label, starts a sentence, is long, or has a run of one character."""
    return [
        before.rlike(r"(?:^|[\s(<])\z") & after.rlike(r"^[\s.,;:!?)>]?\z"),
        before.rlike(r"[:=]\s*\z"),
        before.rlike(r"(?:^|[.!?]\s|\n)\z"),
        F.length(value) >= 14,
        value.rlike(r"(.)\1{4}"),
    ]


def _fit_classifiers(candidates: DataFrame) -> dict[int, SpanClassifier]:
    combinations = candidates.groupBy("kind_no", "votes", "traits").count()
    per_type = combinations.groupBy("kind_no").agg(
        F.sort_array(F.collect_list(F.struct("votes", "traits", "count")))
    )
    return {
        type_id: SpanClassifier.fit(*map(np.array, zip(*rows, strict=True)))
        for type_id, rows in per_type.collect()
    }


def _predict_probability(classifiers: Mapping[int, SpanClassifier]) -> Column:
    def weighted_sum(column: str, weights: np.ndarray) -> Column:
        return sum(
            F.col(column)[i] * weight for i, weight in enumerate(weights.tolist())
        )

    def log_odds(model: SpanClassifier) -> Column:
        return (
            model.bias
            + weighted_sum("traits", model.trait_weights)
            + weighted_sum("votes", model.vote_weights)
        )

    logits_by_type = (
        F.when(F.col("kind_no") == type_id, log_odds(model))
        for type_id, model in classifiers.items()
    )
    return 1 / (1 + F.exp(-F.coalesce(*logits_by_type, F.lit(0.0))))


def _select_spans(
    candidates: DataFrame, pii_types: Sequence[PiiType], threshold: float
) -> DataFrame:
    """Return `row` and `spans` for texts with accepted spans. All steps share a single shuffle of the candidates."""
    type_window = Window.partitionBy("row", "kind_no").orderBy("place")
    outer_first_window = Window.partitionBy("row").orderBy(
        "start", F.desc("end"), F.desc("certain"), "kind_no"
    )
    max_prev_end = F.max("end").over(
        outer_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_expr = "struct(kind, start, end, value, probability, certain) AS span"
    return (
        candidates.repartition("row")
        .withColumn("end", F.sum("advance").over(type_window))
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn(
            "kind", F.lit([pii_type.name for pii_type in pii_types])[F.col("kind_no")]
        )
        .withColumn(
            "certain",
            F.lit([pii_type.certain for pii_type in pii_types])[F.col("kind_no")],
        )
        .where(
            f"if(certain, votes[0] = 1, array_contains(votes, 1) AND probability > {threshold}D)"
        )
        .withColumn("reach", max_prev_end)
        .where("certain OR end > coalesce(reach, 0)")
        .groupBy("row")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(kind_no, start, {span_expr}))).span AS spans"
            )
        )
    )

"""Shared event counting and document scoring for count-based language models.

An event is a 64-bit integer, such as a hashed word or a byte with its context. Models grow with the corpus,
so they are kept as DataFrames. Tasks receive a bounded lookup table of the most frequent events, which cover
nearly all of a text and would be hot keys in a join. The remaining events are joined to the model.
"""

import math
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.llm.arrays import (
    Ragged,
    apply_kernel,
    map_batches,
    iter_slices,
    make_struct_array,
)
from tickermart.llm.documents import sanitize_text
from tickermart.scratch import store

EventExtractor = Callable[[pa.Array], Ragged]

# 16 MiB per model.
MAX_COMMON_EVENTS = 2**20

_MAX_PENDING_COUNTS = 2**20
_PARTIAL_SCORE_SCHEMA = "struct<n_events: bigint, log10_p: double, rare: array<bigint>>"


class LanguageModel(Protocol):
    @property
    def events(self) -> EventExtractor:
        """The function that extracts events from texts. It runs on executors."""

    def known_events(self) -> DataFrame:
        """Return event, count and log10_p for every event seen in training."""

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add `log10_p` and a `known` flag for each row's `event`, which may be unseen."""


def count_events(docs: DataFrame, extract_events: EventExtractor) -> DataFrame:
    """Return event and count across all texts, using bounded-memory map-side aggregation before the shuffle."""

    def merge_counts(counts: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(counts)
            .group_by("event", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return pa.table({"event": totals["event"], "count": totals["count_sum"]})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for texts in (
            chunk for batch in batches for chunk in iter_slices(batch["text"])
        ):
            chunk_counts = pc.value_counts(extract_events(texts).values.view(np.int64))
            pending.append(pa.table(chunk_counts.flatten(), ["event", "count"]))
            if sum(map(len, pending[1:])) > _MAX_PENDING_COUNTS:
                pending = [merge_counts(pending)]
            if len(pending[0]) > _MAX_PENDING_COUNTS:
                yield from pending.pop(0).to_batches()
        if pending:
            yield from merge_counts(pending).to_batches()

    partial_counts = map_batches(
        docs.select(sanitize_text().alias("text")),
        count_partition,
        "event bigint, count bigint",
    )
    return partial_counts.groupBy("event").agg(F.sum("count").alias("count"))


def score_documents(
    docs: DataFrame, common_events: int = MAX_COMMON_EVENTS, **models: LanguageModel
) -> DataFrame:
    """Return each row's doc_id and a struct of n_events, n_known and log10_p named after each model.

    Null text is scored as an empty string, and long text is not truncated. Rows are scored independently,
    so ids may be null or duplicated. Other columns are ignored, and empty input gives empty output.

    Args:
        common_events: Maximum number of events per model held in task memory. Does not affect the scores.
    """
    scorers = {
        name: _make_partial_scorer(
            model.events, _get_most_frequent_events(model, common_events)
        )
        for name, model in models.items()
    }
    scores = apply_kernel(
        lambda texts: make_struct_array(
            **{name: scorer(texts) for name, scorer in scorers.items()}
        ),
        sanitize_text(),
        f"struct<{', '.join(f'{name}: {_PARTIAL_SCORE_SCHEMA}' for name in models)}>",
    )
    partial_scores = store(
        docs.select("doc_id", scores.alias("scores")).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    result = partial_scores.select("row", "doc_id")
    for name, model in models.items():
        model_scores = partial_scores.select("row", f"scores.{name}.*")
        common_scores = model_scores.selectExpr(
            "row", "n_events", "n_events - size(rare) AS n_known", "log10_p"
        )
        rare_scores = model.with_probabilities(
            model_scores.selectExpr("row", "explode(rare) AS event")
        )
        totals = F.struct(
            *(
                F.sum(column).alias(column)
                for column in ("n_events", "n_known", "log10_p")
            )
        )
        combined_scores = common_scores.union(
            rare_scores.selectExpr("row", "0", "int(known)", "log10_p")
        )
        result = result.join(
            combined_scores.groupBy("row").agg(totals.alias(name)), "row"
        )
    return result.drop("row")


def _get_most_frequent_events(model: LanguageModel, limit: int) -> pa.Table:
    """Return event and log10_p for up to `limit` most frequent events, using a count histogram to avoid a sort."""
    known_events = model.known_events().withColumn(
        "level", F.floor(8 * F.log2("count"))
    )
    min_level, remaining = math.inf, limit
    for level, n_events in sorted(
        known_events.groupBy("level").count().collect(), reverse=True
    ):
        if (remaining := remaining - n_events) < 0:
            break
        min_level = level
    return (
        known_events.where(F.col("level") >= min_level)
        .select("event", "log10_p")
        .toArrow()
    )


def _make_partial_scorer(
    extract_events: EventExtractor, lookup_table: pa.Table
) -> Callable[[pa.Array], pa.Array]:
    event_index = pd.Index(lookup_table["event"].to_numpy())
    # Lookup misses get index -1, which selects the trailing 0. They are scored later by the join.
    log10_p = np.append(lookup_table["log10_p"].to_numpy(), 0.0)

    def score(texts: pa.Array) -> pa.Array:
        events = extract_events(texts)
        indices = event_index.get_indexer(events.values.view(np.int64))
        sums = events.holding(log10_p[indices]).sums()
        return make_struct_array(
            n_events=events.sizes,
            log10_p=sums,
            rare=events.where(indices < 0).to_lists(),
        )

    return score

"""Pretrained byte-level prediction by partial matching (PPM) model (Cleary and Witten, 1984; Moffat, 1990).

Each byte is predicted from the longest context in which it was observed. A context with d distinct bytes
in n observations escapes to the next shorter context with probability d / (n + d) (method C). Its observed
bytes are then excluded from the shorter context. Below the empty context, the remaining bytes are uniform.

A context's observed bytes are a superset of those of any longer context that extends it. The exclusion set
therefore depends only on the node, so each node stores its full escape cost and scoring is stateless.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.llm.arrays import Ragged
from tickermart.llm.scoring import EventExtractor, count_events
from tickermart.llm.words import sliding_int64_view, wrap_with_markers
from tickermart.operators.keyed import join_aggregate
from tickermart.scratch import store

# Start padding and end-of-text markers. Neither byte occurs in valid UTF-8.
START, END = b"\xff", b"\xfe"
ALPHABET_SIZE = 256


@dataclass(frozen=True)
class PpmModel:
    """A trie of byte contexts stored as a DataFrame. See `scoring.score_documents` for usage.

    Attributes:
        trie: One row per node: depth, context (the last `depth` bytes packed into an integer), counts (by next
            byte), mass (n + d) and escape (log10 of the escape probability, renormalised for exclusion).
    """

    order: int
    trie: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> "PpmModel":
        """Count the bytes following each context of up to `order` bytes in the full, ASCII-lowercased texts."""
        if not 1 <= order <= 6:
            raise ValueError(f"The order must be from 1 to 6, not {order}.")
        max_order_counts = store(
            count_events(docs, partial(_encode_byte_ngrams, order=order))
        )
        # Update exclusion: a context counts a byte once per distinct next-longer context it was observed in.
        lower_order_counts = (
            max_order_counts.selectExpr(
                "event", f"explode(sequence(0, {order - 1})) AS depth"
            )
            .selectExpr("depth", f"{_last_bytes('event', 'depth + 2')} AS event")
            .distinct()
            .groupBy("depth", F.expr(f"{_last_bytes('event', 'depth + 1')} AS event"))
            .count()
        )
        nodes = store(
            lower_order_counts.unionByName(
                max_order_counts.withColumn("depth", F.lit(order))
            )
            .groupBy("depth", F.expr("shiftright(event, 8) AS context"))
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(int(event & 255), count))) AS counts"
                ),
                F.expr("sum(count + 1) AS mass"),
            )
        )
        return cls(order, store(_with_escapes(nodes)))

    @property
    def events(self) -> EventExtractor:
        return partial(_encode_byte_ngrams, order=self.order)

    def known_events(self) -> DataFrame:
        leaves = self.trie.where(F.col("depth") == self.order).selectExpr(
            "*", "explode(counts) AS (byte, count)"
        )
        return leaves.selectExpr(
            "shiftleft(context, 8) | byte AS event",
            "count",
            "log10(count / mass) AS log10_p",
        )

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        byte_log10_p_sql = f"coalesce(max_by(log10(count / mass), seen_depth), {-math.log10(ALPHABET_SIZE)}D)"
        probabilities = (
            df.select("event")
            .distinct()
            .selectExpr("event", f"explode(sequence(0, {self.order})) AS depth")
            .withColumn("context", F.expr(_last_bytes("shiftright(event, 8)", "depth")))
            .join(self.trie, ["depth", "context"], "left")
            .withColumn("count", F.expr("try_element_at(counts, int(event & 255))"))
            .withColumn("seen_depth", F.expr("if(count IS NULL, NULL, depth)"))
            .groupBy("event")
            .agg(
                F.expr(
                    f"coalesce(sum(escape) FILTER (WHERE count IS NULL), 0) + {byte_log10_p_sql} AS log10_p"
                ),
                F.expr(f"max(seen_depth) <=> {self.order} AS known"),
            )
        )
        return join_aggregate(df, probabilities, ["event"])


def _with_escapes(nodes: DataFrame) -> DataFrame:
    parents = nodes.selectExpr(
        "depth + 1 AS depth",
        "context AS suffix",
        "counts AS their_counts",
        "mass AS their_mass",
    )
    excluded_sql = (
        "aggregate(map_keys(counts), 0L, (total, byte) -> total + their_counts[byte])"
    )
    renorm_sql = f"if(depth = 0, {ALPHABET_SIZE} / ({ALPHABET_SIZE} - size(counts)), their_mass / (their_mass - {excluded_sql}))"
    return (
        nodes.withColumn("suffix", F.expr(_last_bytes("context", "depth - 1")))
        .join(parents, ["depth", "suffix"], "left")
        .selectExpr(
            "depth",
            "context",
            "counts",
            "mass",
            f"log10(size(counts) / mass * {renorm_sql}) AS escape",
        )
    )


def _last_bytes(value_sql: str, count: str) -> str:
    return f"({value_sql} & shiftleft(1L, 8 * ({count})) - 1)"


def _encode_byte_ngrams(texts: pa.Array, order: int) -> Ragged:
    """Pack each byte of each text, including the end marker, into an integer with its `order` preceding bytes."""
    padded = wrap_with_markers(texts, START * order, END)
    data = padded.values.tobytes().lower() + START * 7
    events = sliding_int64_view(data, ">u8").astype(np.uint64) >> 8 * (7 - order)
    is_predicted = np.frombuffer(data, np.uint8, len(events), order) != ord(START)
    return Ragged.of_sizes(events[is_predicted], padded.sizes - order)

"""Materialize (pin) a DataFrame for reuse and collect its size metrics in the same pass."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tickermart.operators.sieve import exceeds_bloom_capacity, split_by_bloom_filter
from tickermart.scratch import checkpoint, store

# Broadcast threshold in bytes; 0 disables broadcasting of pinned DataFrames.
BROADCAST_SETTING = "spark.tickermart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class Pinned:
    """A DataFrame materialized in shared storage, with the metrics observed during the write.

    Attributes:
        small: Whether the estimated in-memory size is within the broadcast threshold.
    """

    rows: DataFrame
    count: int
    small: bool
    metrics: dict[str, Any]

    @property
    def overfills_filter(self) -> bool:
        """Whether the key count may exceed the capacity of the Bloom filter used by `split`."""
        return not self.small and exceeds_bloom_capacity(
            self.count, _get_broadcast_threshold(self.rows)
        )

    def reduced_to(self, part: DataFrame) -> "Pinned":
        """Return a copy holding a subset of the rows or columns, with the original metrics."""
        return replace(self, rows=part)

    def as_join_side(self, part: DataFrame | None = None) -> DataFrame:
        """Return the rows, or the subset `part`, with a broadcast hint if small and a sort-merge hint otherwise."""
        return (self.rows if part is None else part).hint(
            "broadcast" if self.small else "merge"
        )

    def matching(self, other: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of `other` whose key exists in the pinned rows."""
        return other.join(self.as_join_side().select(*keys), list(keys), "left_semi")

    def narrow(self, other: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter `other` to the rows whose key may exist in the pinned rows; see `split`."""
        return self.split(other, keys)[0]

    def split(
        self, other: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split `other` by key into candidate matches and definite non-matches, without shuffling it.

        Unless the pinned rows are small, the candidates include all rows of any Bloom filter false-positive keys, which are deterministic.
        """
        if not self.small:
            return split_by_bloom_filter(
                other,
                self.rows.select(*keys),
                self.count,
                _get_broadcast_threshold(self.rows),
            )
        return self.matching(other, keys), other.join(
            self.as_join_side().select(*keys), list(keys), "left_anti"
        )


def pin(rows: DataFrame, **metrics: Column) -> Pinned:
    """Checkpoint the rows and evaluate the named aggregates in a single pass."""
    return _materialize(rows, checkpoint, metrics)


def pin_table(rows: DataFrame, **metrics: Column) -> Pinned:
    """Like `pin`, but write Parquet, which suits large results and reads that benefit from column pruning."""
    return _materialize(rows, store, metrics)


def _materialize(
    rows: DataFrame, write: Callable[[DataFrame], DataFrame], metrics: dict[str, Column]
) -> Pinned:
    observation = Observation()
    row_size_expr = " + ".join(
        _build_size_expr(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    observed = rows.observe(
        observation,
        F.expr("count(*) AS _count"),
        F.expr(f"coalesce(sum(8L + {row_size_expr}), 0) AS _bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    materialized = write(observed)
    metric_values = observation.get
    threshold = _get_broadcast_threshold(rows)
    row_count = metric_values.pop("_count")
    size_bytes = metric_values.pop("_bytes")
    return Pinned(
        materialized,
        row_count,
        threshold > 0 and size_bytes <= threshold,
        metric_values,
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _build_size_expr(column: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    match data_type:
        case StringType() | BinaryType():
            return f"8 + coalesce(octet_length({column}), 0)"
        case StructType():
            return " + ".join(
                _build_size_expr(f"{column}.`{field.name}`", field.dataType)
                for field in data_type
            )
        case ArrayType(elementType=StringType()):
            return f"8 + 8 * greatest(size({column}), 0) + octet_length(concat_ws('', {column}))"
        case ArrayType():
            return f"8 + 8 * greatest(size({column}), 0)"
        case _:
            return "8"

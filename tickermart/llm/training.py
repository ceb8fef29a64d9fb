"""Collect a bounded sample of labelled documents to the driver as sparse features for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.llm.arrays import Ragged, concat_rowwise, make_struct_array
from tickermart.scratch import scratch_scope, store

FEATURES_SCHEMA = "struct<columns: array<int>, values: array<float>>"


@dataclass(frozen=True)
class Features:
    """A sparse feature matrix with one row per document."""

    columns: Ragged
    values: np.ndarray

    @classmethod
    def of_structs(cls, structs: pa.ChunkedArray) -> "Features":
        columns, values = (
            Ragged.of_lists(pc.struct_field(structs, name))
            for name in ("columns", "values")
        )
        return cls(columns, values.values)

    def __len__(self) -> int:
        return len(self.columns)

    def to_structs(self) -> pa.StructArray:
        return make_struct_array(
            columns=self.columns.holding(
                self.columns.values.astype(np.int32)
            ).to_lists(),
            values=self.columns.holding(self.values.astype(np.float32)).to_lists(),
        )

    def take(self, row_indices: np.ndarray) -> "Features":
        return Features(
            self.columns.take(row_indices),
            self.columns.holding(self.values).take(row_indices).values,
        )

    def extended(self, columns: np.ndarray, values: np.ndarray) -> "Features":
        """Return a copy with the dense `values` appended to each row at the given column indices."""
        new_columns = Ragged.of_sizes(
            np.broadcast_to(columns, values.shape).ravel(),
            np.full(len(self), values.shape[1]),
        )
        combined_values = concat_rowwise(
            self.columns.holding(self.values), new_columns.holding(values.ravel())
        )
        return Features(
            concat_rowwise(self.columns, new_columns), combined_values.values
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.columns.holding(weights[self.columns.values] * self.values).sums()

    def transposed_times(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(
            self.columns.values,
            np.repeat(row_weights, self.columns.sizes) * self.values,
            n_features,
        )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample the documents of up to `max_rows` labelled ids, adding their `label` and the sampling hash `lot`.

    Null ids and labels are ignored. If an id has multiple labels, the maximum is used.
    """
    deduplicated_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = (
        deduplicated_labels.withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_rows)
    )
    return docs.join(F.broadcast(sampled_labels), "doc_id")


@scratch_scope()
def collect_sample(
    sample: DataFrame, max_cells: int
) -> tuple[Features, pa.ChunkedArray]:
    """Collect `features` and `label` for as many rows as fit in `max_cells` 8-byte entries, ordered by `lot`."""
    df = store(
        sample.select(
            "lot", "label", "features", F.size("features.columns").alias("cells")
        )
    )
    sizes = (
        df.groupBy("lot")
        .agg(F.sum(F.col("cells") + 1).alias("cells"))
        .toArrow()
        .sort_by("lot")
    )
    cutoff_index = np.searchsorted(
        np.cumsum(sizes["cells"].to_numpy()), max_cells, "right"
    )
    if cutoff_index < len(sizes):
        df = df.where(F.col("lot") < sizes["lot"][int(cutoff_index)].as_py())
    table = df.orderBy("lot", "features").select("features", "label").toArrow()
    return Features.of_structs(table["features"]), table["label"]

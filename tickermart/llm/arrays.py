"""Utilities for applying NumPy kernels to Spark columns in size-bounded slices."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Small enough for one slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 2**20

# Each Arrow batch is held both off-heap in the JVM and in the Python worker. Spark's default is 64 MiB of text.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2_000_000


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in one flat array. Row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        return cls.of_sizes(
            pc.list_flatten(lists).to_numpy(),
            pc.list_value_length(lists).fill_null(0).to_numpy(),
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Return a zero-copy view of the bytes in `texts`, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return map(self.values.__getitem__, map(slice, bounds, bounds[1:]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the given values and the same row offsets."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[row_indices], sizes)], sizes
        )

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row. Values may be multidimensional."""
        totals = np.zeros(
            (len(self), *self.values.shape[1:]), dtype or self.values.dtype
        )
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=totals.dtype
        )
        return totals

    def tallies(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within that row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.offsets] = True
        return sorted_rows.where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 as int64 because Spark has no unsigned integers."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def concat_rowwise(*arrays: Ragged) -> Ragged:
    """Concatenate the corresponding rows of several ragged arrays."""
    offsets = sum(array.offsets for array in arrays)
    values = np.empty(offsets[-1], arrays[0].values.dtype)
    starts = offsets[:-1]
    for array in arrays:
        values[concat_ranges(starts, array.sizes)] = array.values
        starts = starts + array.sizes
    return Ragged(values, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(batch: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes`. An oversized value gets its own slice."""
    if batch.nbytes > max_bytes and len(batch) > 1:
        yield from iter_slices(batch[: len(batch) // 2], max_bytes)
        yield from iter_slices(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def apply_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to slices of a column as an Arrow UDF. All other columns stay in the JVM."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_slices(batch, max_bytes))
        _release_memory()

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
    return F.arrow_udf(run, return_type).asNondeterministic()(column)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with the same batch size limit and memory cleanup as `apply_kernel`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(run, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the user has set it. The setting must persist because evaluation is lazy."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow pool memory, which a reused Python worker would otherwise retain between tasks."""
    pa.default_memory_pool().release_unused()

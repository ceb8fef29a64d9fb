"""Detect benchmark contamination in long documents with size-partitioned MinHash containment search.

MinHash works best on sets of similar size, but a document may be a thousand times longer than a benchmark
item. Items are therefore partitioned by size, as in LSH Ensemble (Zhu et al., 2016), and each partition
scans documents in windows matching its item size. An item is a candidate if it shares a MinHash value with
any window. A partition's size bounds determine how many hash functions it needs. Candidates are verified
on all their shingles: first by hash, then by exact word comparison.

The index is shipped to the executors, so the documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.llm.arrays import Ragged, apply_kernel, mix64, concat_ranges
from tickermart.llm.documents import row_key, sanitize_text, exclude_rows
from tickermart.llm.words import Words, hash_shingles
from tickermart.operators.pinning import pin, pin_table
from tickermart.scratch import store

_LEAK_ARROW_TYPE = pa.struct(
    [("item", pa.int64()), ("n_shared", pa.int64()), ("n_shingles", pa.int64())]
)
_LEAKS_SCHEMA = "array<struct<item: bigint, n_shared: bigint, n_shingles: bigint>>"


def find_leaks(
    docs_df: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Find documents containing at least a `threshold` fraction of an item's distinct `width`-word shingles.

    Returns doc_id, item_id, n_shared, n_shingles (of the item), containment and row_key. Case and
    punctuation are ignored, and shingles may occur anywhere in a document of any length. An item with
    fewer than `width` words must occur in full. Null texts and texts without words never match, on either
    side. The threshold is inclusive. Ids may be null; duplicate rows in either table are each reported.
    Extra columns are ignored, and the result is empty if either input is empty.

    Args:
        benchmark: The benchmark items, with item_id and text.
        miss_rate: The maximum false negative probability per leak. There are no false positives.
        block_bytes: The target size of each indexed block of benchmark text. Each block takes one scan of `docs_df`.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and width >= 1):
        raise ValueError(
            "Threshold and miss rate must lie between 0 and 1, and the width must be at least 1."
        )
    items = benchmark.select(
        "item_id",
        sanitize_text().alias("text"),
        F.monotonically_increasing_id().alias("item"),
    )
    items = pin_table(items, size=F.expr("coalesce(sum(octet_length(text) + 16), 1)"))
    n_blocks = math.ceil(items.metrics["size"] / block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block_df = items.rows.where(
            F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == block_id
        )
        index = _Index.of(
            block_df.select("item", "text").toArrow(), width, threshold, miss_rate
        )
        leaks_df = docs_df.select(
            row_key(),
            apply_kernel(index.leaks, sanitize_text(), _LEAKS_SCHEMA).alias("leaks"),
        )
        return store(
            leaks_df.select("row_key", F.inline("leaks")).join(
                F.broadcast(block_df.drop("text")), "item"
            )
        )

    return reduce(DataFrame.union, map(search_block, range(n_blocks))).selectExpr(
        "row_key.doc_id",
        "item_id",
        "n_shared",
        "n_shingles",
        "n_shared / n_shingles AS containment",
        "row_key",
    )


def drop_contaminated(docs_df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns."""
    return exclude_rows(
        docs_df,
        pin(find_leaks(docs_df, benchmark, **options).select("row_key").distinct()),
    )


@dataclass(frozen=True)
class _Partition:
    """Benchmark items of similar size, with their shingle `sets`.

    `holders` is an inverted index from each MinHash value in `minima` to the sets that have it.
    """

    items: np.ndarray
    sets: Ragged
    width: int
    threshold: float
    window: int
    permutations: np.ndarray
    minima: pd.Index
    holders: Ragged

    @classmethod
    def of(
        cls,
        items: np.ndarray,
        shingle_sets: Ragged,
        width: int,
        threshold: float,
        miss_rate: float,
    ) -> "_Partition":
        window_size = int(shingle_sets.sizes.max())
        # A shared shingle collides if it has the minimum hash in both the item and the window containing it.
        collision_prob = min(
            threshold
            * shingle_sets.sizes.min()
            / (shingle_sets.sizes.min() + window_size - 1),
            0.99,
        )
        n_permutations = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        permutations = mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)) | 1
        signatures = _min_hashes(shingle_sets, window_size, permutations)[0].ravel()
        min_hashes, counts = np.unique(signatures, return_counts=True)
        postings = Ragged.of_sizes(np.argsort(signatures) % len(items), counts)
        return cls(
            items,
            shingle_sets,
            width,
            threshold,
            window_size,
            permutations,
            pd.Index(min_hashes),
            postings,
        )

    def matches(self, shingles: Ragged) -> Iterator[tuple[int, int]]:
        """Yield (document, item) index pairs that meet the threshold, given each document's ordered shingle hashes."""
        for doc_idx, candidates in self._candidates(shingles):
            item_hashes = self.sets.take(candidates)
            doc_hashes = shingles.values[
                shingles.offsets[doc_idx] : shingles.offsets[doc_idx + 1]
            ]
            is_shared = pc.is_in(item_hashes.values, pa.array(doc_hashes)).to_numpy(
                zero_copy_only=False
            )
            containment = (
                item_hashes.holding(is_shared).sums(np.int64) / item_hashes.sizes
            )
            yield from (
                (doc_idx, item_idx)
                for item_idx in self.items[
                    candidates[containment >= self.threshold]
                ].tolist()
            )

    def _candidates(self, shingles: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield document indices with the indices of the sets that share a MinHash value with each document.

        Candidates are generated one document at a time because boilerplate phrases can produce many.
        """
        signatures, doc_indices = _min_hashes(shingles, self.window, self.permutations)
        hash_indices = self.minima.get_indexer(signatures.ravel())
        hits = np.flatnonzero(hash_indices >= 0)
        doc_indices, hash_indices = np.unique(
            [doc_indices[hits % max(len(doc_indices), 1)], hash_indices[hits]], axis=1
        )
        doc_indices, counts = np.unique(doc_indices, return_counts=True)
        for doc_idx, doc_hash_indices in zip(
            doc_indices.tolist(), Ragged.of_sizes(hash_indices, counts), strict=True
        ):
            yield doc_idx, np.unique(self.holders.take(doc_hash_indices).values)


@dataclass(frozen=True)
class _Index:
    numbers: np.ndarray
    words: Words
    partitions: list[_Partition]
    width: int
    threshold: float

    @classmethod
    def of(
        cls, items: pa.Table, width: int, threshold: float, miss_rate: float
    ) -> "_Index":
        words = Words.without_punctuation(items["text"].combine_chunks())
        hashes, partitions = words.hashes(), []
        widths = np.minimum(hashes.sizes, width)
        for shingle_width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == shingle_width)
            shingle_sets = hash_shingles(
                hashes.take(item_indices), shingle_width
            ).tallies()[0]
            size_buckets = np.ceil(np.log2(shingle_sets.sizes))
            for size_bucket in np.unique(size_buckets):
                rows = np.flatnonzero(size_buckets == size_bucket)
                partitions.append(
                    _Partition.of(
                        item_indices[rows],
                        shingle_sets.take(rows),
                        shingle_width,
                        threshold,
                        miss_rate,
                    )
                )
        return cls(items["item"].to_numpy(), words, partitions, width, threshold)

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = Words.without_punctuation(texts)
        hashes = words.hashes()
        leaks = [[] for _ in range(len(texts))]
        for width, partitions in groupby(
            self.partitions, lambda partition: partition.width
        ):
            shingle_hashes = hash_shingles(hashes, width)
            matches = sorted(
                pair
                for partition in partitions
                for pair in partition.matches(shingle_hashes)
            )
            for doc_idx, pairs in groupby(matches, itemgetter(0)):
                doc_shingles = _exact_shingles(words.of_text(doc_idx), width)
                for _, item_idx in pairs:
                    item_shingles = _exact_shingles(self.words.of_text(item_idx), width)
                    if (n_shared := len(item_shingles & doc_shingles)) / len(
                        item_shingles
                    ) >= self.threshold:
                        leaks[doc_idx].append(
                            (self.numbers[item_idx], n_shared, len(item_shingles))
                        )
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))


def _min_hashes(
    rows: Ragged, window_size: int, permutations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split rows into windows and return the minimum hash per (permutation, window) and each window's row index."""
    window_counts = -(-rows.sizes // window_size)
    row_indices = np.repeat(np.arange(len(rows)), window_counts)
    starts = rows.offsets[row_indices] + window_size * concat_ranges(0, window_counts)
    # Pad each row's last window with the row's last value.
    windows = rows.values[
        np.minimum(
            starts + np.arange(window_size)[:, None], rows.offsets[row_indices + 1] - 1
        )
    ]
    return (
        np.array([(windows * multiplier).min(axis=0) for multiplier in permutations]),
        row_indices,
    )


def _exact_shingles(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[offset:] for offset in range(width)), strict=False))

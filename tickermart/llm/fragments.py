"""Partitioning of shingle sets into fragments by hash range.

Two sets that differ in at most d shingles differ in at most d fragments, regardless of the range boundaries.
So if they are split into more than d fragments, similar sets must have some identical fragments.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from tickermart.llm.arrays import (
    Ragged,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    make_struct_array,
)
from tickermart.llm.words import Words, hash_shingles

SIGNATURES_SCHEMA = "array<struct<n_shingles: bigint, digest: binary, needed: bigint, tokens: array<bigint>>>"
FRAGMENTS_SCHEMA = "array<array<bigint>>"

# Growth factor between size classes. Sets in the same class are partitioned identically.
_SIZE_CLASS_RATIO = 1.5
# Fragments per shingle that is allowed to differ. The surplus keeps chance matches from producing candidates.
_FRAGMENT_SURPLUS_FACTOR = 1.2


@dataclass(frozen=True)
class ShinglePartitioner:
    """Partitions sets of `width`-word shingles for a similarity search at the given Jaccard threshold."""

    width: int
    threshold: Fraction

    def max_distance(self, size):
        """Return the maximum size of the symmetric difference between a set of this size and a similar set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def fragments(self, texts: pa.Array, count: int) -> pa.Array:
        """Split each text's shingles into `count` fragments, some of which may be empty."""
        n_fragments = np.full(len(texts), count)
        return _to_list_array(
            _split_by_hash_range(self._sets(texts), n_fragments).to_lists(), n_fragments
        )

    def outlines(self, texts: pa.Array) -> pa.Array:
        """Compute each text's signatures, one per size class that can hold its set or a smaller, similar set.

        `tokens` holds one hash per fragment. Any similar set has a signature sharing at least `needed` of
        these tokens. `digest` is a 128-bit hash of the whole set. An empty set has one signature with no tokens.
        """
        sets = self._sets(texts)
        min_sizes = -(
            -sets.sizes * self.threshold.numerator // self.threshold.denominator
        )
        min_class, max_class = (
            np.searchsorted(self._class_tops, sizes)
            for sizes in (min_sizes, sets.sizes)
        )
        n_signatures = max_class - min_class + 1
        bounds = self._class_tops[concat_ranges(min_class, n_signatures)]
        sets = sets.take(np.repeat(np.arange(len(sets)), n_signatures))

        n_fragments = np.where(
            sets.sizes > 0,
            (self.max_distance(bounds) * _FRAGMENT_SURPLUS_FACTOR).astype(np.int64) + 2,
            0,
        )
        fragment_ids = (
            np.repeat(bounds, n_fragments) << 32 | concat_ranges(0, n_fragments)
        ).view(np.uint64)
        digests = np.column_stack(
            [sets.sums(), sets.holding(mix64(sets.values)).sums()]
        )
        signatures = make_struct_array(
            n_shingles=sets.sizes,
            digest=Ragged.of_sizes(digests.ravel(), np.full(len(sets), 2))
            .to_binary()
            .cast(pa.binary()),
            needed=n_fragments - self.max_distance(np.minimum(sets.sizes, bounds)),
            tokens=Ragged.of_sizes(
                mix64(
                    _split_by_hash_range(sets, n_fragments).sums() + mix64(fragment_ids)
                ),
                n_fragments,
            ).to_lists(),
        )
        return _to_list_array(signatures, n_signatures)

    @cached_property
    def _class_tops(self) -> np.ndarray:
        """The inclusive upper bound of each size class."""
        return np.unique(
            (
                _SIZE_CLASS_RATIO ** np.arange(math.log(2**31, _SIZE_CLASS_RATIO))
            ).astype(np.int64)
        )

    def _sets(self, texts: pa.Array) -> Ragged:
        return hash_shingles(
            Words.between_spaces(texts).hashes(), self.width
        ).tallies()[0]


def _split_by_hash_range(sets: Ragged, n_fragments: np.ndarray) -> Ragged:
    """Split each sorted set i into `n_fragments[i]` equal-width hash ranges, returning one row per range."""
    indices = (
        (sets.values >> 32).view(np.int64) * np.repeat(n_fragments, sets.sizes)
    ) >> 32
    offsets = sizes_to_offsets(n_fragments)
    return Ragged.of_sizes(
        sets.values,
        np.bincount(
            np.repeat(offsets[:-1], sets.sizes) + indices, minlength=offsets[-1]
        ),
    )


def _to_list_array(items: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), items)

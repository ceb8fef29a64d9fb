"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i packs the rank of the pair starting at symbol i into the high bits and i into the low bits. Each
internal node holds the minimum of its children, so the root identifies the leftmost lowest-rank merge. A
merge updates three leaves and their paths to the root, so a piece of n symbols takes O(n log n).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from tickermart.llm.arrays import Ragged, concat_ranges

# Sentinel for a symbol merged into its left neighbour, and for padding past the end of a piece.
_GAP = -1

# Minimum number of pieces for vectorised merging to outweigh NumPy's call overhead.
_MANY_PIECES_THRESHOLD = 16
# Sized to fit in the CPU cache.
_LEAVES_PER_BATCH = 2**15


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules. The rule of rank r replaces the symbols `left[r]` and `right[r]` with `merged[r]`."""

    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray

    def apply(self, pieces: Ragged) -> Ragged:
        """Merge the symbols of each piece until no merge rule applies."""
        symbols = pieces.values.astype(np.int64)
        sizes = pieces.sizes
        for depth, rows in _batch_by_depth(sizes):
            positions = concat_ranges(pieces.offsets[rows], sizes[rows])
            mask = np.arange(2 * 2**depth) < sizes[rows, None]
            padded = np.full(mask.shape, _GAP)
            padded[mask] = symbols[positions]
            if len(rows) >= _MANY_PIECES_THRESHOLD:
                self._merge_in_step(padded, depth)
            else:
                padded[:] = [self._merge_one(piece, depth) for piece in padded.tolist()]
            symbols[positions] = padded[mask]
        return pieces.holding(symbols.astype(np.int32)).where(symbols != _GAP)

    def _merge_one(self, symbols: list[int], depth: int) -> list[int]:
        ranks = self._rank_by_pair
        no_rank = len(self.merged)
        n_leaves = 2**depth
        prev_pos = [0, *range(n_leaves)]
        next_pos = list(range(1, n_leaves + 1))

        def encode_leaf(pos: int) -> int:
            return (
                ranks.get((symbols[pos], symbols[next_pos[pos]]), no_rank) << depth
                | pos
            )

        tree = [0] * n_leaves + [encode_leaf(pos) for pos in range(n_leaves)]
        for node in range(n_leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] >> depth < no_rank:
            rank, first = divmod(tree[1], n_leaves)
            second = next_pos[first]
            symbols[first], symbols[second] = self.merged.item(rank), _GAP
            next_pos[first], prev_pos[next_pos[second]] = next_pos[second], first
            for pos in (prev_pos[first], first, second):
                node = n_leaves + pos
                tree[node] = encode_leaf(pos)
                while node > 1 and tree[node >> 1] != (
                    minimum := min(tree[node], tree[node ^ 1])
                ):
                    node >>= 1
                    tree[node] = minimum
        return symbols

    def _merge_in_step(self, pieces: np.ndarray, depth: int) -> None:
        """Vectorised, in-place version of `_merge_one`. Each iteration applies one merge to every unfinished row."""
        no_rank, n_leaves = len(self.merged), 2**depth
        trees = np.zeros_like(pieces)
        trees[:, n_leaves:] = self._ranks(
            pieces[:, :n_leaves], pieces[:, 1 : n_leaves + 1]
        ) << depth | np.arange(n_leaves)
        for width in (2**level for level in reversed(range(depth))):
            children = trees[:, 2 * width : 4 * width]
            trees[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        # Flat arrays are much faster to index. Each row is identified by its start offset.
        symbols = pieces.ravel()
        tree = trees.ravel()
        offsets = np.arange(0, pieces.size, 2 * n_leaves)
        prev_pos = np.arange(-1, pieces.size - 1)
        next_pos = np.arange(1, pieces.size + 1)
        prev_pos[offsets] = offsets
        while len(offsets := offsets[tree[offsets + 1] >> depth < no_rank]):
            roots = tree[offsets + 1]
            first = offsets + (roots & n_leaves - 1)
            second = next_pos[first]
            third = next_pos[second]
            symbols[first], symbols[second] = self.merged[roots >> depth], _GAP
            next_pos[first], prev_pos[third] = third, first
            positions = np.stack([prev_pos[first], first, second])
            nodes = positions + n_leaves
            tree[nodes] = (
                self._ranks(symbols[positions], symbols[next_pos[positions]]) << depth
                | positions - offsets
            )
            for _ in range(depth):
                minimum = np.minimum(tree[nodes], tree[nodes ^ 1])
                nodes = offsets + (nodes - offsets >> 1)
                tree[nodes] = minimum

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left << 32 | right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, len(self.merged), ranks)

    @cached_property
    def _pairs(self) -> pd.Index:
        return pd.Index(self.left << 32 | self.right)

    @cached_property
    def _rank_by_pair(self) -> dict[tuple[int, int], int]:
        return {
            pair: rank
            for rank, pair in enumerate(
                zip(self.left.tolist(), self.right.tolist(), strict=True)
            )
        }


def _batch_by_depth(sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (tree depth, row indices) batches, skipping pieces with fewer than two symbols."""
    depths = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
    for depth in np.unique(depths[depths > 0]).tolist():
        rows = np.flatnonzero(depths == depth)
        batch_size = max(_LEAVES_PER_BATCH >> depth, _MANY_PIECES_THRESHOLD**2)
        for start in range(0, len(rows), batch_size):
            yield depth, rows[start : start + batch_size]

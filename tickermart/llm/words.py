"""Vectorized tokenization and 64-bit hashing of words and word shingles."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickermart.llm.arrays import Ragged, mix64, concat_ranges

_ASCII_SPACES = string.whitespace.encode()
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalnum())
# Whitespace and punctuation from the Latin-1, General Punctuation and CJK ranges.
_OTHER_PUNCTUATION = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}\x{FF01}\x{FF0C}\x{FF1F}]"
)

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as word offsets and lengths in a normalized byte buffer."""

    data: bytes
    starts: Ragged
    lengths: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
        return cls._split(texts, _ASCII_SPACES)

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and tokenize on whitespace and punctuation."""
        return cls._split(
            pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "),
            _ASCII_NON_LETTERS,
        )

    @classmethod
    def _split(cls, texts: pa.Array, separators: bytes) -> "Words":
        padded = wrap_with_markers(texts, b" ", b" " * 8)
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = padded.values.tobytes().translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            data, Ragged(starts, np.searchsorted(starts, padded.offsets)), ends - starts
        )

    def of_text(self, index: int) -> list[bytes]:
        start, end = self.starts.offsets[index : index + 2]
        if start == end:
            return []
        return self.data[
            self.starts.values[start] : self.starts.values[end - 1]
            + self.lengths[end - 1]
        ].split()

    def hashes(self) -> Ragged:
        """Hash each word by summing the hashes of its 8-byte chunks."""
        starts, lengths = self.starts.values, self.lengths
        hashes = mix64(self._bytes_at(starts, lengths))
        long_idx = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_idx] - 1) >> 3
        offsets = 8 * concat_ranges(1, n_extra)
        word_idx = np.repeat(long_idx, n_extra)
        chunks = self._bytes_at(starts[word_idx] + offsets, lengths[word_idx] - offsets)
        hashes[long_idx] += Ragged.of_sizes(
            mix64(chunks + offsets.view(np.uint64) * _GOLDEN_RATIO), n_extra
        ).sums()
        return self.starts.holding(mix64(hashes + lengths.view(np.uint64)))

    def stem_hashes(self, length: int) -> Ragged:
        """Hash the first `length` bytes (at most 8) of each word, skipping words shorter than `length`."""
        starts = self.starts.where(self.lengths >= length)
        return starts.holding(mix64(self._bytes_at(starts.values, length)))

    def _bytes_at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (
            sliding_int64_view(self.data, "<u8")[starts]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )


def wrap_with_markers(texts: pa.Array, prefix: bytes, suffix: bytes) -> Ragged:
    """Return the bytes of each text with the given prefix and suffix added."""
    return Ragged.of_bytes(
        pc.binary_join_element_wise(prefix, texts.cast(pa.binary()), suffix, b"")
    )


def sliding_int64_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a view of overlapping 64-bit integers, one starting at each byte except the last seven."""
    return np.ndarray(max(len(data) - 7, 0), dtype, data, strides=1)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each text's shingles of `width` consecutive words, in order.

    Texts with fewer than `width` words are padded to one shingle. Texts with no words produce no shingles.
    """
    padding = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    words = Ragged.of_sizes(
        np.insert(words.values, np.repeat(words.offsets[1:], padding), 0),
        words.sizes + padding,
    )
    n_windows = max(len(words.values) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes *= _GOLDEN_RATIO
        hashes += words.values[offset : offset + n_windows]
    shingle_counts = np.maximum(words.sizes - width + 1, 0)
    return Ragged.of_sizes(
        mix64(hashes[concat_ranges(words.offsets[:-1], shingle_counts)]), shingle_counts
    )

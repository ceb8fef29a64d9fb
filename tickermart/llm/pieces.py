r"""Pre-tokenization for byte-level BPE. Splits texts into pieces that merges never cross, matching the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each piece boundary depends only on a few neighbouring characters, so boundary detection is vectorised.
"""

from functools import cached_property

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tickermart.llm.arrays import Ragged

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _SPACE, _LETTER, _NUMBER, _OTHER = range(5)
_CHAR_CLASS_PATTERNS = {_SPACE: r"\s", _LETTER: r"\p{L}", _NUMBER: r"\p{N}"}


class PreTokenizer:
    """Finds piece boundaries, caching the character class of each code point it sees."""

    def starts(self, texts: Ragged) -> np.ndarray:
        """Return a boolean mask over the UTF-8 bytes of `texts` that marks the start of each piece."""
        char_offsets = np.flatnonzero(texts.values & 0xC0 != 0x80)
        code_points = np.frombuffer(
            texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        is_start = np.zeros(len(texts.values), bool)
        is_start[char_offsets] = self._character_starts(
            Ragged(code_points, np.searchsorted(char_offsets, texts.offsets))
        )
        return is_start

    def _character_starts(self, texts: Ragged) -> np.ndarray:
        code_points = texts.values
        classes = self._kinds_of(texts.values)
        is_start = np.zeros(len(code_points) + 1, bool)
        is_start[texts.offsets] = True
        # Split off the last whitespace before non-whitespace: a space joins the next piece, any other is its own piece.
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_start[1:-1]
        )
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        is_start[:-2] |= is_last_space

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        remaining_chars = (
            texts.offsets[np.searchsorted(texts.offsets, apostrophes, "right")]
            - apostrophes
        )
        for suffix in CONTRACTIONS:
            matches = apostrophes[remaining_chars > len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start[:-1]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._kinds.take(code_points)
        uncached = np.flatnonzero(classes == _UNSEEN)
        # Use the `tokenizers` regex engine so the Unicode tables match those of other users of the vocabulary.
        removers = {
            class_id: Replace(Regex(pattern), "").normalize_str
            for class_id, pattern in _CHAR_CLASS_PATTERNS.items()
        }
        for code in np.flatnonzero(np.bincount(code_points[uncached])).tolist():
            self._kinds[code] = next(
                (
                    class_id
                    for class_id, remove in removers.items()
                    if not remove(chr(code))
                ),
                _OTHER,
            )
        classes[uncached] = self._kinds[code_points[uncached]]
        return classes

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.full(0x110000, _UNSEEN, np.uint8)

"""Encoding and decoding with a byte-level BPE vocabulary in the `tokenizer.json` format.

Texts are encoded within their partition, without a shuffle. Pre-tokenized `pieces` repeat, so a task applies
merges only to the distinct pieces in each slice (see `merge_tree`) and copies their ids to every occurrence.
"""

import json
import os
import re
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.llm.arrays import (
    Ragged,
    apply_kernel,
    concat_ranges,
    iter_slices,
    make_struct_array,
)
from tickermart.llm.documents import sanitize_text
from tickermart.llm.merge_tree import MergeTable
from tickermart.llm.pieces import PreTokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Bytes that map to their own code point in the vocabulary. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Larger slices have a higher share of duplicate pieces, so deduplication saves more work.
_SLICE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer, defined by a vocabulary and its merge rules.

    Attributes:
        byte_ids: The token id of each single byte.
        tokens: The bytes of each token, indexed by id.
        special_ids: The ids of special tokens, which are always encoded as a single token.
    """

    byte_ids: np.ndarray
    merges: MergeTable
    tokens: pa.LargeBinaryArray
    special_ids: dict[str, int]
    _finder: PreTokenizer = field(default_factory=PreTokenizer)

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Tokenizer":
        """Load a vocabulary file, by default from `TOKENIZER_DIR`. Executors do not need access to the file."""
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        _validate_byte_bpe_spec(spec)
        vocab = spec["model"]["vocab"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        code_to_byte = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
            enumerate(unprintable, 256)
        )
        byte_ids = np.array(
            [vocab[chr(code)] for code in sorted(code_to_byte, key=code_to_byte.get)]
        )

        tokens = {
            vocab[token]: token.translate(code_to_byte).encode("latin-1")
            for token in vocab.keys() - special_ids
        }
        tokens |= {id_: token.encode() for token, id_ in special_ids.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        )
        tokens_by_id = pa.array(
            [tokens.get(id_, b"") for id_ in range(max(tokens) + 1)], pa.large_binary()
        )
        return cls(
            byte_ids, MergeTable(*merges.reshape(-1, 3).T), tokens_by_id, special_ids
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids."""
        text_bytes = Ragged.of_bytes(texts)
        start_masks = (
            self._piece_starts(Ragged.of_bytes(text_slice))
            for text_slice in iter_slices(texts)
        )
        piece_offsets = np.flatnonzero(np.concatenate([*start_masks, [True]]))
        pieces = (
            Ragged(text_bytes.values, piece_offsets).to_binary().dictionary_encode()
        )
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(piece_offsets, text_bytes.offsets)]
        )

    def decode(self, ids: Ragged) -> pa.StringArray:
        """Decode each row of token ids. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self.tokens)))
        tokens = Ragged.of_bytes(self.tokens.take(ids.values))
        texts = Ragged(tokens.values, tokens.offsets[ids.offsets])
        try:
            return texts.to_binary().cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.tobytes().decode(errors="replace") for text in texts], pa.string()
            )

    def _piece_starts(self, texts: Ragged) -> np.ndarray:
        """Return a mask of the bytes that start a piece. A special token is one piece and splits the text around it."""
        special_pattern = (
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        find_special = re.compile(special_pattern.encode()).finditer
        data = texts.values.tobytes()
        spans = [
            match.span()
            for bounds in pairwise(texts.offsets.tolist())
            for match in find_special(data, *bounds)
        ]
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        is_start = self._finder.starts(
            Ragged(
                texts.values, np.unique(np.concatenate([texts.offsets, starts, ends]))
            )
        )
        is_start[concat_ranges(starts + 1, ends - starts - 1)] = False
        return is_start

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        piece_bytes = Ragged.of_bytes(pieces)
        symbols = self.byte_ids[piece_bytes.values]
        special_indices = pc.index_in(pieces, pa.array(self.special_ids, pieces.type))
        is_special = special_indices.is_valid().to_numpy(zero_copy_only=False)
        keep_mask = np.repeat(~is_special, piece_bytes.sizes)
        special_starts = piece_bytes.offsets[:-1][is_special]
        symbols[special_starts] = np.take(
            list(self.special_ids.values()), special_indices.drop_null().to_numpy()
        )
        keep_mask[special_starts] = True
        return self.merges.apply(piece_bytes.holding(symbols).where(keep_mask))


def encode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row's text into a `token_ids` column, replacing any existing column of that name.

    Null or empty text yields no ids. No tokens are added, and there is no truncation or padding, regardless
    of text or word length. Ties between merges resolve leftmost first. Rows are encoded independently, so
    other columns and duplicate rows are preserved, and empty input gives an empty result.
    """
    ids = apply_kernel(
        lambda texts: tokenizer.encode(texts).to_lists(),
        sanitize_text(),
        "array<int>",
        _SLICE_BYTES,
    )
    return docs_df.withColumn("token_ids", ids)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. Null ids are skipped, and a null array is treated as empty."""
    ids = F.array_compact("token_ids")
    return df.withColumn(
        "decoded",
        apply_kernel(lambda ids: tokenizer.decode(Ragged.of_lists(ids)), ids, "string"),
    )


def round_trip(
    docs_df: DataFrame, tokenizer: Tokenizer, packed: bool = False
) -> DataFrame:
    """Run the equivalent of `encode` followed by `decode` in a single UDF.

    Args:
        packed: Return the ids as one binary value of little-endian unsigned 32-bit integers instead of an array.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        ids_array = (
            ids.holding(ids.values.astype("<u4")).to_binary().cast(pa.binary())
            if packed
            else ids.to_lists()
        )
        return make_struct_array(ids=ids_array, text=tokenizer.decode(ids))

    result_type = f"struct<ids: {'binary' if packed else 'array<int>'}, text: string>"
    df = docs_df.withColumn(
        "token_ids",
        apply_kernel(encode_and_decode, sanitize_text(), result_type, _SLICE_BYTES),
    )
    return df.withColumns(
        {"token_ids": F.col("token_ids.ids"), "decoded": F.col("token_ids.text")}
    )


def _validate_byte_bpe_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(map(model.get, unsupported_options))
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    ):
        raise ValueError(
            "Only byte-level BPE without a normaliser, a prefix space or further options is supported."
        )

"""Prefilter rows by key without shuffling them when the key set is too large to broadcast.

Uses a split-block Bloom filter: each key hashes to one block and sets one bit in each of its words.
The filter size is capped. Exceeding its capacity raises the false positive rate but never causes false negatives.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.functions.keys import all_not_null

_BIT_MASK_EXPRS = {
    f"_word_{n}": f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
    for n in range(4)
}
_BLOCK_BYTES = 8 * (len(_BIT_MASK_EXPRS) + 2)

# At this load factor, the false positive rate is below 1%.
_KEYS_PER_BLOCK = 16


def exceeds_bloom_capacity(n_keys: int, max_bytes: int) -> bool:
    """Return whether `n_keys` pushes the false positive rate above a few percent for a filter of `max_bytes`."""
    return n_keys > 2 * _KEYS_PER_BLOCK * max(1, max_bytes // _BLOCK_BYTES)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, n_keys: int, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `keys_df` and the rest. Rows with equal keys stay together.

    A key containing a null never matches.

    Args:
        keys_df: Key columns, named as in `df`.
        n_keys: Approximate row count of `keys_df`.
        max_bytes: Maximum filter size. The filter always has at least one block.
    """
    n_blocks = max(
        1, min(math.ceil(n_keys / _KEYS_PER_BLOCK), max_bytes // _BLOCK_BYTES)
    )
    block_index = F.expr(
        f"shiftrightunsigned(_hash, {6 * len(_BIT_MASK_EXPRS)}) % {n_blocks}"
    )
    # Equal values have equal hashes only if they are of the same type.
    cast_keys = (
        F.col(key).try_cast(df.schema[key].dataType) for key in keys_df.columns
    )
    bloom_filter = (
        keys_df.select(F.xxhash64(*cast_keys).alias("_hash"))
        .withColumn("_block", block_index)
        # Shuffling raw hashes moves less data than shuffling sparse, partially aggregated blocks.
        .repartition("_block")
        .groupBy("_block")
        .agg(
            *(
                F.expr(f"bit_or({mask}) AS {word}")
                for word, mask in _BIT_MASK_EXPRS.items()
            )
        )
    )
    hashed = df.withColumn("_hash", F.xxhash64(*keys_df.columns))
    probed = hashed.join(
        F.broadcast(bloom_filter), block_index == F.col("_block"), "left"
    )
    might_match = F.expr(
        " AND ".join(
            f"(coalesce({word}, 0) & {mask}) <> 0"
            for word, mask in _BIT_MASK_EXPRS.items()
        )
    )
    might_match &= all_not_null(keys_df.columns)
    return probed.where(might_match).select(*df.columns), probed.where(
        ~might_match
    ).select(*df.columns)

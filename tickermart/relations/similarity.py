"""Cosine similarity search over ticker return vectors.

Both searches bucket tickers so that similar ones share a bucket, either always (exact search) or with high
probability (approximate search). Each bucket is split into tiles of bounded size, and a task compares two
tiles with a single matrix product and emits only the matches. Non-matching pairs are never materialized as
rows, and a skewed bucket cannot overload a task.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickermart.operators.components import connected_components
from tickermart.operators.keyed import join_aggregate
from tickermart.operators.pinning import Pinned, pin
from tickermart.relations.kernels import (
    to_dense_matrix,
    get_distinct_days,
    label_connected_components,
    find_similar_row_pairs,
)
from tickermart.scratch import checkpoint

THRESHOLD = 0.9
TILE_SIZE = 2000

_DAYS_PER_PERIOD = 64
# Tolerance on the pruning bounds, so floating-point error cannot drop a valid pair.
_MARGIN = 1e-9
_TICKERS_PER_HASH_BUCKET = 256
_MIN_BITS = 3
_MIN_BANDS = 10

_TILE_PAIR_KEY = ("bucket", "first_tile", "second_tile")


def find_approx_similar_pairs(
    vectors: Pinned,
    threshold: float = THRESHOLD,
    miss_rate: float = 0.01,
    tile_size: int = TILE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Find pairs with cosine similarity >= `threshold`: name_a, name_b (the greater name) and exact similarity.

    Uses random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002). A pair exactly at the threshold
    is missed with probability at most `miss_rate`, and more similar pairs less often. Hash length grows with
    the ticker count n to keep buckets small; at the default threshold the cost scales as n ** 1.22.
    """
    return _find_similar_pairs(
        _bucket_by_hyperplanes(vectors, threshold, miss_rate, seed),
        threshold,
        tile_size,
    )


def find_comoving_groups(
    vectors: Pinned, threshold: float = THRESHOLD, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Label every ticker with the smallest name and the size of its connected component in the similarity graph.

    The search is exact. Two tickers are compared only if enough of their squared returns fall in their common
    span and their per-period norms allow the threshold to be reached. The cost is still quadratic in the number
    of tickers that these filters cannot separate, as in any exact high-dimensional search.
    """
    candidates_df = _prune_tile_pairs_by_norm(
        _bucket_by_common_span(vectors, threshold), threshold, tile_size
    )
    groups = connected_components(
        _find_spanning_edges(
            vectors.rows.join(candidates_df, "name").groupBy(*_TILE_PAIR_KEY), threshold
        )
    )
    group_sizes_df = groups.rows.groupBy("group_name").agg(
        F.count("*").alias("group_size")
    )
    return (
        vectors.rows.select("name")
        .join(
            join_aggregate(groups.rows, group_sizes_df, ["group_name"]), "name", "left"
        )
        .selectExpr(
            "name",
            "coalesce(group_name, name) AS group_name",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _bucket_by_common_span(vectors: Pinned, threshold: float) -> DataFrame:
    """Bucket tickers with no false negatives, using two-sided prefix filtering (Bayardo, Ma and Srikant, 2007).

    A bucket is a span of periods, and a pair is compared in the span where both histories overlap. Cosine
    similarity is bounded by the norm of either unit vector within that span, so a ticker is assigned only to
    spans where that norm meets the threshold. `norms` holds its norm for each period of the span. In a pair,
    one ticker must start in the span's first period and one must end in its last: the `role` bitmask records
    these as 1 and 2 respectively.
    """
    period_sql = f"int(floor(day / {_DAYS_PER_PERIOD}))"
    squared_norms_df = (
        vectors.rows.selectExpr(
            "name", "inline(arrays_zip(days, returns)) AS (day, move)"
        )
        .groupBy("name", F.expr(f"{period_sql} AS period"))
        .agg(F.expr("sum(move * move) AS energy"))
        .groupBy("name")
        .agg(
            F.expr("min(period) AS first"),
            F.expr("max(period) AS last"),
            F.expr("sum(energy) AS total"),
            F.expr(
                "map_from_entries(collect_list(struct(period, energy))) AS energies"
            ),
        )
    )
    shares_template = "transform(sequence(start, {}), period -> coalesce(energies[period], 0) / total) AS shares"
    meets_threshold = f"aggregate(shares, 0D, (sum, share) -> sum + share) >= {threshold**2 - _MARGIN}D"
    return (
        squared_norms_df.withColumn("start", F.expr("explode(sequence(first, last))"))
        .withColumn("shares", F.expr(shares_template.format("last")))
        .where(meets_threshold)
        .withColumn("stop", F.expr("explode(sequence(start, last))"))
        .withColumn("shares", F.expr(shares_template.format("stop")))
        .where(meets_threshold)
        .selectExpr(
            "name",
            "shiftleft(bigint(start), 32) + stop - start AS bucket",
            "int(start = first) + 2 * int(stop = last) AS role",
            "transform(shares, share -> sqrt(share)) AS norms",
        )
    )


def _prune_tile_pairs_by_norm(
    members_df: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return each ticker's name and tile, with the tile pairs that could contain a match for it.

    Each tile has a single `role`. By Cauchy-Schwarz, cosine similarity is bounded by the dot product of two
    tickers' per-period norms, and hence by that of one ticker's norms and the other tile's maximum norms.
    """
    members_df = checkpoint(members_df)
    counts_df = members_df.groupBy("bucket", "role").agg(
        F.expr(f"ceil(count(*) / {tile_size}) AS n_tiles")
    )
    tile = "4 * pmod(xxhash64(name), n_tiles) + role AS tile"
    members_df = join_aggregate(members_df, counts_df, ["bucket", "role"]).selectExpr(
        "name", "bucket", tile, "norms"
    )
    tile_max_norms = pin(
        members_df.selectExpr(
            "bucket", "tile AS other", "posexplode(norms) AS (place, norm)"
        )
        .groupBy("bucket", "other", "place")
        .agg(F.max("norm").alias("norm"))
        .groupBy("bucket", "other")
        .agg(F.expr("sort_array(collect_list(struct(place, norm))).norm AS greatest"))
    )
    upper_bound = "aggregate(zip_with(norms, greatest, (own, theirs) -> own * theirs), 0D, (sum, term) -> sum + term)"
    return (
        members_df.join(tile_max_norms.as_join_side(), "bucket")
        .where(f"(tile | other) & 3 = 3 AND {upper_bound} >= {threshold - _MARGIN}D")
        .withColumns(
            {
                "first_tile": F.least("tile", "other"),
                "second_tile": F.greatest("tile", "other"),
            }
        )
        .select(*_TILE_PAIR_KEY, "tile", "name")
    )


def _bucket_by_hyperplanes(
    vectors: Pinned, threshold: float, miss_rate: float, seed: int
) -> DataFrame:
    """Assign each ticker to one LSH bucket per band, keyed by the signs of that band's random projections."""
    n_bits = max(_MIN_BITS, (vectors.count // _TICKERS_PER_HASH_BUCKET).bit_length())
    collision_prob = min((1 - math.acos(threshold) / math.pi) ** n_bits, 0.99)
    n_bands = max(
        _MIN_BANDS, math.ceil(math.log(miss_rate) / math.log(1 - collision_prob))
    )

    def add_buckets(batches):
        for batch in batches:
            days = get_distinct_days(batch)
            matrix = to_dense_matrix(batch, days)
            # Seed by day so every task generates the same hyperplanes without a shared calendar.
            draws = (
                np.random.default_rng([seed, day + 2**31]).normal(
                    size=(n_bands, n_bits)
                )
                for day in days.tolist()
            )
            hashes = [
                (matrix @ planes > 0) @ (1 << np.arange(n_bits))
                for planes in np.stack(list(draws), axis=1)
            ]
            buckets = np.column_stack(hashes) + (np.arange(n_bands) << n_bits)
            yield batch.append_column(
                "buckets", pa.array(list(buckets), pa.list_(pa.int64()))
            )

    schema = f"{vectors.rows.schema.toDDL()}, buckets array<bigint>"
    hashed_df = checkpoint(vectors.rows.mapInArrow(add_buckets, schema))
    return hashed_df.selectExpr("*", "posexplode(buckets) AS (band, bucket)")


def _find_similar_pairs(
    bucketed_df: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Find similar pairs within LSH buckets, emitting each pair only in the first band where it collides."""

    def compare_tiles(key, tickers):
        left_idx, right_idx, similarity = find_similar_row_pairs(
            tickers, key[1].as_py(), key[2].as_py(), threshold
        )
        is_first_collision = np.ones(len(left_idx), bool)
        for earlier_buckets in (
            pc.list_flatten(tickers["earlier"]).to_numpy().reshape(len(tickers), -1).T
        ):
            is_first_collision &= (
                earlier_buckets[left_idx] != earlier_buckets[right_idx]
            )
        pair_names = [
            tickers["name"].take(indices[is_first_collision])
            for indices in (left_idx, right_idx)
        ]
        return pa.table(
            [*pair_names, similarity[is_first_collision]],
            ["first", "second", "similarity"],
        )

    members_df = bucketed_df.withColumn("earlier", F.expr("slice(buckets, 1, band)"))
    return (
        _group_by_tile_pair(members_df, tile_size)
        .applyInArrow(compare_tiles, "first string, second string, similarity double")
        .selectExpr(
            "least(first, second) AS name_a",
            "greatest(first, second) AS name_b",
            "similarity",
        )
    )


def _find_spanning_edges(tile_pairs: GroupedData, threshold: float) -> DataFrame:
    """Return a spanning forest per tile pair, so a cluster of near-duplicates yields at most one edge per ticker."""

    def compare_tiles(key, tickers):
        src, dst, _ = find_similar_row_pairs(
            tickers, key[1].as_py(), key[2].as_py(), threshold
        )
        names = tickers["name"]
        edges = pa.table(
            {
                "name_a": names,
                "name_b": names.take(label_connected_components(len(names), src, dst)),
            }
        )
        return edges.filter(pc.not_equal(*edges.columns))

    return tile_pairs.applyInArrow(compare_tiles, "name_a string, name_b string")


def _group_by_tile_pair(bucketed_df: DataFrame, tile_size: int) -> GroupedData:
    """Split each bucket into tiles and group its rows by every tile pair they belong to."""
    tile_counts_df = bucketed_df.groupBy("bucket").agg(
        F.expr(f"ceil(count(*) / {tile_size}) AS n_tiles")
    )
    oversized_buckets = pin(tile_counts_df.where("n_tiles > 1"))
    return (
        bucketed_df.join(oversized_buckets.as_join_side(), "bucket", "left")
        .fillna({"n_tiles": 1})
        .withColumn("tile", F.expr("pmod(xxhash64(name), n_tiles)"))
        .withColumn("other", F.expr("explode(sequence(0L, n_tiles - 1))"))
        .withColumns(
            {
                "first_tile": F.least("tile", "other"),
                "second_tile": F.greatest("tile", "other"),
            }
        )
        .select(*_TILE_PAIR_KEY, "tile", "name", "days", "returns", "earlier")
        .groupBy(*_TILE_PAIR_KEY)
    )

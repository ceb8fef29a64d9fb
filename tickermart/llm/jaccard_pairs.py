"""Candidate pair generation for the Jaccard join, avoiding all-pairs comparison within large buckets.

Similar sets share some signature tokens (see `fragments`), so prefix filtering puts them in the bucket of
their rarest shared token. Each bucket member is compared with one representative set, the pivot. Two members
that remain unconnected can only be similar if they differ from the pivot in some of the same shingles, so a
join on those shingles finds the remaining pairs.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickermart.operators.keyed import join_aggregate
from tickermart.operators.pinning import pin
from tickermart.scratch import store

# Minimum number of members for a bucket to count as large.
_LARGE_BUCKET_SIZE = 32


def find_pivot_pairs(signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """Return candidate pairs as pivot, node and is_common (true if the pivot is shared by a whole bucket).

    Each node votes for the set with the highest `agreement` across its buckets (its `favourite`), and each bucket
    uses its members' most frequent vote as the pivot, so a node rarely has more than one. That pivot may be
    dissimilar to all members, so a node is also paired with up to two sets that rank first in its large buckets:
    its `favourite`, and whichever other set ranks first most often.
    """
    prefixes = _explode_prefix_tokens(
        _filter_by_token_overlap(signatures, sets).select(
            "outline_no", "node", "needed", "tokens"
        )
    )
    members = store(prefixes.select("token", "agreement", "node"))
    buckets = members.groupBy("token").agg(
        F.expr("max(struct(agreement, node)) AS best"), F.expr("count(*) AS size")
    )
    votes = store(
        join_aggregate(members, buckets.where("size > 1"), ["token"], "inner")
        .withColumn("favourite", F.max("best").over(Window.partitionBy("node")))
        .drop("agreement")
    )
    large_buckets = votes.where(F.col("size") >= _LARGE_BUCKET_SIZE).withColumn(
        "is_favourite", F.expr("best = favourite")
    )
    return (
        join_aggregate(votes, _select_pivots(votes, ["token"], "favourite"), ["token"])
        .selectExpr("pivot", "node", "true AS is_common")
        .union(
            _select_pivots(large_buckets, ["node", "is_favourite"], "best").selectExpr(
                "pivot", "node", "false"
            )
        )
        .where("node <> pivot")
        .groupBy("pivot", "node")
        .agg(F.bool_or("is_common").alias("is_common"))
    )


def find_pairs_by_differences(overlaps: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of nodes that share a pivot but belong to different groups.

    At threshold t, define a node's cost as |pivot - node| + t * |node - pivot| and the budget as
    (1 - t) * |pivot|. Two nodes that share c differences from the pivot are similar if and only if their
    total cost minus (1 + t) * c is within the budget. One of them (`is_stray`) is outside the pivot's group,
    so its cost alone exceeds the budget. Hence (1 + t) * c must exceed the other's cost, which prunes most nodes.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    members = overlaps.selectExpr(
        "pivot",
        "node",
        "group",
        "group <> pivot_group AS is_stray",
        f"{denominator} * (pivot_size - shared) + {numerator} * (size - shared) AS cost",
        f"{denominator - numerator} * pivot_size AS budget",
        f"greatest(size(differences) - {denominator - numerator} * size div {numerator}, 1) AS needed",
        "transform(differences, shingle -> xxhash64(pivot, shingle)) AS tokens",
    )
    unresolved_pivots = members.where("is_stray").select("pivot").distinct()
    postings = store(
        _explode_prefix_tokens(
            join_aggregate(members, unresolved_pivots, ["pivot"], "left_semi")
        )
    )
    other_postings = postings.where(
        f"{denominator + numerator} * rest > cost"
    ).selectExpr(
        "token",
        "node AS other",
        "group AS other_group",
        "cost AS other_cost",
        "rest AS other_rest",
    )
    # Join against per-group bounds first to avoid generating pairs within the same group.
    group_bounds = other_postings.groupBy("token", "other_group").agg(
        F.min("other_cost").alias("other_cost"), F.max("other_rest").alias("other_rest")
    )
    budget_filter = f"cost + other_cost - {denominator + numerator} * least(rest, other_rest) <= budget"
    return (
        postings.where("is_stray")
        .join(group_bounds, "token")
        .where(f"group <> other_group AND {budget_filter}")
        .drop("other_cost", "other_rest")
        .join(other_postings, ["token", "other_group"])
        .where(budget_filter)
        .selectExpr("least(node, other) AS pivot", "greatest(node, other) AS node")
        .distinct()
    )


def _filter_by_token_overlap(signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep the signatures of `sets` with at least `needed` non-unique tokens, using one token frequency count."""
    unique_token_counts = (
        signatures.select("outline_no", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("holders"), F.max("outline_no").alias("outline_no"))
        .where("holders = 1")
        .groupBy("outline_no")
        .agg(F.count("*").alias("n_private"))
    )
    candidates = (
        signatures.where("n_shingles > 0")
        .selectExpr("outline_no", "node", "size(tokens) - needed AS spare")
        .join(unique_token_counts, "outline_no", "left")
        .where("coalesce(n_private, 0) <= spare")
        .join(sets, "node", "left_semi")
    )
    return pin(candidates.select("outline_no")).matching(signatures, ["outline_no"])


def _explode_prefix_tokens(sets: DataFrame) -> DataFrame:
    """Return one row per prefix token: any token that could be the rarest of `needed` shared with another set.

    Keeps the set's other columns and adds `token`, `rest` (the number of shared tokens from this one onwards,
    in ascending frequency order) and `agreement` (the total frequency of the set's shared tokens).
    """
    columns = [column for column in sets.columns if column != "tokens"]
    postings = sets.select(*columns, F.explode("tokens").alias("token"))
    shared_tokens = (
        postings.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    return (
        join_aggregate(postings, shared_tokens, ["token"], "inner")
        .groupBy(*columns)
        .agg(
            F.expr("sort_array(collect_list(struct(holders, token))).token AS tokens"),
            F.expr("sum(holders) AS agreement"),
        )
        .selectExpr(
            "*",
            "posexplode(slice(tokens, 1, int(greatest(size(tokens) - needed + 1, 0)))) AS (rarer, token)",
        )
        .selectExpr(*columns, "token", "size(tokens) - rarer AS rest", "agreement")
    )


def _select_pivots(votes: DataFrame, keys: list[str], candidate_col: str) -> DataFrame:
    """Select the most frequent candidate per key as `pivot`, breaking ties by highest `agreement`."""
    counts = votes.groupBy(*keys, candidate_col).count()
    return counts.groupBy(*keys).agg(
        F.expr(f"max(struct(count, {candidate_col})).{candidate_col}.node AS pivot")
    )

"""Detect securities stored under multiple ticker names by matching identical bars in their histories.

A self-join on the bar would be quadratic for bars shared by thousands of tickers. Two optimizations avoid
this without losing edges. First, prefix filtering: an edge requires several matching dates, so a ticker's
few most frequent bars cannot form one on their own and are excluded from candidate generation. Second,
each iteration picks a few pivot tickers per remaining bar, compares them with its other tickers across all
bars, merges the connected groups and removes the pivots from that bar. A bar is resolved once all its
tickers are in the same group.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.operators.components import connected_components
from tickermart.operators.keyed import join_aggregate
from tickermart.operators.pinning import Pinned, pin
from tickermart.schemas import PRICES

# If at most this many tickers share a bar, all become pivots, so typical data needs only one iteration.
_SMALL_GROUP_SIZE = 4


def find_renamed_ticker_groups(bars_df: DataFrame, min_dates: int = 5) -> DataFrame:
    """Group tickers that share identical bars on at least `min_dates` dates into connected components.

    `group_name` is the smallest name in the group and `current_name` is the member with the latest bar.
    """
    all_finite = " AND ".join(f"abs({price}) < double('inf')" for price in PRICES)
    valid_df = bars_df.where(
        f"name IS NOT NULL AND date IS NOT NULL AND volume > 0 AND {all_finite}"
    ).select("name", F.struct("date", "volume", *PRICES).alias("bar"))
    groups = _find_connected_groups(_find_shared_bar_candidates(valid_df), min_dates)
    members_df = (
        valid_df.groupBy("name")
        .agg(F.expr("max(unix_date(bar.date)) AS last_day"))
        .join(groups.as_join_side(), "name")
    )
    summary_df = members_df.groupBy("group_name").agg(
        F.expr("count(*) AS group_size"),
        F.expr("min(struct(-last_day, name)).name AS current_name"),
    )
    return join_aggregate(groups.rows, summary_df, ["group_name"]).select(
        "name", *summary_df.columns
    )


def _find_shared_bar_candidates(valid_df: DataFrame) -> Pinned:
    """Return distinct rows whose bar may be shared with another ticker. For other rows, only hashes are shuffled."""
    hashed_df = valid_df.withColumn("bar_hash", F.xxhash64("bar"))
    has_multiple_names = F.expr("min(xxhash64(name)) < max(xxhash64(name)) AS shared")
    shared_hashes = pin(
        hashed_df.groupBy("bar_hash")
        .agg(has_multiple_names)
        .where("shared")
        .select("bar_hash")
    )
    return pin(
        hashed_df.join(shared_hashes.as_join_side(), "bar_hash", "left_semi")
        .select("name", "bar")
        .distinct()
    )


def _find_connected_groups(shared: Pinned, min_dates: int) -> Pinned:
    candidates_df = _prefix_filter_bars(shared.rows, min_dates).withColumn(
        "group_name", F.col("name")
    )
    groups = None
    for iteration in count():
        unresolved = pin(
            _mark_pivots(candidates_df, 4**iteration), n_pivots=F.count_if("is_pivot")
        )
        edges_df = _links_among(_build_pivot_pairs(unresolved), shared, min_dates)
        groups = connected_components(
            edges_df.union(groups.rows.where("name <> group_name"))
            if groups
            else edges_df
        )
        if unresolved.metrics["n_pivots"] == unresolved.count:
            return groups
        candidates_df = (
            unresolved.rows.where("NOT is_pivot")
            .select("name", "bar", "n_held")
            .join(groups.as_join_side(), "name", "left")
            .withColumn("group_name", F.coalesce("group_name", "name"))
        )


def _prefix_filter_bars(shared: DataFrame, min_dates: int) -> DataFrame:
    """Keep each ticker's bars that could be the rarest bar of a match, and add its total shared bar count.

    A bar qualifies if it and the more frequent bars ranked after it cover at least `min_dates` dates.
    """
    bar_counts_df = shared.groupBy("bar").agg(F.count("*").alias("n_holders"))
    ranked_df = join_aggregate(shared, bar_counts_df, ["bar"]).withColumn(
        "rank", F.struct("n_holders", "bar.date")
    )
    cutoffs_df = (
        ranked_df.groupBy("name", "bar.date")
        .agg(F.max("rank").alias("rank"), F.count("*").alias("n_held"))
        .groupBy("name")
        .agg(
            F.expr(
                f"get(sort_array(collect_list(rank), false), {min_dates - 1}) AS last_rank"
            ),
            F.expr("sum(n_held) AS n_held"),
        )
    )
    return (
        join_aggregate(ranked_df, cutoffs_df, ["name"], "inner")
        .where("rank <= last_rank")
        .select("name", "bar", "n_held")
    )


def _mark_pivots(candidates_df: DataFrame, n_pivots: int) -> DataFrame:
    """Return the rows of unresolved bars, flagging about `n_pivots` per bar. Bars tend to share pivot tickers."""
    hashed_df = candidates_df.withColumn(
        "lot", F.expr(f"pmod(xxhash64(name, {n_pivots}), {2**52}) / {2**52}")
    )
    bar_stats_df = hashed_df.groupBy("bar").agg(
        F.expr("count(*) AS n_holders"),
        F.expr("min(lot) AS least_lot"),
        F.expr("min(group_name) < max(group_name) AS unsettled"),
    )
    is_pivot = f"n_holders <= {_SMALL_GROUP_SIZE} OR lot = least_lot OR lot * n_holders < {n_pivots - 1} AS is_pivot"
    return join_aggregate(
        hashed_df, bar_stats_df.where("unsettled"), ["bar"], "inner"
    ).selectExpr("name", "bar", "group_name", "n_held", is_pivot)


def _build_pivot_pairs(unresolved: Pinned) -> DataFrame:
    """Pair each pivot with tickers in other groups that share its bar. `name_a` is the one with fewer shared bars."""
    candidates_df = unresolved.rows.withColumn("holder", F.struct("n_held", "name"))
    pivots_df = candidates_df.where("is_pivot").selectExpr(
        "bar", "holder AS pivot", "group_name AS pivot_group"
    )
    return (
        candidates_df.join(unresolved.as_join_side(pivots_df), "bar")
        .where("group_name <> pivot_group")
        .selectExpr(
            "least(holder, pivot).name AS name_a",
            "greatest(holder, pivot).name AS name_b",
        )
    )


def _links_among(pairs: DataFrame, shared: Pinned, min_dates: int) -> DataFrame:
    """Return the candidate pairs that have identical bars on at least `min_dates` dates."""
    return (
        pairs.distinct()
        .join(shared.as_join_side(shared.rows.toDF("name_a", "bar")), "name_a")
        .join(
            shared.as_join_side(shared.rows.toDF("name_b", "bar")),
            ["name_b", "bar"],
            "left_semi",
        )
        .groupBy("name_a", "name_b")
        .agg(F.expr("count(DISTINCT bar.date) AS n_dates"))
        .where(F.col("n_dates") >= min_dates)
        .select("name_a", "name_b")
    )

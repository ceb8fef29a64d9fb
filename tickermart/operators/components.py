"""Compute the connected components of an undirected graph.

Implements the alternating large-star and small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations grows logarithmically with component size. Each
iteration uses only aggregations and joins, so no task has to hold a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermart.operators.keyed import join_aggregate
from tickermart.operators.pinning import Pinned, pin


def connected_components(
    edges_df: DataFrame, node_col: str = "name", component_col: str = "group_name"
) -> Pinned:
    """Label each node (`node_col`) with the smallest node in its connected component (`component_col`).

    Args:
        edges_df: Edge list with two columns of the same orderable type. Must not contain self-loops.
    """
    oriented_edges = edges_df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS lesser"
    )
    edges = pin(oriented_edges, moved=F.count("*"))
    while edges.metrics["moved"]:
        edges = pin(_small_star(_large_star(edges.rows)), moved=F.count_if("moved"))
    roots = edges.rows.select("lesser", "lesser").distinct()
    return pin(
        edges.rows.select("node", "lesser").union(roots).toDF(node_col, component_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if the neighbor is smaller."""
    min_neighbors = edges.groupBy(F.col("node").alias("lesser")).agg(
        F.min(edges["lesser"]).alias("least")
    )
    return join_aggregate(edges, min_neighbors, ["lesser"]).selectExpr(
        "node", "coalesce(least, lesser) AS lesser", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbor and reconnect its other smaller neighbors to that minimum."""
    min_neighbors = edges.groupBy("node").agg(F.min("lesser").alias("least"))
    return (
        join_aggregate(edges, min_neighbors, ["node"])
        .selectExpr(
            "if(lesser = least, node, lesser) AS node",
            "least AS lesser",
            "moved OR lesser <> least AS moved",
        )
        .groupBy("node", "lesser")
        .agg(F.bool_or("moved").alias("moved"))
    )

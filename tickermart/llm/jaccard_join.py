"""An exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Shingles are partitioned into fragments by their global order. The overlap of each document pair is counted
per fragment and then summed (Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data
Analytics", 2017). Identical sets are deduplicated to one representative, and `jaccard_pairs` generates
candidate pairs from the distinct sets.

Pruning never drops an edge that would change a connected component. Shingles are identified by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickermart.llm.arrays import apply_kernel
from tickermart.llm.documents import deduplicate_by_group, row_key, sanitize_text
from tickermart.llm.fragments import (
    FRAGMENTS_SCHEMA,
    SIGNATURES_SCHEMA,
    ShinglePartitioner,
)
from tickermart.llm.jaccard_pairs import find_pairs_by_differences, find_pivot_pairs
from tickermart.operators.components import connected_components
from tickermart.operators.keyed import join_aggregate
from tickermart.operators.pinning import Pinned, pin, pin_table
from tickermart.scratch import store


@dataclass(frozen=True)
class SimilarDocuments:
    """The result of `group_near_duplicates`.

    Attributes:
        members: One row per input row with doc_id, n_shingles, component_id (the smallest id in the component),
            component_size, row_key, set_no (shared by identical sets) and group (shared within a component).
        links: Edges between similar sets, sufficient to connect each component: set_a, set_b and similarity.
    """

    members: DataFrame
    links: DataFrame


def group_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, fragments: int = 8
) -> SimilarDocuments:
    """Group documents into connected components by the Jaccard similarity of their `width`-word shingles.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than `width`
    words forms a single shingle. Null texts and texts with no words match nothing; long texts are not
    truncated. The threshold is inclusive. Repeated rows are all returned, and rows with the same id but
    different texts are separate documents. A component's id is null only if all of its document ids
    are null. Extra columns are ignored, and empty input produces empty results.

    Args:
        fragments: Number of fragments that each pair's overlap computation is split into.
    """
    if not (0 < threshold <= 1 and width >= 1 and fragments >= 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and width and fragments at least 1."
        )
    partitioner = ShinglePartitioner(
        width, Fraction(threshold).limit_denominator(10**6)
    )
    texts = docs.select(row_key(), sanitize_text().alias("text"))
    signatures = store(
        texts.select(
            "row_key",
            apply_kernel(partitioner.outlines, F.col("text"), SIGNATURES_SCHEMA).alias(
                "outlines"
            ),
        )
        .selectExpr("row_key", "posexplode(outlines) AS (place, outline)")
        .selectExpr(
            "row_key",
            "place",
            "outline.*",
            "monotonically_increasing_id() AS outline_no",
        )
        .withColumn("node", F.expr("outline_no - place"))
    )
    nodes = store(_with_set_ids(signatures))
    distinct_sets = nodes.where("node = set_no").select("node", "row_key")

    pairs = pin(find_pivot_pairs(signatures, distinct_sets))
    paired = pin(distinct_sets.join(_distinct_nodes(pairs.rows), "node", "left_semi"))
    fragments_col = apply_kernel(
        partial(partitioner.fragments, count=fragments), F.col("text"), FRAGMENTS_SCHEMA
    )
    joined = pin_table(
        texts.join(paired.as_join_side(), "row_key").select(
            "node", fragments_col.alias("fragments")
        )
    )
    # Repeated input rows share a row key, so the join can produce duplicates.
    shingles = (
        joined.rows
        if joined.count == paired.count
        else store(joined.rows.dropDuplicates(["node"]))
    )

    overlaps = store(_overlaps(pairs, shingles))
    edges = overlaps.where(_is_similar(partitioner.threshold)).drop("is_common")
    groups = connected_components(edges.select("pivot", "node"), "node", "group")

    extra_pairs = pin(
        find_pairs_by_differences(
            _with_groups(overlaps.where("is_common"), groups), partitioner.threshold
        )
    )
    extra_edges = store(
        _overlaps(extra_pairs, shingles).where(_is_similar(partitioner.threshold))
    )
    merges = connected_components(
        _with_groups(extra_edges, groups).select("pivot_group", "group"),
        "node",
        "group",
    )

    grouped = _relabel_nodes(
        _relabel_nodes(nodes.withColumn("group", F.col("set_no")), "group", groups),
        "group",
        merges,
    )
    similarity = "shared / (size + pivot_size - shared) AS similarity"
    return SimilarDocuments(
        _with_components(grouped),
        edges.union(extra_edges).selectExpr(
            "pivot AS set_a", "node AS set_b", similarity
        ),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row with the smallest id per component from `group_near_duplicates`, preserving all columns."""
    members = group_near_duplicates(docs, **options).members.where("component_size > 1")
    return deduplicate_by_group(
        docs, members.withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def _with_set_ids(signatures: DataFrame) -> DataFrame:
    """Return one node per document, with `set_no` as the smallest node with the same set. Empty sets are not merged."""
    nodes = signatures.where("place = 0").select(
        "node", "row_key", "n_shingles", "digest"
    )
    representatives = (
        nodes.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("first"))
    )
    return join_aggregate(nodes, representatives, ["digest"]).selectExpr(
        "node", "row_key", "n_shingles", "coalesce(first, node) AS set_no"
    )


def _overlaps(pairs: Pinned, shingles: DataFrame) -> DataFrame:
    """Compute each pair's set sizes, intersection size and symmetric difference, aggregated over fragments."""
    pair_columns = pairs.rows.columns
    nodes = shingles.join(pairs.as_join_side(), "node")
    pivots = pairs.matching(shingles.withColumnRenamed("node", "pivot"), ["pivot"])
    return (
        nodes.selectExpr(*pair_columns, "posexplode(fragments) AS (part, own)")
        .join(
            pivots.selectExpr("pivot", "posexplode(fragments) AS (part, other)"),
            ["pivot", "part"],
        )
        .withColumn("common", F.array_intersect("own", "other"))
        .selectExpr(
            *pair_columns,
            "size(own) AS size",
            "size(other) AS pivot_size",
            "size(common) AS shared",
            "array_except(concat(own, other), common) AS differences",
        )
        .groupBy(*pair_columns)
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("size", "pivot_size", "shared")
            ),
            F.flatten(F.collect_list("differences")).alias("differences"),
        )
    )


def _is_similar(threshold: Fraction) -> Column:
    return F.expr(
        f"{threshold.denominator} * shared >= {threshold.numerator} * (size + pivot_size - shared)"
    )


def _distinct_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(pivot, node)) AS node").distinct()


def _with_groups(pairs: DataFrame, groups: Pinned) -> DataFrame:
    pairs = pairs.withColumns({"group": F.col("node"), "pivot_group": F.col("pivot")})
    return _relabel_nodes(_relabel_nodes(pairs, "group", groups), "pivot_group", groups)


def _relabel_nodes(rows: DataFrame, column: str, groups: Pinned) -> DataFrame:
    """Replace the node ids in `column` with their group ids, leaving unmatched nodes unchanged."""
    labels = groups.as_join_side(groups.rows.toDF(column, "label"))
    return (
        rows.join(labels, column, "left")
        .withColumn(column, F.coalesce("label", column))
        .drop("label")
    )


def _with_components(grouped: DataFrame) -> DataFrame:
    components = grouped.groupBy("group").agg(
        F.min("row_key.doc_id").alias("component_id"),
        F.count("*").alias("component_size"),
    )
    return join_aggregate(grouped, components, ["group"]).select(
        "row_key.doc_id",
        "n_shingles",
        "component_id",
        "component_size",
        "row_key",
        "set_no",
        "group",
    )

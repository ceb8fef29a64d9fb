"""Exact deduplication that is robust to skew, where a single text makes up much of the corpus.

Duplicates are aggregated in three stages: per task, per salted digest, and globally. Each task shuffles
one row per distinct text, and the final stage sees at most one row per text and salt. Every stage groups
by the full text as well as its digest, so a hash collision never merges different texts.

Rows with a unique digest cannot be duplicates, so a count by digest filters them out before these stages.
"""

from collections.abc import Callable

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickermart.llm.arrays import apply_kernel
from tickermart.llm.documents import deduplicate_by_group, row_key, sanitize_text
from tickermart.operators.keyed import join_aggregate
from tickermart.operators.pinning import Pinned, pin_table
from tickermart.scratch import store

NUM_SALTS = 64


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Uses Arrow, which is several times faster than Spark's `translate`."""
    return apply_kernel(lambda texts: pc.ascii_lower(texts), text, "string")


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def group_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Assign each row to a group of exact duplicates.

    Texts of any length are duplicates if they are equal after `normalise`; null and empty texts form
    one group. Repeated rows are all counted and returned with the same result. Non-null ids take
    precedence over null ids. Extra columns are ignored, and empty input produces an empty result.

    Returns:
        One row per input row with doc_id, keep_id (the largest id in the group), group_size, kept,
        digest and row_key.
    """

    def with_digest(df: DataFrame) -> DataFrame:
        normalised = df.select("row_key", normalise(F.col("text")).alias("content"))
        return normalised.withColumn("digest", digest(F.col("content")))

    texts = docs.select(row_key(), sanitize_text().alias("text"))
    digests = store(with_digest(texts).drop("content"))
    candidates = with_digest(
        _find_duplicate_candidates(digests).matching(texts, ["row_key"])
    )
    # After aggregation, the text is only needed to resolve hash collisions.
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    aggregated = _combine(candidates, salts).withColumn(
        "content", F.when(has_collision, F.col("content"))
    )
    groups = pin_table(aggregated, collisions=F.count("content"))

    matched = digests.join(groups.rows.where("content IS NULL"), "digest", "left")
    if groups.metrics["collisions"]:
        colliding_groups = groups.rows.where("content IS NOT NULL")
        matched_by_content = candidates.join(colliding_groups, ["digest", "content"])
        matched = matched.join(colliding_groups, "digest", "left_anti").unionByName(
            matched_by_content
        )
    return matched.withColumn(
        "keep_id", F.coalesce("keep_id", "row_key.doc_id")
    ).selectExpr(
        "row_key.doc_id",
        "keep_id",
        "coalesce(group_size, 1) AS group_size",
        "row_key.doc_id <=> keep_id AS kept",
        "digest",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one row per group from `group_exact_duplicates`, preserving all columns."""
    duplicates = group_exact_duplicates(docs, **options).where("group_size > 1")
    return deduplicate_by_group(
        docs, duplicates.withColumn("group", F.struct("digest", "keep_id"))
    )


def _find_duplicate_candidates(digests: DataFrame) -> Pinned:
    """Return the keys of rows with a non-unique digest. Unlike digests, row keys are evenly distributed."""
    repeated = digests.groupBy("digest").count().where("count > 1")
    return pin_table(
        join_aggregate(digests, repeated, ["digest"], "left_semi")
        .select("row_key")
        .distinct()
    )


def _combine(rows: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per distinct text, with digest, content, keep_id and group_size."""
    # Rows in a task share a salt, so map-side partial aggregation deduplicates them before the shuffle.
    salted_groups = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.max("row_key.doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return (
        salted_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )

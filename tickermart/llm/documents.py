"""Shared helpers for document operators: corpus loading, row keys, filtering and deduplication."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermart.operators.keyed import join_aggregate
from tickermart.operators.pinning import Pinned, pin, pin_table
from tickermart.sources.filesystem import escape_glob


@dataclass(frozen=True)
class Corpus:
    """A folder of Parquet tables. Each table is required only by the jobs that read it."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Documents: doc_id, text and any metadata columns."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Human-annotated document labels: doc_id, quality and toxic (0 or 1)."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must be excluded from training: item_id and text."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Crawled pages: page_id, url and html."""
        return self._read("pages")

    @property
    def conversations(self) -> DataFrame:
        """Conversations with one row per turn: conv_id, turn, role and text."""
        return self._read("conversations")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(escape_glob(f"{self.folder}/{table}.parquet"))


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def row_key() -> Column:
    """Build a key that identifies a row even if its id is null or not unique. Duplicate rows share a key."""
    return F.struct("doc_id", F.xxhash64(sanitize_text()).alias("text_hash")).alias(
        "row_key"
    )


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a document belongs to `fold`, using a CRC32 of its id so other tools can reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def exclude_rows(docs_df: DataFrame, excluded: Pinned) -> DataFrame:
    """Drop the documents whose `row_key` is in `excluded`, preserving all columns."""
    return (
        _with_row_key(docs_df)
        .join(excluded.as_join_side().select("row_key"), "row_key", "left_anti")
        .select("row.*")
    )


def deduplicate_by_group(docs_df: DataFrame, members: DataFrame) -> DataFrame:
    """Keep one document per group and all ungrouped documents, preserving all columns.

    Args:
        members: Group membership: row_key, group and kept. If a group has several rows marked kept, one is retained.
    """
    # Adding `group` to the grouping keys would prevent an upstream join from splitting a skewed group.
    aggregated_df = members.groupBy("row_key").agg(
        F.first("group"), F.first("kept"), F.count("*")
    )
    members = pin_table(aggregated_df.toDF("row_key", "group", "kept", "count"))
    retained_df = members.rows.where("kept")
    duplicates_df = members.rows.where("NOT kept")
    # Only rows that share an id can tie. Without ties, the documents are scanned only once.
    tied_groups_df = (
        retained_df.groupBy("group")
        .agg(F.sum("count").alias("n_kept"))
        .where("n_kept > 1")
    )
    tied = pin(join_aggregate(retained_df, tied_groups_df, ["group"], "left_semi"))
    resolved_df = (
        _with_row_key(docs_df)
        .join(tied.as_join_side(), "row_key")
        .dropDuplicates(["group"])
    )
    return exclude_rows(
        docs_df, members.reduced_to(duplicates_df.unionByName(tied.rows))
    ).union(resolved_df.select("row.*"))


def _with_row_key(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(row_key(), F.struct("*").alias("row"))

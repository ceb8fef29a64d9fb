"""Group WARC records into captures.

A capture is a single exchange with a server. Its request, response and metadata are separate records,
possibly in different files, linked by WARC-Concurrent-To. Link direction varies by crawler, so links are
resolved in both directions. Link resolution uses only response IDs, so full responses are shuffled only once.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickermart.llm.warc_format import RECORD_SCHEMA
from tickermart.operators.components import connected_components
from tickermart.operators.keyed import join_aggregate
from tickermart.operators.pinning import pin, pin_table
from tickermart.scratch import store

# Record types that act as the primary record of a capture.
RESPONSE_TYPES = ("response", "revisit", "resource")


def assemble_captures(records: DataFrame, records_per_row: int = 1000) -> DataFrame:
    """Return one nested row per capture: capture_id, part, response, revisited, requests and metadata.

    `response` is a record from `warc_files.read_records`; `requests` and `metadata` are arrays of records in
    archive order. For a revisit, `revisited` holds the record_id, target_uri and payload_bytes of the
    referenced response, if it is present in the input.

    Each record is assigned to a directly linked response, falling back to a transitively linked one. Ties
    are broken by the smallest ID. Records with no reachable response form captures with a null response.
    Records are deduplicated by ID, and missing IDs are derived from the archive path and record number.
    Other record types, such as warcinfo, and extra columns are ignored. Payloads are not truncated, and
    empty input produces empty output.

    Args:
        records_per_row: Approximate number of request and metadata records per row. Larger captures are
            split across rows with different `part` numbers, so no task has to hold an entire capture.
    """
    columns = StructType.fromDDL(RECORD_SCHEMA).names
    rows = store(
        records.where(F.col("record_type").isin(*RESPONSE_TYPES, "request", "metadata"))
        .withColumn(
            "record_id",
            F.expr("coalesce(record_id, concat_ws('#', archive, record_no))"),
        )
        .select(*columns)
    )
    is_response = F.col("record_type").isin(*RESPONSE_TYPES)
    record = F.struct(*columns)
    responses = rows.where(is_response).withColumns(
        {"capture_id": F.col("record_id"), "part": F.lit(0)}
    )
    related_records = _with_parts(
        _with_capture_ids(rows.where(~is_response), responses), records_per_row
    )
    capture_records = _union_by_name(
        responses.select("capture_id", "part", record.alias("response")),
        related_records.select("capture_id", "part", record.alias("companion")),
        _with_revisited(responses).select("capture_id", "part", "revisited"),
    )
    return (
        capture_records.groupBy("capture_id", "part")
        .agg(
            F.expr("min(response) AS response"),
            F.expr("min(revisited) AS revisited"),
            F.expr("sort_array(collect_list(companion)) AS companions"),
        )
        .withColumn(
            "requests",
            F.expr("filter(companions, record -> record.record_type = 'request')"),
        )
        .withColumn(
            "metadata",
            F.expr("filter(companions, record -> record.record_type = 'metadata')"),
        )
        .drop("companions")
    )


def _with_capture_ids(related_records: DataFrame, responses: DataFrame) -> DataFrame:
    """Deduplicate request and metadata records and assign each a capture_id."""
    links = _explode_concurrent_to(related_records, "record_id").withColumnRenamed(
        "other", "capture_id"
    )
    forward_links = links.join(
        responses.select("capture_id"), "capture_id", "left_semi"
    )
    direct = pin_table(
        _with_min_capture_id(related_records, forward_links, responses),
        placed=F.count("capture_id"),
    )
    if direct.metrics["placed"] == direct.count:
        return direct.rows
    matched = direct.rows.where("capture_id IS NOT NULL")
    unmatched = direct.rows.where("capture_id IS NULL")
    return matched.unionByName(
        _resolve_transitive_links(unmatched.drop("capture_id"), matched)
    )


def _resolve_transitive_links(unmatched: DataFrame, matched: DataFrame) -> DataFrame:
    """Assign a capture_id to records with no direct link to a response by following links transitively."""
    links = _explode_concurrent_to(unmatched, "record_id")
    lookup = matched.selectExpr("record_id AS other", "capture_id")
    unmatched_links = links.join(lookup, "other", "left_anti").where(
        "record_id <> other"
    )
    components = store(
        _with_min_capture_id(
            unmatched, links.join(lookup, "other").drop("other"), matched
        )
        .join(
            connected_components(unmatched_links, "record_id", "chain").as_join_side(),
            "record_id",
            "left",
        )
        .withColumn("chain", F.coalesce("chain", "record_id"))
    )
    resolved = join_aggregate(
        components,
        components.groupBy("chain").agg(F.min("capture_id").alias("reached")),
        ["chain"],
    )
    return resolved.withColumn(
        "capture_id", F.coalesce("capture_id", "reached", "chain")
    ).drop("chain", "reached")


def _with_min_capture_id(
    records: DataFrame, forward_links: DataFrame, matched: DataFrame
) -> DataFrame:
    """Deduplicate records and assign each its smallest candidate capture_id.

    Candidates come from the record's forward links and from matched records that reference it.
    """
    reverse_links = _explode_concurrent_to(matched, "capture_id").withColumnRenamed(
        "other", "record_id"
    )
    return (
        _union_by_name(
            records.select("record_id", F.struct("*").alias("record")),
            forward_links,
            reverse_links,
        )
        .groupBy("record_id")
        .agg(F.min("record").alias("record"), F.min("capture_id").alias("capture_id"))
        .where("record IS NOT NULL")
        .select("record.*", "capture_id")
    )


def _with_parts(records: DataFrame, records_per_row: int) -> DataFrame:
    part_counts = records.groupBy("capture_id").agg(
        F.ceil(F.count("*") / records_per_row).alias("parts")
    )
    joined = records.join(
        pin(part_counts.where("parts > 1")).as_join_side(), "capture_id", "left"
    )
    return joined.withColumn(
        "part", F.expr("int(pmod(xxhash64(record_id), coalesce(parts, 1)))")
    )


def _with_revisited(responses: DataFrame) -> DataFrame:
    revisited_expr = "struct(record_id, target_uri, payload_bytes) AS revisited"
    originals = responses.selectExpr(
        "record_id AS refers_to", revisited_expr
    ).distinct()
    return join_aggregate(responses, originals, ["refers_to"], "inner")


def _explode_concurrent_to(records: DataFrame, column: str) -> DataFrame:
    return records.select(column, F.explode("concurrent_to").alias("other"))


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

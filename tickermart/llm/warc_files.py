"""Write pages to WARC files and read records from arbitrary WARC files.

Both operations use Spark's built-in file sources, so they work on any file system Spark supports, and failed
or retried tasks leave no partial output. Archives are streamed regardless of size.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickermart.llm.arrays import SLICE_BYTES, apply_kernel, map_batches, iter_slices
from tickermart.llm.documents import sanitize_text
from tickermart.llm.warc_format import (
    RECORD_END,
    RECORD_SCHEMA,
    compress_record,
    gzip_member,
    parse_records,
    payload_digest,
)
from tickermart.operators.keyed import join_aggregate
from tickermart.operators.pinning import pin
from tickermart.scratch import scratch_scope, store
from tickermart.session import run_concurrently
from tickermart.sources.filesystem import Folder, escape_glob

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "page-id"

_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_BYTES_PER_RECORD = 512


@scratch_scope()
def write_archives(
    pages: DataFrame, folder: str, crawled_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write a request, a response and a metadata record per page to `.warc.gz` files in a new folder.

    The payload is the full UTF-8 encoded html, or empty if html is null. Payloads are deduplicated: the page
    with the largest ID (then URL) is written as the response and the others as revisits. Null IDs sort first.
    Null URLs become `about:blank`, and invalid URL characters are percent-encoded. Duplicate rows produce
    identical records. Extra columns are ignored, and empty input produces no records.

    Args:
        pages: DataFrame with page_id, url and html columns.
        crawled_at: UTC timestamp written to each record.
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller payloads are always stored in full.
    """
    pages = pages.select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    ).selectExpr(
        "struct(page_id, coalesce(url, 'about:blank') AS url, sha2(payload, 256) AS sha256) AS page",
        "payload",
    )
    eligible = store(
        pages.where(F.octet_length("payload") >= min_revisit_bytes).select(
            "page", "page.sha256"
        )
    )
    originals = (
        eligible.groupBy("sha256")
        .agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = join_aggregate(eligible, originals, ["sha256"], "inner").where(
        "page <> original"
    )
    revisits = pin(duplicates.select("page", "original").distinct())
    date = f"{crawled_at:%Y-%m-%dT%H:%M:%SZ}"

    def serialize_batch(captures: pa.Array) -> pa.Array:
        members = (
            _serialize_capture(date, **capture) for capture in captures.to_pylist()
        )
        return pa.array(map(_strip_trailing_zero, members), pa.binary())

    lines = apply_kernel(
        serialize_batch, F.struct("page", "original", "payload"), "binary"
    )
    pages.join(revisits.as_join_side(), "page", "left").select(
        lines.cast("string")
    ).write.text(folder, "none", "\0")
    output = Folder(pages.sparkSession, folder)
    stems = (
        entry.name.removesuffix(".txt")
        for entry in output.entries()
        if entry.name.endswith(".txt")
    )
    run_concurrently(
        pages.sparkSession,
        (partial(output.rename, f"{stem}.txt", f"{stem}.warc.gz") for stem in stems),
    )


def read_records(
    spark: SparkSession, folder: str, with_bodies: bool = True
) -> DataFrame:
    """Recursively read all `.warc.gz` and `.warc` files in a folder. See `warc_format` for the schema.

    Uncompressed `.warc` files are loaded fully into memory. `payload_bytes` and `payload_digest` are computed
    from the payload rather than copied from the header, except for the digest of a revisit.

    Args:
        with_bodies: If False, response and resource payloads are validated but not returned.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    path = escape_glob(folder)
    # The text source decompresses each file in a single task and preserves row order.
    compressed = reader.text(
        path, lineSep=RECORD_END.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = reader.load(path, "binaryFile", pathGlobFilter="*.warc")
    chunks = compressed.select(
        "_metadata.file_path",
        F.concat(F.col("value").cast("binary"), F.lit(RECORD_END)),
    )
    chunks = chunks.union(uncompressed.select("_metadata.file_path", "content"))
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        parts = (
            part.to_pydict().values()
            for batch in batches
            for part in iter_slices(batch)
        )
        for archive, rows in groupby(
            (row for part in parts for row in zip(*part, strict=True)), itemgetter(0)
        ):
            for record_no, record in enumerate(parse_records(map(itemgetter(1), rows))):
                if not with_bodies and record.get("record_type") in (
                    "response",
                    "resource",
                ):
                    del record["payload"]
                yield record | {"archive": archive, "record_no": record_no}

    return map_batches(
        chunks,
        lambda batches: _iter_record_batches(iter_records(batches), schema),
        RECORD_SCHEMA,
    )


def _serialize_capture(
    date: str, page: dict, original: dict | None, payload: bytes
) -> bytes:
    """Serialize a capture's records, linking the response to the request and the metadata to the response."""

    def make_record_id(source_page: dict, role: str) -> str:
        name = "\n".join(map(str, [date, role, *source_page.values()]))
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def make_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        headers: dict[str, str],
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return compress_record(fields | headers | {"Content-Type": content_type}, block)

    uri = quote(page["url"], _URI_SAFE_CHARS)
    host, _, path = uri.partition("#")[0].partition("//")[2].partition("/")
    request_id, response_id, metadata_id = (
        make_record_id(page, role) for role in ("request", "response", "metadata")
    )
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    metadata = f"{PAGE_ID_FIELD}: {'' if page['page_id'] is None else page['page_id']}\r\n".encode()

    warc_type, body = "response", payload
    headers = {
        "WARC-Concurrent-To": request_id,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if original:
        warc_type, body = "revisit", b""
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original, "response"),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_SAFE_CHARS),
            "WARC-Refers-To-Date": date,
        }
    return (
        make_record(
            "request", request_id, "application/http; msgtype=request", request, {}
        )
        + make_record(
            warc_type,
            response_id,
            "application/http; msgtype=response",
            http_head.encode() + body,
            headers,
        )
        + make_record(
            "metadata",
            metadata_id,
            "application/warc-fields",
            metadata,
            {"WARC-Concurrent-To": response_id},
        )
    )


def _strip_trailing_zero(members: bytes) -> bytes:
    """Strip the trailing zero byte from gzip members so the text sink can restore it as the line separator.

    The sink writes bytes unchanged but always appends a separator. A gzip member ends with its uncompressed
    size, whose last byte is zero below 16 MiB. For larger members, an empty member is appended to provide it.
    """
    return (members if members.endswith(b"\0") else members + gzip_member(b""))[:-1]


def _iter_record_batches(
    records: Iterable[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += _BYTES_PER_RECORD + len(record.get("payload", b""))
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)

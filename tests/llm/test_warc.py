"""Tests for WARC reading and writing. All pages and archives, including the corrupt ones, are synthetic."""

import gzip
import random
import zlib
from collections import Counter
from datetime import datetime

from tests.building import make_df, collect_row_counts
from tests.llm.building import with_conflicting_columns
from tickermart.llm.warc_captures import assemble_captures
from tickermart.llm.warc_files import read_records, write_archives
from tickermart.llm.warc_format import parse_records, payload_digest

CRAWL_TIME = datetime(2024, 2, 1)


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def record(
    record_type: str,
    record_id: str | None,
    *concurrent_to: str,
    block: bytes = b"",
    more: str = "",
) -> bytes:
    headers = [
        f"WARC-Type: {record_type}",
        *[f"warc-record-id: {record_id}"] * bool(record_id),
        f"Content-Length: {len(block)}",
    ]
    headers += [f"WARC-Concurrent-To: {linked_id}" for linked_id in concurrent_to]
    return (
        "\r\n".join(["WARC/1.0", *headers, more + "\r\n"]).encode()
        + block
        + b"\r\n\r\n"
    )


def iter_gzip_members(data: bytes):
    while data:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def test_pages_round_trip_as_captures(spark, tmp_path, either_size):
    edge_case_html = "é\0\r\n\r\n\r\nWARC/1.1\r\n\r"
    large_html = random.Random(0).randbytes(1_500_000).hex()
    rows = [
        (1, "http://a.example/1", edge_case_html),
        (2, "http://a.example/2 é\r\n", edge_case_html),
        (3, None, large_html),
    ]
    rows += [
        (4, "http://a.example/4", None),
        (5, "http://a.example/5", ""),
        (None, "http://a.example/6", ""),
    ]
    archive_dir = tmp_path / "crawl [1]"
    write_archives(
        pages(spark, [*rows, rows[0], rows[1]]), str(archive_dir), CRAWL_TIME
    )

    members = [
        member
        for file in archive_dir.glob("*.warc.gz")
        for member in iter_gzip_members(file.read_bytes())
    ]
    assert len(members) == 24 and all(
        len(list(parse_records([member]))) == 1 for member in members
    )
    captures = assemble_captures(read_records(spark, str(archive_dir))).collect()
    assert all(
        row.response.intact and row.requests[0].http_head.startswith("GET /")
        for row in captures
    )
    actual = Counter(
        (
            row.metadata[0].payload,
            row.response.target_uri,
            row.response.payload,
            row.revisited and row.revisited[1:],
        )
        for row in captures
    )
    encoded_url = "http://a.example/2%20%C3%A9%0D%0A"
    assert actual == {
        (
            b"page-id: 1\r\n",
            "http://a.example/1",
            b"",
            (encoded_url, len(edge_case_html.encode())),
        ): 1,
        (b"page-id: 2\r\n", encoded_url, edge_case_html.encode(), None): 1,
        (b"page-id: 3\r\n", "about:blank", large_html.encode(), None): 1,
        (b"page-id: 4\r\n", "http://a.example/4", b"", ("http://a.example/5", 0)): 1,
        (b"page-id: 5\r\n", "http://a.example/5", b"", None): 1,
        (b"page-id: \r\n", "http://a.example/6", b"", ("http://a.example/5", 0)): 1,
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_archives(
        pages(spark, rows), str(tmp_path / "crawl"), CRAWL_TIME, min_revisit_bytes=3
    )
    records_df = read_records(spark, str(tmp_path), with_bodies=False).where(
        "record_type IN ('response', 'revisit')"
    )
    assert Counter(
        (row.record_type, row.payload_digest, row.payload)
        for row in records_df.collect()
    ) == {
        ("response", payload_digest(b"ab"), None): 2,
        ("response", payload_digest(b"abc"), None): 1,
        ("revisit", payload_digest(b"abc"), b""): 1,
    }


def test_resolves_links_bidirectionally_and_across_files(spark, tmp_path):
    first = [
        record("warcinfo", "w"),
        record("response", "a"),
        record("response", "b", "b?"),
        record("response", "c"),
    ]
    second = [
        record("request", "a?", "a"),
        record("metadata", "a!", "a?"),
        record("request", "b?"),
        first[1],
    ]
    second += [
        record("metadata", "b!", "c", "b"),
        record("request", "x?", "x"),
        record("metadata", "x!", "x"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first))
    (tmp_path / "second.warc.gz").write_bytes(
        gzip.compress(b"".join([*second, record("resource", None)]))
    )
    actual = {
        row.capture_id.rpartition("/")[2]: (
            bool(row.response),
            [rec.record_id for rec in row.requests + row.metadata],
        )
        for row in assemble_captures(read_records(spark, str(tmp_path))).collect()
    }
    assert actual == {
        "a": (True, ["a?", "a!"]),
        "b": (True, ["b?", "b!"]),
        "c": (True, []),
        "x": (False, ["x?", "x!"]),
        "second.warc.gz#7": (True, []),
    }


def test_resolves_transitive_links_and_cycles(spark, tmp_path):
    records = [
        record("response", "m0"),
        *(record("metadata", f"m{n + 1}", f"m{n}") for n in range(12)),
    ]
    records += [
        record("metadata", "loop", "loop"),
        record("request", "p", "q"),
        record("metadata", "q", "p"),
    ]
    (tmp_path / "chain.warc").write_bytes(b"".join(records * 2))
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    sizes_df = captures_df.selectExpr("capture_id", "size(requests) + size(metadata)")
    assert collect_row_counts(sizes_df) == Counter([("m0", 12), ("loop", 1), ("p", 2)])


def test_splits_oversized_capture_across_rows_without_data_loss(spark, tmp_path):
    records = [
        record("response", "hot"),
        *(record("metadata", f"m{n}", "hot") for n in range(500)),
    ]
    (tmp_path / "crowd.warc").write_bytes(b"".join(records))
    rows = assemble_captures(
        read_records(spark, str(tmp_path)), records_per_row=100
    ).collect()
    assert sorted((row.part, bool(row.response)) for row in rows) == [
        (part, part == 0) for part in range(5)
    ]
    assert (
        sum(len(row.metadata) for row in rows) == 500
        and max(len(row.metadata) for row in rows) < 150
    )


def test_parser_flags_corrupt_records_and_continues():
    folded_header = f"WARC-Payload-Digest:\r\n sha1:{payload_digest(b'right')}\r\n"
    data = (
        record("resource", "a", block=b"right", more=folded_header)
        + b"junk\r\nmore junk\r\n"
    )
    data += (
        record("resource", "b", block=b"wrong", more=folded_header)
        + record("resource", "c", block=b"cut short")[:-8]
    )
    parsed_records = parse_records(
        data[offset : offset + 7] for offset in range(0, len(data), 7)
    )
    expected = [("a", True), (None, False), ("b", False), ("c", False)]
    assert [(row.get("record_id"), row["intact"]) for row in parsed_records] == expected

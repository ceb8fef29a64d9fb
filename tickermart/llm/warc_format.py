"""Serialize and parse WARC 1.1 records (ISO 28500), one record at a time."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import Any

RECORD_END = b"\r\n\r\n"

RECORD_SCHEMA = """archive string, record_no bigint, record_id string, record_type string, concurrent_to array<string>,
    refers_to string, target_uri string, date string, content_type string, http_head string, payload binary,
    payload_bytes bigint, payload_digest string, intact boolean"""

_MAX_LINE = 2**20
_READ_SIZE = 2**24
# Much faster than the default level, with nearly the same compression ratio.
_GZIP_LEVEL = 4


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def compress_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so it can be decompressed independently."""
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n"
    return gzip_member(header.encode() + block + RECORD_END)


def gzip_member(data: bytes) -> bytes:
    return zlib.compress(data, _GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)


def parse_records(chunks: Iterable[bytes]) -> Iterator[dict[str, Any]]:
    """Parse records from an uncompressed archive streamed in chunks of any size.

    `intact` is False if a record is truncated or its payload does not match the declared SHA-1. Any
    non-blank data between two records is emitted as a single record with no type and `intact` set to False.
    """
    stream = io.BufferedReader(_ChunkReader(chunks))
    in_malformed_data = False
    while line := stream.readline(_MAX_LINE):
        if line.startswith(b"WARC/"):
            in_malformed_data = False
            yield _read_record(stream)
        elif line.strip() and not in_malformed_data:
            in_malformed_data = True
            yield {"concurrent_to": [], "intact": False}


def _read_record(stream: io.BufferedReader) -> dict[str, Any]:
    headers = []
    while line := stream.readline(_MAX_LINE).decode(errors="replace").rstrip():
        if line[0] in " \t" and headers:
            headers[-1][1] = f"{headers[-1][1]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            headers.append([name.lower(), value.strip()])
    fields = dict(reversed(headers))
    content_length = fields.get("content-length", "")
    size = (
        int(content_length)
        if content_length.isdecimal() and len(content_length) < 19
        else -1
    )
    block = _read_up_to(stream, size)

    http_head, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(RECORD_END)
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = (
        declared_digest if algorithm == "SHA1" and len(declared_digest) == 32 else None
    )
    # A revisit declares the digest of a payload that is stored elsewhere.
    digest = (
        declared_digest
        if fields.get("warc-type") == "revisit"
        else payload_digest(payload)
    )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "concurrent_to": [
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "content_type": fields.get("content-type"),
        "http_head": None if http_head is None else http_head.decode("latin-1"),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "intact": len(block) == size and declared_digest in (None, digest),
    }


def _read_up_to(stream: io.BufferedReader, size: int) -> bytes:
    """Read up to `size` bytes in chunks, to avoid over-allocating when the declared length is wrong."""
    chunks = []
    while size > 0 and (chunk := stream.read(min(size, _READ_SIZE))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        count = min(len(buffer), len(remaining))
        buffer[:count], self._rest = remaining[:count], remaining[count:]
        return count

"""Serialize and parse WARC 1.1 response and revisit records, written as one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Maps each record column to its WARC header name.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "page_id": "X-Page-Id",
}

_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HEADER_TO_COLUMN = {
    header.lower().encode(): column for column, header in HEADERS.items()
} | {b"content-length": "length"}
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def serialize_record(record: Mapping) -> bytes:
    """Serialize the ``HEADERS`` columns, ``http_head`` and ``payload`` as a gzipped record. Nulls are omitted."""
    block = record["http_head"] + b"\r\n\r\n" + (record["payload"] or b"")
    headers = {
        header: _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), str(record[column])
        )
        for column, header in HEADERS.items()
        if record[column] is not None
    }
    if record["record_type"] == "revisit":
        headers["WARC-Profile"] = _REVISIT_PROFILE_URI
    headers["WARC-Block-Digest"] = labelled_digest(block)
    headers["Content-Type"] = "application/http;msgtype=response"
    headers["Content-Length"] = len(block)
    header_lines = "".join(
        f"{header}: {value}\r\n" for header, value in headers.items()
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n",
        level=3,
        wbits=31,
    )


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of a decompressed archive. Raise ValueError on malformed input."""
    for version_line in stream:
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {version_line[:20]!r}")
        record = {}
        while line := stream.readline().rstrip(b"\r\n"):
            header, _, value = line.partition(b":")
            if column := _HEADER_TO_COLUMN.get(header.lower()):
                record[column] = value.strip().decode(errors="replace")
        length = int(record.pop("length", -1))
        if len(block := stream.read(max(length, 0))) != length:
            raise ValueError("A record is cut off or has no length")
        if record.get("record_type") in ("response", "revisit"):
            http_head, *payload = _BLANK_LINE.split(block, maxsplit=1)
            is_response = record["record_type"] == "response"
            yield record | {
                "http_head": http_head,
                "payload": b"".join(payload) if is_response else None,
            }

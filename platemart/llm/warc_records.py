"""Encode and parse individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import gzip
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as its own gzip member, so that readers can seek to it. Null headers are omitted."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        compresslevel=4,
        mtime=0,
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and block. Raise on a malformed or truncated record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}.")
        headers = _read_headers(stream)
        length = int(headers.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(f"WARC record {headers.get('warc-record-id')} is cut off.")
        yield headers, block


def default_http_head(payload_bytes: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response for an HTML payload of the given size."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def split_block(headers: Mapping[str, str], block: bytes) -> tuple[bytes | None, bytes]:
    """Split a block into its HTTP head (including the trailing blank line, or ``None`` if absent) and its payload."""
    if not block or not headers.get("content-type", "").startswith("application/http"):
        return None, block
    http_head, _, payload = block.partition(_BLANK_LINE)
    return http_head + _BLANK_LINE, payload


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().rstrip(_LINE_END).decode(errors="replace"):
        if name and line[0] in " \t":
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers

"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_MAX_LINE_BYTES = 2**20


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    fields = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    return b"".join([b"WARC/1.1\r\n", fields.encode(), _CRLF, block, _CRLF, _CRLF])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and block. Raise ``ValueError`` on a malformed archive."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, but found {line[:40]!r}.")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers.get("content-length", "-1"))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(
                f"The record {headers.get('warc-record-id')} is cut short or has no length."
            )
        yield headers, block


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload, using chunked transfer encoding."""
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return headers + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def parse_http_payload(response: bytes) -> bytes | None:
    """Return the response body without chunk sizes, extensions and trailers, or None if the framing is invalid."""
    try:
        return b"".join(iter_payload_chunks(io.BytesIO(response)))
    except ValueError:
        return None


def iter_payload_chunks(response: BinaryIO) -> Iterator[bytes]:
    """Stream a response body of any length in chunks of bounded size. Raise ``ValueError`` on invalid framing."""
    is_chunked = False
    while (line := response.readline(_MAX_LINE_BYTES)) not in (_CRLF, b"\n"):
        if not line:
            raise ValueError("The response has no end of its headers.")
        is_chunked = is_chunked or bool(_CHUNKED_HEADER_PATTERN.match(line))
    if not is_chunked:
        yield from iter(lambda: response.read(_MAX_LINE_BYTES), b"")
        return
    while size_match := _CHUNK_SIZE_PATTERN.fullmatch(
        response.readline(_MAX_LINE_BYTES)
    ):
        if not (remaining := int(size_match[1], 16)):
            return
        while chunk := response.read(min(remaining, _MAX_LINE_BYTES)):
            remaining -= len(chunk)
            yield chunk
        if response.read(len(_CRLF)) != _CRLF:
            break
    raise ValueError("The chunks of the response are broken.")


class SegmentStream(io.RawIOBase):
    """A stream that concatenates a record's segment blocks, holding only one in memory at a time."""

    def __init__(self, blocks: Iterable[bytes]):
        self._blocks = filter(None, blocks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._blocks, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size

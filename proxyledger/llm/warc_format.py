"""Serialize and parse WARC 1.1 records (ISO 28500) and chunked HTTP bodies (RFC 9112)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

CRLF = b"\r\n"
BLANK_LINE = CRLF * 2

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED = re.compile(rb"\r\ntransfer-encoding:[^\r\n]*chunked", re.IGNORECASE)
_HEADER_LINE_FOLD = re.compile(rb"\r\n[ \t]+")


class CorruptRecordError(ValueError):
    """Raised when a record fails parsing or validation. The message is a short error code."""


class RawRecord(NamedTuple):
    """An unparsed record: its header lines, each preceded by CRLF, and its content block."""

    header: bytes
    block: bytes
    fault: str | None = None

    def fields(self) -> dict[str, str]:
        """Parse the header into a dict keyed by lowercase field name."""
        lines = (
            _HEADER_LINE_FOLD.sub(b" ", self.header)
            .decode(errors="replace")
            .split("\r\n")
        )
        return {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            BLANK_LINE,
        ]
    )


def split_records(chunks: Iterable[bytes]) -> Iterator[RawRecord]:
    """Split one file's stream of byte chunks into records.

    Blocks are delimited by Content-Length, so they may contain anything, even other records. Bytes that do
    not start a record are reported as `bad_header`, and parsing resumes at the next version line.
    """
    chunks, buffer = iter(chunks), bytearray()
    length_pattern = re.compile(
        rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*(?:\r|$)", re.IGNORECASE
    )

    def read_next_chunk() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while True:
        while (
            not (version_match := _VERSION_LINE.search(buffer))
            or (header_end := buffer.find(BLANK_LINE, version_match.start())) < 0
        ):
            if not version_match and len(buffer) > 1 << 16:
                buffer[:-16] = b"?"
            if not read_next_chunk():
                if buffer.strip():
                    yield RawRecord(
                        b"", b"", "truncated" if version_match else "bad_header"
                    )
                return
        if buffer[: version_match.start()].strip():
            yield RawRecord(b"", b"", "bad_header")
        header = bytes(buffer[version_match.end() - len(CRLF) : header_end])
        del buffer[: header_end + len(BLANK_LINE)]
        if not (length_match := length_pattern.search(header)):
            yield RawRecord(header, b"", "bad_header")
            continue
        length = int(length_match[1])
        while len(buffer) < length + len(BLANK_LINE) and read_next_chunk():
            pass
        if buffer.startswith(BLANK_LINE, length):
            yield RawRecord(header, bytes(buffer[:length]))
            del buffer[: length + len(BLANK_LINE)]
        else:
            yield RawRecord(header, b"", "truncated")
            next_version_match = _VERSION_LINE.search(buffer)
            del buffer[
                : next_version_match.start() if next_version_match else len(buffer)
            ]


def build_http_header(chunked: bool) -> bytes:
    transfer_encoding = b"\r\nTransfer-Encoding: chunked" if chunked else b""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
        + transfer_encoding
        + BLANK_LINE
    )


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return build_http_header(chunked=True) + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding any chunked encoding. Chunk extensions and trailers are skipped."""
    header, separator, body = message.partition(BLANK_LINE)
    if not separator:
        raise CorruptRecordError("bad_http")
    if not _CHUNKED.search(header):
        return body
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        start = size_line.end()
        end = size_line.end() + int(size_line[1], 16)
        if start == end:
            return b"".join(chunks)
        if body[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(body[start:end])
        offset = end + len(CRLF)
    raise CorruptRecordError("bad_chunks")


def compute_payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()

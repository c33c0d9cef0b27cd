"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_MAX_LINE_BYTES = 1 << 26
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3})")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, _CRLF, _CRLF])


def parse_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Yield each record's fields (keyed by lowercase name), content block and error code, if any.

    Bytes between records are skipped, so parsing resumes at the next record after a malformed one.
    """
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.startswith(b"WARC/"):
            continue
        fields, name = {}, ""
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = fields.get("content-length", "")
        if not re.fullmatch("[0-9]{1,10}", length) or int(length) >= 2**31:
            yield fields, b"", "bad_header"
            continue
        block = stream.read(int(length))
        yield fields, block, None if len(block) == int(length) else "truncated"


def format_response_header(length: int, chunked: bool) -> bytes:
    """Build the status line and headers of an HTTP response with an HTML payload."""
    framing_header = (
        "Transfer-Encoding: chunked" if chunked else f"Content-Length: {length}"
    )
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{framing_header}\r\n\r\n"
    return header.encode()


def encode_chunks(payload: bytes, chunk_size: int) -> bytes:
    """Encode a payload with chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunks(body: bytes) -> bytes | None:
    """Decode a chunked body, dropping extensions and trailers. Return None if it is malformed."""
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, position):
        start = size_match.end()
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        if not (line_end := _LINE_END_PATTERN.match(body, start + size)):
            break
        chunks.append(body[start : start + size])
        position = line_end.end()
    return None


def parse_response(block: bytes) -> tuple[int | None, bytes | None, str | None]:
    """Parse an HTTP response into its status code, payload and error code, if any."""
    status_match = _STATUS_LINE_PATTERN.match(block)
    header_end = _HEADER_END_PATTERN.search(block)
    if not status_match or not header_end:
        return None, None, "bad_http"
    payload = block[header_end.end() :]
    if payload and _CHUNKED_HEADER_PATTERN.search(block, 0, header_end.start()):
        payload = decode_chunks(payload)
    return int(status_match[1]), payload, "bad_chunks" if payload is None else None

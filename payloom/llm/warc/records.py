"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import gzip
import re
from collections.abc import Iterator
from typing import BinaryIO

PAGE_ID_FIELD = "Payloom-Page-ID"

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
_GZIP_SIGNATURE = b"\x1f\x8b"
_CHUNKED_HEADER = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_CHUNK_SIZE_LINE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def render_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and content block from a plain or gzipped stream."""
    stream = decompress_if_gzipped(stream)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:20]!r}")
        headers = _parse_fields(stream)
        length = int(headers.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) != length:
            raise ValueError(
                f"record {headers.get('warc-record-id')} does not have its stated length"
            )
        yield headers, block


def extract_payload(headers: dict[str, str], block: bytes) -> bytes:
    """Return the HTTP body, dechunked but with its content encoding intact, or the whole block if it is not HTTP."""
    if not headers.get("content-type", "").startswith("application/http"):
        return block
    http_headers, _, body = block.partition(_BLANK_LINE)
    return _decode_chunked_body(body) if _CHUNKED_HEADER.search(http_headers) else body


def decompress_if_gzipped(stream: BinaryIO) -> BinaryIO:
    """Wrap a buffered stream in a multi-member gzip reader if it is gzipped; otherwise return it unchanged."""
    is_gzipped = stream.peek(len(_GZIP_SIGNATURE)).startswith(_GZIP_SIGNATURE)
    return gzip.GzipFile(fileobj=stream, mode="rb") if is_gzipped else stream


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the body unchanged if the encoding is invalid or incomplete.

    Some crawlers dechunk the body but keep the ``Transfer-Encoding`` header.
    """
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE_LINE.match(body, position):
        start = size_line.end()
        end = size_line.end() + int(size_line[1], 16)
        if start == end:
            return b"".join(chunks)
        if not body.startswith(_LINE_END, end):
            break
        chunks.append(body[start:end])
        position = end + len(_LINE_END)
    return body


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().rstrip(_LINE_END).decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers

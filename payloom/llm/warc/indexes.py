"""Parsers for web archive indexes in CDXJ and the older space-delimited CDX format."""

import json
from collections.abc import Iterable, Iterator
from itertools import chain

# Maps CDX header field codes to the equivalent CDXJ field names.
_CDX_COLUMNS = {
    "a": "url",
    "k": "digest",
    "S": "length",
    "V": "offset",
    "g": "filename",
}
_BYTE_RANGE_FIELDS = {"length", "offset", "filename"}
_NULL_MARKER = "-"


def parse_index_entries(lines: Iterable[bytes]) -> Iterator[dict]:
    """Parse each index entry's ``filename``, ``offset`` and ``length``, plus ``url`` and ``digest`` if present.

    A CDX index without a length column defines no byte ranges, so it yields no entries.
    """
    non_blank_lines = (line for line in lines if line.strip())
    first_line = next(non_blank_lines, b"")
    if first_line.lstrip().startswith(b"CDX "):
        return _parse_cdx_entries(first_line.decode().split()[1:], non_blank_lines)
    return _parse_cdxj_entries(chain([first_line], non_blank_lines))


def _parse_cdxj_entries(lines: Iterable[bytes]) -> Iterator[dict]:
    """Yield the JSON object that follows the sort key and timestamp on each line."""
    for line in lines:
        json_block = line.split(b" ", 2)[-1]
        if json_block.startswith(b"{") and not line.startswith(b"!"):
            yield json.loads(json_block)


def _parse_cdx_entries(
    field_codes: list[str], lines: Iterable[bytes]
) -> Iterator[dict]:
    names = [_CDX_COLUMNS.get(code) for code in field_codes]
    if not _BYTE_RANGE_FIELDS.issubset(names):
        return
    for line in lines:
        values = (value.decode(errors="replace") for value in line.split())
        yield {
            name: value
            for name, value in zip(names, values, strict=True)
            if name and value != _NULL_MARKER
        }

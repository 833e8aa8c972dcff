"""List the members of a ZIP or ZIP64 file from its central directory, without reading their content."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import NativeFile

from payloom.llm.warc.streams import open_range
from payloom.runtime.task_files import read_exactly

STORED, DEFLATED = 0, 8

# Signatures and layouts from the ZIP specification (APPNOTE.TXT, section 4.3). Unused fields are skipped as padding.
_END_OF_CENTRAL_DIRECTORY = b"PK\x05\x06", struct.Struct("<4x H 6x I I H")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8x Q 4x")
_ZIP64_END_OF_CENTRAL_DIRECTORY = b"PK\x06\x06", struct.Struct("<16x I 20x Q Q")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<8x H H 8x I I H H H 8x I")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26x H H")
_EXTRA_HEADER = struct.Struct("<H H")
_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800


@dataclass(frozen=True)
class ZipMember:
    """A ZIP entry whose data starts at ``offset``, with compressed ``length`` and uncompressed ``size`` in bytes."""

    name: str
    method: int
    offset: int
    length: int
    size: int


def read_members(file: NativeFile) -> Iterator[ZipMember]:
    """Yield members in central directory order. Raises ``ValueError`` if the directory is corrupt."""
    size, offset = _find_directory(file)
    directory = open_range(file, offset, size)
    while entry := directory.read(_DIRECTORY_ENTRY[1].size):
        flags, method, length, size, *field_lengths, header_offset = _unpack(
            _DIRECTORY_ENTRY, entry
        )
        raw_name, extra, _ = (
            directory.read(field_length) for field_length in field_lengths
        )
        name = raw_name.decode("utf-8" if flags & _UTF8_FLAG else "cp437")
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        size, length, header_offset = _resolve_zip64_values(
            [size, length, header_offset], extra
        )
        # The local header has its own name and extra field, whose lengths may differ from the central directory's.
        header = read_exactly(file, header_offset, _LOCAL_HEADER[1].size)
        yield ZipMember(
            name,
            method,
            header_offset + len(header) + sum(_unpack(_LOCAL_HEADER, header)),
            length,
            size,
        )


def _find_directory(file: NativeFile) -> tuple[int, int]:
    """Read the central directory's size and offset from the end of central directory (EOCD) record."""
    (signature, eocd), (locator_signature, locator) = (
        _END_OF_CENTRAL_DIRECTORY,
        _ZIP64_LOCATOR,
    )
    tail_size = min(file.size(), locator.size + eocd.size + _MAX_COMMENT_BYTES)
    tail = read_exactly(file, file.size() - tail_size, tail_size)
    # The archive comment may also contain the signature. The real EOCD record is the one whose comment ends at EOF.
    search_end = max(0, len(tail) - eocd.size + len(signature))
    while (position := tail.rfind(signature, 0, search_end)) >= 0:
        disk, size, offset, comment_length = eocd.unpack_from(tail, position)
        if position + eocd.size + comment_length == len(tail):
            break
        search_end = position + len(signature) - 1
    else:
        raise ValueError("there is no ZIP directory at the end of the file")
    if position >= locator.size and tail.startswith(
        locator_signature, position - locator.size
    ):
        (eocd64_offset,) = locator.unpack_from(tail, position - locator.size)
        disk, size, offset = _unpack(
            _ZIP64_END_OF_CENTRAL_DIRECTORY,
            read_exactly(file, eocd64_offset, _ZIP64_END_OF_CENTRAL_DIRECTORY[1].size),
        )
    if disk:
        raise ValueError("the ZIP file is split over several disks")
    return size, offset


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with values from the ZIP64 extra field, which stores only those values."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    position = 0
    while overflow_count and position + _EXTRA_HEADER.size <= len(extra):
        header_id, length = _EXTRA_HEADER.unpack_from(extra, position)
        position += _EXTRA_HEADER.size
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, position)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        position += length
    return values


def _unpack(record_format: tuple[bytes, struct.Struct], data: bytes) -> tuple[int, ...]:
    signature, layout = record_format
    if len(data) != layout.size or not data.startswith(signature):
        raise ValueError("the ZIP directory is damaged")
    return layout.unpack(data)

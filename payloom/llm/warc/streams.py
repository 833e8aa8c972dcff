"""Stream readers for byte ranges of a file."""

import io
import zlib
from typing import BinaryIO

from pyarrow import NativeFile

from payloom.runtime.task_files import read_exactly

_BUFFER_BYTES = 1 << 20


def open_range(
    file: NativeFile, offset: int, length: int, deflated: bool = False
) -> BinaryIO:
    """Open a buffered stream that lazily reads a byte range, decompressing it if ``deflated`` is set."""
    stream = io.BufferedReader(
        _RangeReader(file, offset, offset + length), max(1, min(length, _BUFFER_BYTES))
    )
    return io.BufferedReader(_DeflateReader(stream)) if deflated else stream


class _RangeReader(io.RawIOBase):
    def __init__(self, file: NativeFile, position: int, end: int):
        self._file = file
        self._position = position
        self._end = end

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        length = min(len(buffer), self._end - self._position)
        if length:
            buffer[:length] = read_exactly(self._file, self._position, length)
        self._position += length
        return length


class _DeflateReader(io.RawIOBase):
    def __init__(self, source: BinaryIO):
        self._source = source
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                len(buffer)
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not decompressed and not self._inflater.eof:
                raise ValueError("a deflated member is cut short")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)

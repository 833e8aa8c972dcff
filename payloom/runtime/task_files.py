"""Opening files inside tasks. Any store that Arrow can reach will do: a mount, HDFS, S3, GCS or Azure."""

import os
import re

from pyarrow import NativeFile, fs

_SCHEME_AND_HOST = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*)", re.DOTALL)


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path as Hadoop spells it, and the path within that system."""
    match = _SCHEME_AND_HOST.fullmatch(path)
    if not match or match[1] == "file":
        return fs.LocalFileSystem(), match[3] if match else os.path.abspath(path)
    scheme = "s3" if match[1] == "s3a" else match[1]
    system, root = fs.FileSystem.from_uri(f"{scheme}://{match[2] or ''}/")
    return system, root.rstrip("/") + match[3]


def open_file(path: str) -> NativeFile:
    """Open a file for reading at any position."""
    system, inner = locate(path)
    return system.open_input_file(inner)


def create_file(path: str) -> NativeFile:
    """Open a file for writing, and make the folders above it."""
    system, inner = locate(path)
    system.create_dir(inner.rpartition("/")[0])
    return system.open_output_stream(inner, compression=None)


def read_exactly(file: NativeFile, offset: int, length: int) -> bytes:
    content = file.read_at(length, offset)
    if len(content) != length:
        raise ValueError(f"the file ends within the {length} bytes from {offset} on")
    return content

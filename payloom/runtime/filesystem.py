"""Metadata operations on any file system that Spark can access. This module never handles table data."""

import re
import uuid
from collections.abc import Iterator
from functools import cached_property
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def literal_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def path_from_uri(uri: str) -> str:
    """Decode a file URI reported by Spark into the format returned by ``FileSystem.qualify``."""
    parts = urlsplit(uri)
    authority = f"//{parts.netloc}" if parts.netloc else ""
    return f"{parts.scheme}:{authority}{unquote(parts.path)}"


def iter_parent_folders(path: str) -> Iterator[str]:
    """Yield the parent folders of a path, nearest first."""
    while path := path.rpartition("/")[0]:
        yield path


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(self._settings)

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def walk(self, path: str) -> Iterator[tuple[str, int]]:
        """Yield the path and size of a file, or of every file under a folder, including hidden files."""
        for status in self._files.listStatus(self._path(path)):
            entry_path = status.getPath().toString()
            yield from (
                self.walk(entry_path)
                if status.isDirectory()
                else [(entry_path, status.getLen())]
            )

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last name in the folder that matches the glob pattern, or ``None``."""
        matches = self._files.globStatus(
            self._path(f"{literal_glob(folder)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def parquet_rows(self, path: str) -> int:
        """Return the row count from a Parquet file's footer."""
        reader = self._open_parquet(self._settings, self._path(path))
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    @cached_property
    def _open_parquet(self):
        return getattr(
            self._gateway.jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        ).open

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        no_overwrite = self._gateway.new_array(self._hadoop.Options.Rename, 0)
        try:
            context.rename(temp_path, self._path(path), no_overwrite)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "FileAlreadyExistsException"
            ):
                raise
            self._files.delete(temp_path, False)
            raise FileExistsError(path) from error


class UniqueFolder(FileSystem):
    """A uniquely named folder path under ``parent``, so it can be deleted without affecting other data."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        super().__init__(spark, parent)
        self.path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._folder = self._path(self.path)

    def remove(self) -> None:
        self._files.delete(self._folder, True)


class TemporaryFolder(UniqueFolder):
    """A new folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "temporary-")
        self._files.mkdirs(self._folder)
        self._files.deleteOnExit(self._folder)

    def remove(self) -> None:
        super().remove()
        self._files.cancelDeleteOnExit(self._folder)

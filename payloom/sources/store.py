"""A versioned store of Parquet tables with atomic multi-table commits.

Every change is written to new folders. A small JSON manifest lists the folders that make up each
table, and creating the manifest commits the change::

    <location>/data/<random name>/part-*.parquet
    <location>/versions/000000000001.json

Committed files are never modified or deleted, so readers get snapshot isolation.
An aborted change deletes its staged folders; a killed job leaves orphaned folders that no manifest
references.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payloom.runtime.filesystem import (
    FileSystem,
    UniqueFolder,
    iter_parent_folders,
    literal_glob,
    path_from_uri,
)
from payloom.runtime.session import run_concurrently
from payloom.schema import BONUS, PAY_TABLES, TITLE, WORKER, find_pay_table
from payloom.sources.buckets import fills_buckets_evenly, read_bucketed, write_bucketed
from payloom.sources.patches import build_patch, read_patched

INTERNAL_PREFIX = "_"

_REGISTERED_VIEWS_SETTING = "spark.payloom.registeredViews"


class StoreError(Exception):
    """Raised when a store operation cannot be completed."""


class FileMatches(NamedTuple):
    """A table's files, split by whether they contain any matching rows."""

    row_count: int
    touched: FileSet
    untouched: FileSet


@dataclass(frozen=True)
class FileSet:
    """Parquet files or folders that are read as one table.

    A single folder may be bucketed into ``buckets``. Rows in ``patches`` override base rows with the same key.
    """

    spark: SparkSession
    schema: StructType
    paths: tuple[str, ...] = ()
    buckets: int = 0
    patches: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        if self.patches:
            return read_patched(replace(self, patches=()).read(), self.patches)
        if self.buckets:
            return read_bucketed(self.spark, self.schema, *self.paths, self.buckets)
        return self.spark.read.schema(self.schema).parquet(
            *map(literal_glob, self.paths)
        )

    def with_schema(self, schema: StructType) -> FileSet:
        """Return a copy with a different read schema. Columns missing from a file are read as null."""
        return replace(self, schema=schema)

    def select(self, *columns: str) -> FileSet:
        """Return a copy that reads only the given columns."""
        return self.with_schema(StructType([self.schema[name] for name in columns]))

    def with_paths(self, paths: Sequence[str]) -> FileSet:
        """Return a file set that reads the given paths with the same schema."""
        return (
            self
            if tuple(paths) == self.paths
            else FileSet(self.spark, self.schema, tuple(paths))
        )

    def __add__(self, other: FileSet) -> FileSet:
        return self.with_paths(self.paths + other.paths)

    def locate(self, row_filter: Callable[[DataFrame], DataFrame]) -> FileMatches:
        """Count the rows matching ``row_filter`` and identify their files, so only those need rewriting.

        Only folders containing matching rows are expanded into individual files.
        """
        if not self.paths:
            return FileMatches(0, self, self)
        df = self.read().withColumn("_file", F.col("_metadata.file_path"))
        match_counts = {
            path_from_uri(uri): count
            for uri, count in row_filter(df).groupBy("_file").count().collect()
        }
        matched_dirs = {
            ancestor for path in match_counts for ancestor in iter_parent_folders(path)
        }
        unmatched_paths = [
            path
            for path in self.paths
            if path not in match_counts and path not in matched_dirs
        ]
        if dirs_to_expand := [path for path in self.paths if path in matched_dirs]:
            expanded_paths = map(
                path_from_uri, self.with_paths(dirs_to_expand).read().inputFiles()
            )
            unmatched_paths += sorted(
                path for path in expanded_paths if path not in match_counts
            )
        return FileMatches(
            sum(match_counts.values()),
            self.with_paths(sorted(match_counts)),
            self.with_paths(unmatched_paths),
        )


@dataclass
class Snapshot:
    """A set of tables at one version. Names are case-insensitive; a leading underscore marks an internal table.

    ``affected_rows`` holds per-table counts of the rows inserted, updated or deleted to produce this version.
    """

    spark: SparkSession
    tables: dict[str, FileSet] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    version: int = 0
    affected_rows: dict[str, int] = field(default_factory=dict)

    @property
    def worker(self) -> DataFrame:
        return self.read(WORKER.name)

    @property
    def bonus(self) -> DataFrame:
        return self.read(BONUS.name)

    @property
    def title(self) -> DataFrame:
        return self.read(TITLE.name)

    @property
    def user_tables(self) -> list[str]:
        return [name for name in self.tables if not name.startswith(INTERNAL_PREFIX)]

    def __contains__(self, name: str) -> bool:
        return name.lower() in self._spellings()

    def resolve(self, name: str) -> str:
        """Resolve a table name to the casing it was created with."""
        if name not in self:
            raise StoreError(f"no such table: {name}")
        return self._spellings()[name.lower()]

    def files(self, name: str) -> FileSet:
        return self.tables[self.resolve(name)]

    def read(self, name: str) -> DataFrame:
        return self.tables[self.resolve(name)].read()

    def register_views(self) -> None:
        """Register the user tables as temp views, replacing the previously registered set."""
        for name in json.loads(self.spark.conf.get(_REGISTERED_VIEWS_SETTING, "[]")):
            if name not in self:
                self.spark.catalog.dropTempView(name)
        for name in self.user_tables:
            self.read(name).createOrReplaceTempView(f"`{name}`")
        self.spark.conf.set(_REGISTERED_VIEWS_SETTING, json.dumps(self.user_tables))

    def _spellings(self) -> dict[str, str]:
        # Copy the keys before iterating, because a concurrent step may be adding a table.
        return {name.lower(): name for name in list(self.tables)}


@dataclass(kw_only=True)
class Draft(Snapshot):
    """A store's uncommitted next version. Its changes are visible only to its own reads until commit."""

    location: str
    _staged: list[UniqueFolder] = field(default_factory=list, init=False, repr=False)

    def files(self, name: str) -> FileSet:
        """Return the table's files for modification, compacting any patches first."""
        files = super().files(name)
        if files.patches:
            self.put(name, files := self.stage(files.read()).with_schema(files.schema))
        return files

    def patch(self, name: str, keys_df: DataFrame, upserts_df: DataFrame) -> None:
        """Replace rows matching the distinct keys in ``keys_df`` with ``upserts_df``, without a table rewrite."""
        files = super().files(name)
        patch = self.stage(build_patch(keys_df, upserts_df, self.version))
        self.put(name, replace(files, patches=files.patches + patch.paths))

    def stage(self, df: DataFrame, buckets: int = 0) -> FileSet:
        """Write the DataFrame to a new folder, where it can be validated before being added to a table."""
        path = self._new_folder().path
        if buckets:
            write_bucketed(df, path, buckets)
        else:
            df.write.parquet(path)
        return FileSet(self.spark, df.schema.toNullable(), (path,), buckets)

    def stage_split(self, df: DataFrame, **conditions: Column) -> dict[str, FileSet]:
        """Stage each row in the partition of its first matching condition, in a single pass."""
        parent = self._new_folder()
        # Each task sorts by the partition column, so use an integer for a faster sort.
        partition_id = F.coalesce(
            *(F.when(condition, i) for i, condition in enumerate(conditions.values()))
        )
        df.withColumn("part", partition_id).write.partitionBy("part").parquet(
            parent.path
        )
        folders = {name: f"{parent.path}/part={i}" for i, name in enumerate(conditions)}
        return {
            name: FileSet(
                self.spark,
                df.schema.toNullable(),
                (folder,) if parent.exists(folder) else (),
            )
            for name, folder in folders.items()
        }

    def stage_all(self, dfs: dict[str, DataFrame]) -> dict[str, FileSet]:
        """Stage multiple DataFrames concurrently."""
        return dict(
            zip(
                dfs, run_concurrently(self.spark, self.stage, dfs.values()), strict=True
            )
        )

    def put(self, name: str, files: FileSet) -> None:
        """Create or overwrite a table with the given files."""
        self.tables[self.resolve(name) if name in self else name] = files

    def add(self, name: str, files: FileSet) -> None:
        """Append the files to a table, creating it if it does not exist."""
        self.put(name, self.files(name) + files if name in self else files)

    def drop(self, name: str) -> None:
        del self.tables[self.resolve(name)]

    def ensure(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if it does not already exist."""
        if name not in self:
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self.put(name, FileSet(self.spark, table_schema))

    def ensure_pay_tables(self) -> None:
        for table in PAY_TABLES:
            self.ensure(table.name, table.schema)

    def discard(self) -> None:
        """Delete this draft's staged folders. The draft must not be committed afterwards."""
        for folder in self._staged:
            folder.remove()

    def _new_folder(self) -> UniqueFolder:
        folder = UniqueFolder(self.spark, f"{self.location}/data")
        self._staged.append(folder)
        return folder


class Store:
    """Versioned tables at one location. The store exists once its first version has been committed."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._filesystem = FileSystem(spark, location)
        self.location = self._filesystem.qualify(location)
        self._version_seen = 0

    def exists(self) -> bool:
        return self._latest_version() > 0

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one if the store does not exist."""
        version = self._latest_version()
        if not version:
            return Snapshot(self.spark)
        manifest = json.loads(self._filesystem.read_text(self._version_path(version)))
        tables = {
            name: self._file_set(entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(
            self.spark,
            tables,
            manifest["progress"],
            version,
            manifest.get("affected_rows", {}),
        )

    @contextmanager
    def edit(self) -> Iterator[Draft]:
        """Yield a draft and commit its changes atomically on exit, or roll back if the block raises."""
        base = self.snapshot()
        tables = dict(base.tables)
        progress = dict(base.progress)
        draft = Draft(
            self.spark, tables, progress, base.version + 1, location=self.location
        )
        try:
            yield draft
        except Exception:
            draft.discard()
            raise
        if draft.affected_rows or (draft.tables, draft.progress) != (
            base.tables,
            base.progress,
        ):
            self._publish(draft)

    def compact(self, buckets: int = 0) -> Snapshot:
        """Rewrite each table into a single folder in the store, merging the small files left by appends.

        If ``buckets`` is set, the pay tables are bucketed by worker ID, so reports can aggregate and join
        them without a shuffle until they are next modified. A table with a hot key that would skew its
        bucket is left unbucketed; reports reduce that key's rows before shuffling.
        """
        with self.edit() as draft:

            def compact_table(name: str) -> None:
                df = draft.read(name)
                should_bucket = (
                    buckets
                    and find_pay_table(name)
                    and fills_buckets_evenly(df, buckets)
                )
                files = draft.stage(df, buckets if should_bucket else 0)
                draft.put(name, files.with_schema(draft.tables[name].schema))

            run_concurrently(self.spark, compact_table, list(draft.tables))
        return draft

    def _publish(self, draft: Draft) -> None:
        tables = {name: self._entry(files) for name, files in draft.tables.items()}
        manifest = json.dumps(
            {
                "tables": tables,
                "progress": draft.progress,
                "affected_rows": draft.affected_rows,
            }
        )
        try:
            self._filesystem.create_text(self._version_path(draft.version), manifest)
        except FileExistsError as error:
            raise StoreError(
                f"another job changed {self.location} meanwhile; run this one again"
            ) from error

    def _entry(self, files: FileSet) -> dict:
        """Build a manifest entry. Paths inside the store are relative to its root, so the store can be moved."""
        paths, patches = (
            [path.removeprefix(f"{self.location}/") for path in group]
            for group in (files.paths, files.patches)
        )
        return {
            "schema": files.schema.jsonValue(),
            "paths": paths,
            "buckets": files.buckets,
            "patches": patches,
        }

    def _file_set(self, entry: dict) -> FileSet:
        paths, patches = (
            tuple(
                path if ":" in path else f"{self.location}/{path}"
                for path in entry.get(group, ())
            )
            for group in ("paths", "patches")
        )
        return FileSet(
            self.spark,
            StructType.fromJson(entry["schema"]),
            paths,
            entry["buckets"],
            patches,
        )

    def _version_path(self, version: int) -> str:
        return f"{self.location}/versions/{version:012d}.json"

    def _latest_version(self) -> int:
        """Return the latest committed version, or 0 if there is none.

        Streams create many versions, so list them only once, then probe for consecutive newer versions.
        """
        version = self._version_seen
        if not version and (
            name := self._filesystem.last_name(
                f"{self.location}/versions", "[0-9]*.json"
            )
        ):
            version = int(name.removesuffix(".json"))
        while self._filesystem.exists(self._version_path(version + 1)):
            version += 1
        self._version_seen = version
        return version

"""Read WARC records from ZIP packages without extracting them.

``locate_records`` reads only the ZIP directories and indexes. Its output can be filtered, e.g. by URL, before
``read_records`` fetches the byte ranges. Ranges are partitioned by path and offset, so many tasks can read one
package in parallel.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from gzip import BadGzipFile
from itertools import groupby
from operator import itemgetter

from pyarrow import NativeFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.warc.indexes import parse_index_entries
from payloom.llm.warc.records import (
    PAGE_ID_FIELD,
    decompress_if_gzipped,
    parse_records,
    extract_payload,
)
from payloom.llm.warc.streams import open_range
from payloom.llm.warc.zip_directory import DEFLATED, STORED, ZipMember, read_members
from payloom.operators.sizes import get_shuffle_partitions
from payloom.operators.skew import lookup_join
from payloom.runtime.scratch import materialize
from payloom.runtime.task_files import open_file
from payloom.runtime.tasks import Batches, Columns, map_batches

LOCATION_SCHEMA = (
    "path string, member string, url string, digest string, offset long, length long"
)
RECORD_SCHEMA = """
    record_id string, record_type string, url string, date string, page_id long, digest string,
    original_id string, payload binary
"""

_ARCHIVE_NAME = re.compile(r".*\.warc(\.gz)?")
_INDEX_NAME = re.compile(r".*\.cdxj?(\.gz)?")
_ROWS_PER_BATCH = 4096
_PAYLOAD_BYTES_PER_BATCH = 16 << 20


def locate_records(packages: DataFrame) -> DataFrame:
    """List the indexed records in each ``path`` with ``member``, ``url``, ``digest``, ``offset`` and ``length``.

    Offsets are relative to the start of the package. A WARC member with no CDXJ or CDX entries gets a single
    row that spans all its bytes, with a null URL. Null paths are skipped and duplicate paths are read once. A
    corrupt package, or one with a ZIP-compressed WARC member, fails the job with an error naming its path.
    """
    paths = (
        packages.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(packages), "path")
        .distinct()
    )
    return map_batches(
        paths, lambda batches: _batch_rows(_iter_locations(batches)), LOCATION_SCHEMA
    )


def read_records(locations: DataFrame, split_bytes: int = 1 << 20) -> DataFrame:
    """Read the records in the byte ranges given by ``path``, ``offset`` and ``length``.

    Returns ``record_id``, ``record_type``, ``url``, ``date``, ``page_id``, the declared payload ``digest``,
    ``original_id`` (the record that a revisit refers to) and ``payload``. Missing fields are null. Ranges that
    start in the same split of ``split_bytes`` bytes go to one task, which merges adjacent ranges before reading.
    """
    split = F.floor(F.col("offset") / split_bytes)
    ranges = locations.select("path", "offset", "length").dropna()
    partitioned = ranges.repartition(
        get_shuffle_partitions(ranges), "path", split
    ).sortWithinPartitions("path", "offset")
    return map_batches(
        partitioned, lambda batches: _batch_rows(_iter_records(batches)), RECORD_SCHEMA
    )


def resolve_revisits(
    records: DataFrame, inherited: tuple[str, ...] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited`` columns from its original and set ``refers_to`` to the original's page ID.

    These columns are null if the original is missing from ``records``. Non-revisit records pass through with a
    null ``refers_to``.
    """
    records = materialize(records.drop("refers_to"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop(*inherited)
    others = records.filter(~is_revisit)
    candidates = others.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *inherited,
    )
    referenced = candidates.join(
        revisits.select("original_id").distinct(), "original_id", "left_semi"
    )
    originals = materialize(referenced.dropDuplicates(["original_id"]))
    resolved = lookup_join(revisits, originals, ["original_id"], "left")
    return others.unionByName(resolved, allowMissingColumns=True)


def read_package_locations(file: NativeFile) -> Iterator[dict]:
    """Yield the ``locate_records`` rows for one open package, without the ``path`` column."""
    members = list(read_members(file))
    archives = {
        member.name: member
        for member in members
        if _ARCHIVE_NAME.fullmatch(member.name)
    }
    if compressed := [
        name for name, member in archives.items() if member.method != STORED
    ]:
        raise ValueError(
            f"{compressed[0]} is compressed by the package, so its records have no byte ranges"
        )
    by_file_name = {
        name.rpartition("/")[2]: member for name, member in archives.items()
    } | archives
    unindexed = dict(archives)
    for index in (member for member in members if _INDEX_NAME.fullmatch(member.name)):
        for entry in _read_index_entries(file, index):
            member, offset, length = (
                by_file_name[entry["filename"]],
                int(entry["offset"]),
                int(entry["length"]),
            )
            if not 0 <= offset <= offset + length <= member.length:
                raise ValueError(f"{index.name} points outside {member.name}")
            unindexed.pop(member.name, None)
            yield _build_location(member, offset, length, entry)
    yield from (
        _build_location(member, 0, member.length, {}) for member in unindexed.values()
    )


def _build_location(member: ZipMember, offset: int, length: int, entry: dict) -> dict:
    metadata = {
        "member": member.name,
        "url": entry.get("url"),
        "digest": entry.get("digest"),
    }
    return metadata | {"offset": member.offset + offset, "length": length}


def _read_index_entries(file: NativeFile, index: ZipMember) -> Iterator[dict]:
    if index.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{index.name} has the unknown compression method {index.method}"
        )
    return parse_index_entries(
        decompress_if_gzipped(
            open_range(file, index.offset, index.length, index.method == DEFLATED)
        )
    )


@contextmanager
def _open_package(path: str) -> Iterator[NativeFile]:
    try:
        with open_file(path) as file:
            yield file
    except (ValueError, KeyError, EOFError, BadGzipFile, zlib.error) as error:
        raise ValueError(f"cannot read {path}: {error!r}") from error


def _iter_locations(batches: Batches) -> Iterator[dict]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open_package(path) as file:
            yield from (
                {"path": path} | location for location in read_package_locations(file)
            )


def _iter_records(batches: Batches) -> Iterator[dict]:
    locations = (location for batch in batches for location in batch.to_pylist())
    for path, package_locations in groupby(locations, itemgetter("path")):
        with _open_package(path) as file:
            for start, end in _merge_ranges(package_locations):
                yield from (
                    _build_record_row(*record)
                    for record in parse_records(open_range(file, start, end - start))
                )


def _merge_ranges(locations: Iterable[dict]) -> Iterator[tuple[int, int]]:
    """Merge adjacent or overlapping byte ranges. The input must be sorted by offset."""
    start = end = 0
    for location in locations:
        if location["offset"] > end:
            yield start, end
            start = location["offset"]
        end = max(end, location["offset"] + location["length"])
    yield start, end


def _build_record_row(headers: dict[str, str], block: bytes) -> dict:
    page_id = headers.get(PAGE_ID_FIELD.lower())
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": None if page_id is None else int(page_id),
        "digest": headers.get("warc-payload-digest"),
        "original_id": headers.get("warc-refers-to"),
        "payload": extract_payload(headers, block),
    }


def _batch_rows(rows: Iterator[dict]) -> Iterator[Columns]:
    for first_row in rows:
        batch, batch_bytes = [first_row], len(first_row.get("payload", b""))
        while (
            len(batch) < _ROWS_PER_BATCH
            and batch_bytes < _PAYLOAD_BYTES_PER_BATCH
            and (row := next(rows, None))
        ):
            batch.append(row)
            batch_bytes += len(row.get("payload", b""))
        yield {name: [row[name] for row in batch] for name in first_row}

"""Write web pages as ZIP packages of WARC records, deduplicating payloads."""

import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.common.rows import coalesce_empty
from payloom.llm.common.summaries import ROW_COUNT_COLUMN, summarize
from payloom.llm.warc.records import PAGE_ID_FIELD, render_record
from payloom.operators.sizes import repartition_small_input
from payloom.runtime.filesystem import FileSystem
from payloom.runtime.scratch import materialize
from payloom.runtime.task_files import create_file
from payloom.runtime.tasks import Batches, Columns, map_batches

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_HOST_AND_PATH = re.compile(r"[a-z]+://(?:www\.)?([^/?#]*)([^#]*)")
_GZIP_LEVEL = 3
_PAGES_PER_BATCH = 256


@dataclass(frozen=True)
class PackageLimits:
    """Limits on bytes and indexed records. A task rolls over to a new package when either is reached."""

    max_bytes: int = 1 << 30
    max_records: int = 200_000


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    limits: PackageLimits = PackageLimits(),
) -> DataFrame:
    """Write a record per row of ``page_id``, ``url`` and ``html``; return each package's ``path`` and ``records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page ID is written as a
    response and the others as revisits of it. Duplicates of that row are also written as responses, as are all
    pages in a group whose IDs are all null. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and characters not allowed in a URI are percent-encoded. Other columns are ignored, and
    empty input produces no packages.

    Read the returned paths rather than listing the folder: a retried task may leave an orphaned file.
    """
    payload = coalesce_empty("html").cast("binary")
    df = repartition_small_input(
        pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    )
    hashed_df = df.withColumn("digest", F.sha2("payload", 256))
    duplicates = summarize(
        hashed_df.filter(F.octet_length("payload") >= min_revisit_bytes),
        ["digest"],
        having=F.col(ROW_COUNT_COLUMN) > 1,
        first_id=F.min("page_id"),
    )
    output_dir = FileSystem(pages.sparkSession, folder).qualify(folder)
    write = partial(
        _write_batches,
        output_dir,
        (captured_at or datetime.now(UTC)).astimezone(UTC),
        limits,
    )
    return materialize(
        map_batches(
            duplicates.join(hashed_df, "left"), write, "path string, records long"
        )
    )


def _write_batches(
    folder: str, time: datetime, limits: PackageLimits, batches: Batches
) -> Iterator[Columns]:
    chunks = (
        batch.slice(i, _PAGES_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), _PAGES_PER_BATCH)
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    for first_page in pages:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        with create_file(path) as stream, zipfile.ZipFile(stream, "w") as package:
            record_count = _fill_package(
                package, chain([first_page], pages), time, limits
            )
        yield {"path": [path], "records": [record_count]}


def _fill_package(
    package: zipfile.ZipFile,
    pages: Iterator[dict],
    time: datetime,
    limits: PackageLimits,
) -> int:
    """Write one gzip member per page until the input is exhausted or a limit is reached; return the record count."""
    date = f"{time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{time:%Y%m%d%H%M%S}"
    index = []
    page_list = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            url = quote(page["url"] or "about:blank", _URI_PUNCTUATION)
            record = gzip.compress(
                _render_page_record(page, url, date), _GZIP_LEVEL, mtime=0
            )
            entry = {
                "url": url,
                "digest": f"sha256:{page['digest']}",
                "offset": offset,
                "length": len(record),
            }
            index.append(
                f"{_surt_key(url)} {timestamp} {json.dumps(entry | {'filename': _WARC_NAME})}\n".encode()
            )
            page_list.append({"url": url, "ts": date})
            yield record
            offset += len(record)
            if offset >= limits.max_bytes or len(index) >= limits.max_records:
                return

    resources = [
        _write_uncompressed_member(package, f"archive/{_WARC_NAME}", generate_records())
    ]
    resources.append(
        _write_uncompressed_member(package, "indexes/index.cdxj", sorted(index))
    )
    resources.append(
        _write_uncompressed_member(
            package,
            "pages/pages.jsonl",
            (f"{json.dumps(line)}\n".encode() for line in page_list),
        )
    )
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(manifest))
    return len(index)


def _write_uncompressed_member(
    package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]
) -> dict[str, object]:
    """Write a member without ZIP compression, to allow range reads, and return its manifest entry."""
    digest = hashlib.sha256()
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    size = package.getinfo(name).file_size
    return {
        "name": name.rpartition("/")[2],
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _render_page_record(page: dict, url: str, date: str) -> bytes:
    is_revisit = page["first_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["first_id"], page["digest"]) if is_revisit else None
        ),
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return render_record(
        headers,
        _HTTP_HEADER_TEMPLATE % len(page["payload"])
        + (b"" if is_revisit else page["payload"]),
    )


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record ID, so a task writing a revisit can derive it without reading the response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _surt_key(url: str) -> str:
    """Convert a URL to SURT form (host labels reversed), the sort key of a CDXJ index."""
    match = _HOST_AND_PATH.match(url.lower())
    return (
        f"{','.join(reversed(match[1].split('.')))}){match[2] or '/'}"
        if match
        else url.lower()
    )

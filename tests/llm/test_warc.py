"""Tests for reading and writing WARC packages. All pages are synthetic, and some archives are deliberately corrupt."""

import gzip
import io
import json
import zipfile
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from payloom.llm import queries
from payloom.llm.warc.reader import (
    locate_records,
    read_package_locations,
    read_records,
    resolve_revisits,
)
from payloom.llm.warc.records import extract_payload, render_record
from payloom.llm.warc.writer import PackageLimits, write_packages
from payloom.llm.warc.zip_directory import read_members
from payloom.runtime.session import create_local_dataframe
from payloom.runtime.task_files import locate
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, read_input_rows

PAGE_SCHEMA = "page_id long, url string, html string"
PAYLOAD_WITH_DELIMITERS = (
    "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06\x00" * 5
)


def paths(spark, *files):
    return create_local_dataframe(
        spark, [(file and str(file),) for file in files], "path string"
    )


def render_resource_record(record_id):
    headers = {
        "WARC-Type": "resource",
        "warc-target-uri": f"urn:{record_id}",
        "X-Note": "folded\r\n line",
    }
    return render_record(headers, b"body %d" % record_id)


def write_third_party_package(path):
    """Write a package that mimics third-party output: deflated indexes, an unindexed plain WARC, and a ZIP comment."""
    records = [
        gzip.compress(render_resource_record(record_id)) for record_id in range(3)
    ]
    offset = 0
    index_lines = ["!meta 0 {}"]
    for record_id, record in enumerate(records):
        entry = {
            "url": f"urn:{record_id}",
            "offset": str(offset),
            "length": str(len(record)),
            "filename": "ä.warc.gz",
        }
        index_lines.append(f"urn:{record_id} 20200101000000 {json.dumps(entry)}")
        offset += len(record)
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/ä.warc.gz", b"".join(records))
        package.writestr(
            "archive/plain.warc", render_resource_record(3) + render_resource_record(4)
        )
        package.writestr(
            "indexes/a.cdxj", "\n".join(index_lines[:3]), zipfile.ZIP_DEFLATED
        )
        package.writestr("indexes/b.cdx.gz", gzip.compress(index_lines[3].encode()))
        package.comment = b"PK\x05\x06 is not where this ends" * 3
    return path


def test_sample_pages_round_trip(spark, sample_dir):
    payloads = {row[0]: row[2].encode() for row in read_input_rows(sample_dir, "pages")}
    expected = [
        (page_id, len(html), sha256(html).hexdigest(), "response", None)
        for page_id, html in payloads.items()
    ]
    assert to_multiset(queries.archived_pages(spark, sample_dir)) == to_multiset(
        expected
    )


def test_edge_case_pages_and_revisits_round_trip(spark, tmp_path, either_plan):
    responses = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/ ü\r\nX: y", "x" * 99),
        (4, "u", "x" * 99),
    ]
    responses += [
        (5, "u", "é" * 50),
        *[(-7, "u", PAYLOAD_WITH_DELIMITERS)] * 2,
        (8, "u", "long " * 10**6),
        (None, "u", "y" * 200),
    ]
    revisits = {(6, "é" * 50): 5, (None, PAYLOAD_WITH_DELIMITERS): -7} | {
        (page_id, PAYLOAD_WITH_DELIMITERS): -7 for page_id in range(100, 160)
    }
    pages_df = create_local_dataframe(
        spark,
        responses + [(page_id, "u", html) for page_id, html in revisits],
        PAGE_SCHEMA,
    )
    packages_df = write_packages(
        with_conflicting_columns(pages_df, "digest", "payload"),
        str(tmp_path / "a b%"),
        limits=PackageLimits(max_records=4),
    )
    records_df = resolve_revisits(
        read_records(locate_records(packages_df), split_bytes=500)
    )
    expected = [
        (page_id, (html or "").encode(), "response", None)
        for page_id, _, html in responses
    ]
    expected += [
        (page_id, html.encode(), "revisit", original_id)
        for (page_id, html), original_id in revisits.items()
    ]
    assert to_multiset(
        records_df.select("page_id", "payload", "record_type", "refers_to")
    ) == to_multiset(expected)
    assert max(row.records for row in packages_df.collect()) == 4


def test_written_packages_are_interoperable_and_deduplicate_payloads(spark, tmp_path):
    pages_df = create_local_dataframe(
        spark,
        [
            (page_id, f"https://www.example.org/{page_id}", "p" * 500)
            for page_id in range(20)
        ],
        PAGE_SCHEMA,
    )
    warc_bytes = b""
    for row in write_packages(pages_df, str(tmp_path)).collect():
        with zipfile.ZipFile(locate(row.path)[1]) as package:
            assert package.testzip() is None
            for member in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    member["hash"]
                    == f"sha256:{sha256(package.read(member['path'])).hexdigest()}"
                )
            assert package.read("indexes/index.cdxj").startswith(b"org,example)/")
            warc_bytes += gzip.decompress(package.read("archive/data.warc.gz"))
    assert (warc_bytes.count(b"p" * 500), warc_bytes.count(b"WARC-Type: revisit")) == (
        1,
        19,
    )


@pytest.mark.parametrize("zip64_from", [1 << 31, 10])
def test_reads_third_party_packages_with_zip_or_zip64_directory(
    spark, tmp_path, monkeypatch, zip64_from
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    path = write_third_party_package(tmp_path / "foreign.wacz")
    assert (b"PK\x06\x06" in path.read_bytes()) == (zip64_from == 10)
    records_df = read_records(locate_records(paths(spark, path, path, None)))
    assert to_multiset(records_df.select("url", "payload")) == to_multiset(
        (f"urn:{record_id}", b"body %d" % record_id) for record_id in range(5)
    )


def write_package_with_cdx(path, header, line_template):
    """Write a package with three records and a legacy CDX index built from ``header`` and ``line_template``."""
    records = [
        gzip.compress(render_resource_record(record_id)) for record_id in range(3)
    ]
    offset = 0
    index_lines = [header]
    for record_id, record in enumerate(records):
        index_lines.append(
            line_template.format(
                url=f"urn:{record_id}", length=len(record), offset=offset
            )
        )
        offset += len(record)
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("old.warc.gz", b"".join(records))
        package.writestr(
            "old.cdx", "\r\n".join([*index_lines, "", ""]), zipfile.ZIP_DEFLATED
        )
    return path


@pytest.mark.parametrize(
    ("header", "line", "located"),
    [
        (
            " CDX N b a m s k r M S V g",
            "key 2020 {url} text/plain 200 - - - {length} {offset} old.warc.gz",
            3,
        ),
        ("CDX g V S a", "old.warc.gz {offset} {length} {url}", 3),
        (
            " CDX N b a m s k r V g",
            "key 2020 {url} text/plain 200 - - {offset} old.warc.gz",
            1,
        ),
    ],
)
def test_cdx_index_locates_each_record_when_lengths_are_present(
    spark, tmp_path, header, line, located
):
    locations_df = locate_records(
        paths(spark, write_package_with_cdx(tmp_path / "old.zip", header, line))
    )
    assert [row.digest for row in locations_df.collect()] == [None] * located
    records_df = read_records(locations_df).select("url", "payload")
    assert to_multiset(records_df) == to_multiset(
        (f"urn:{record_id}", b"body %d" % record_id) for record_id in range(3)
    )


def test_rejects_cdx_line_that_does_not_match_header(tmp_path):
    path = write_package_with_cdx(
        tmp_path / "old.zip", " CDX a S V g", "{length} {offset} old.warc.gz"
    )
    with pytest.raises(ValueError):
        list(read_package_locations(pa.BufferReader(path.read_bytes())))


@pytest.mark.parametrize(
    ("body", "joined"),
    [
        (
            b"3\r\nabc\r\nA;note=1\r\n0\r\n\r\n56789\r\n0\r\nX-Trailer: 1\r\n\r\n",
            b"abc0\r\n\r\n56789",
        ),
        (b"0\r\n\r\n", b""),
        (b"<p>joined already</p>", b"<p>joined already</p>"),
        (b"3\r\nabc\r\n9\r\ncut", b"3\r\nabc\r\n9\r\ncut"),
        (b"f" * 40 + b"\r\nx", b"f" * 40 + b"\r\nx"),
    ],
)
def test_decodes_chunked_body_only_when_declared_and_complete(body, joined):
    headers = {"content-type": "application/http; msgtype=response"}
    assert (
        extract_payload(
            headers, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n" + body
        )
        == joined
    )
    assert (
        extract_payload(
            headers,
            b"HTTP/1.1 200 OK\r\nX-Old-Transfer-Encoding: chunked\r\n\r\n" + body,
        )
        == body
    )


class LargeOffsetFile(io.BytesIO):
    """An in-memory file that simulates a 5 GiB prefix of zero bytes."""

    GAP = 5 << 30

    def tell(self):
        return self.GAP + super().tell()

    def seek(self, position):
        super().seek(position - self.GAP)

    def size(self):
        return self.GAP + len(self.getvalue())

    def read_at(self, length, offset):
        return (
            bytes(max(self.GAP - offset, 0))
            + self.getvalue()[max(offset - self.GAP, 0) :]
        )[:length]


def test_locates_zip_members_at_offsets_beyond_4_gib():
    with zipfile.ZipFile(file := LargeOffsetFile(), "w") as package:
        package.writestr("far.warc", b"content")
    (member,) = read_members(file)
    assert (
        member.offset > LargeOffsetFile.GAP
        and file.read_at(member.length, member.offset) == b"content"
    )


def test_fetches_single_record_without_reading_adjacent_corrupt_records(
    spark, tmp_path
):
    path = write_third_party_package(tmp_path / "foreign.wacz")
    content = bytearray(path.read_bytes())
    for location in read_package_locations(pa.BufferReader(bytes(content))):
        if location["url"] != "urn:1":
            content[location["offset"] : location["offset"] + location["length"]] = (
                b"?" * location["length"]
            )
    path.write_bytes(content)
    locations_df = locate_records(paths(spark, path))
    assert (
        read_records(locations_df.filter("url = 'urn:1'")).first().payload == b"body 1"
    )
    with pytest.raises(PythonException, match="cannot read .*foreign.wacz"):
        read_records(locations_df).collect()


@pytest.mark.parametrize("cut", [slice(0), slice(10), slice(-1), slice(40, None)])
def test_rejects_truncated_package(tmp_path, cut):
    content = write_third_party_package(tmp_path / "foreign.wacz").read_bytes()
    with pytest.raises(ValueError):
        list(read_package_locations(pa.BufferReader(content[cut])))


def test_empty_input_returns_no_records(spark, tmp_path):
    packages_df = write_packages(
        create_local_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path)
    )
    assert resolve_revisits(read_records(locate_records(packages_df))).collect() == []

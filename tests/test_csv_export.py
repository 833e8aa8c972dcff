import csv
import gzip
import io
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from payloom.plans.quality.exports import csv_file_audit
from payloom.runtime.session import temporary_settings
from payloom.schema import TITLE
from payloom.sources.csv_export import read_lines, read_records
from tests.brute_force import map_fields_to_columns
from tests.support import to_multiset, get_physical_plan, write_files

HEADER = "WORKER_REF_ID,WORKER_TITLE,AFFECTED_FROM"

# Synthetic CSV files with deliberately irregular headers and rows.
FILES = {
    "title/plain.csv": (
        f'\N{BYTE ORDER MARK}{HEADER}\r\n1,"Lead,\r\n\r\n""Ops""",\r\n\r\n2,NULL\r\n{HEADER}\r\n'
    ),
    "title/a b+c%/reordered.csv": 'WORKER_TITLE,X,WORKER_REF_ID,WORKER_TITLE\nold,x,3,a\\"b,surplus\nold,x,4',
    "title/header_only.csv": HEADER,
    "title/empty.csv": "",
}


def test_columns_are_mapped_by_file_header(spark, tmp_path, either_plan):
    records_df = read_records(spark, write_files(tmp_path / "ex port", FILES), TITLE)
    assert to_multiset(records_df) == to_multiset(
        [
            ("title/plain.csv", "1", 'Lead,\r\n\r\n"Ops"', "", 0),
            ("title/plain.csv", "2", "NULL", None, -1),
            ("title/plain.csv", *HEADER.split(","), 0),
            ("title/a b+c%/reordered.csv", "3", 'a\\"b', None, 1),
            ("title/a b+c%/reordered.csv", "4", None, None, -1),
        ]
    )


def test_csv_audit_accepts_lines_read_from_directory(spark, tmp_path, either_plan):
    assert to_multiset(
        csv_file_audit(read_lines(spark, write_files(tmp_path, FILES), TITLE))
    ) == to_multiset(
        [
            ("title/plain.csv", "", 0, 3, 0, 1, 0),
            ("title/a b+c%/reordered.csv", "AFFECTED_FROM", 1, 2, 0, 1, 1),
            ("title/header_only.csv", "", 0, 0, 0, 0, 0),
        ]
    )


def test_missing_directory_returns_no_records(spark, tmp_path):
    assert read_records(spark, str(tmp_path), TITLE).count() == 0


def test_random_input_matches_csv_module_across_file_splits(
    spark, tmp_path, either_plan
):
    rng = random.Random(6)
    file_names = "title/a.csv", "title/_b.csv", "title/.c/d.csv"
    bodies = {
        name: "".join(rng.choices('ab,,""\n\r', k=3000)) + 'z"' for name in file_names
    }
    export_dir = write_files(
        tmp_path, {name: f"{HEADER}\n{body}" for name, body in bodies.items()}
    )
    expected = [
        (
            name,
            *map_fields_to_columns(TITLE, HEADER.split(","), fields),
            len(fields) - 3,
        )
        for name, body in bodies.items()
        for fields in csv.reader(io.StringIO(body, newline=""))
        if fields
    ]
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert to_multiset(read_records(spark, export_dir, TITLE)) == to_multiset(
            expected
        )


def test_sparse_and_long_multiline_records_are_reassembled(
    spark, tmp_path, either_plan
):
    multiline_titles = {700: "a\nb", 1500: "x,y\n" * 900, 1501: '"\n"', 2999: "z\n"}
    rows = [
        (str(worker_id), multiline_titles.get(worker_id, "Lead"), "")
        for worker_id in range(3000)
    ]
    files = {}
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows([HEADER.split(","), *rows])
        files[f"title/{quoting}.csv"] = buffer.getvalue()
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        records_df = read_records(spark, write_files(tmp_path, files), TITLE)
        assert to_multiset(records_df) == to_multiset(
            (name, *row, 0) for name in files for row in rows
        )


@pytest.mark.parametrize("line_end", ["", "\n", "\r\n", "\r"])
def test_unclosed_quote_on_last_line_terminates_at_line_end(
    spark, tmp_path, either_plan, line_end
):
    export_dir = write_files(
        tmp_path,
        {"title.csv": f'{HEADER}\n1,Lead,2020-01-01 00:00:00\n2,Lead,"soon{line_end}'},
    )
    assert (
        to_multiset(read_records(spark, export_dir, TITLE).select("affected_from"))[
            "soon",
        ]
        == 1
    )


def test_unclosed_quote_mid_file_raises_with_file_name(spark, tmp_path, either_plan):
    export_dir = write_files(
        tmp_path, {"title/hq.csv": f'{HEADER}\n1,Lead,"soon\n' + "2,Lead,\n" * 50}
    )
    with pytest.raises(Exception, match="never closed in title/hq.csv"):
        read_records(spark, export_dir, TITLE).collect()


def test_read_records_avoids_shuffle_and_intermediate_writes(
    spark, tmp_path, either_plan, monkeypatch
):
    monkeypatch.delattr(DataFrameWriter, "parquet")
    records_df = read_records(spark, write_files(tmp_path, FILES), TITLE)
    assert len(records_df.collect()) == 5
    assert "Exchange" not in get_physical_plan(records_df).partition("MapInArrow")[0]


def test_multi_block_gzip_file_is_read_completely(spark, tmp_path, either_plan):
    rows = [
        (str(worker_id), "Lead\r\n" * (worker_id % 300), "")
        for worker_id in range(6000)
    ]
    (tmp_path / "title").mkdir()
    with gzip.open(tmp_path / "title/all.csv.gz", "wt", newline="") as file:
        csv.writer(file).writerows([HEADER.split(","), *rows])
    assert to_multiset(
        read_records(spark, str(tmp_path), TITLE).select(TITLE.columns)
    ) == to_multiset(rows)

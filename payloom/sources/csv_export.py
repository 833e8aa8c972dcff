"""Read a CSV export, where each table is either a ``<table>/`` folder or a single ``<table>.csv`` file.

Spark's CSV source lacks three features that ingestion needs: mapping columns by each file's own header,
distinguishing empty from missing fields, and splitting large files with multiline quoted fields. Regular files
are therefore read whole by the text source and parsed with column expressions. Large files, and those Spark
treats as hidden, are read in byte ranges by ``csv_ranges``. Neither approach shuffles records.

A *line table* has one row per complete CSV record, including the header: ``file_name``, ``line_no``
(increasing within a file, but not necessarily consecutive) and ``line``.
"""

import re
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.csv_text import (
    cut_fields,
    ends_inside_quotes,
    field_value,
    has_line_break,
    header_position,
    split_fields,
    split_records,
)
from payloom.functions.evaluation import evaluate_once
from payloom.functions.text import remove_prefix
from payloom.operators.sizes import fits_in_one_task, materialize_for_stats
from payloom.operators.skew import lookup_join
from payloom.runtime.filesystem import FileSystem, literal_glob
from payloom.schema import Table
from payloom.sources.csv_ranges import read_in_ranges

WHOLE_FILE_BYTES_SETTING = "spark.payloom.csv.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 32 << 20

_HIDDEN_PATH_PATTERN = "/[_.]"
# Marker, checksum and temporary files that Hadoop and Spark write alongside their output.
_JOB_ARTIFACT_PATTERN = re.compile(
    r"/(_SUCCESS$|_temporary/|_spark_metadata/|\.[^/]*\.crc$)|\._COPYING_$"
)


def list_export_files(
    spark: SparkSession, export_dir: str, table: Table
) -> dict[str, int]:
    """Return the table's file sizes, keyed by path relative to the export root."""
    filesystem = FileSystem(spark, export_dir)
    root = filesystem.qualify(export_dir).rstrip("/")
    files = (
        file
        for path in _find_table_paths(filesystem, root, table)
        for file in filesystem.walk(path)
    )
    sizes = {path.removeprefix(f"{root}/"): size for path, size in files}
    return {
        name: size
        for name, size in sizes.items()
        if not _JOB_ARTIFACT_PATTERN.search(name)
    }


def read_records(spark: SparkSession, export_dir: str, table: Table) -> DataFrame:
    """Read a table's files as raw string records: ``file_name``, the table's columns and ``surplus_fields``.

    Values are not trimmed or cast. Empty fields are ``''``; fields missing from the header or a short line are
    null. A table with no files yields no records. An unclosed quote spanning multiple lines would consume
    the following records, so it fails the job with an error naming the file.
    """
    return _fail_on_unclosed_quotes(scan_records(spark, export_dir, table))


def scan_records(spark: SparkSession, export_dir: str, table: Table) -> DataFrame:
    """Like ``read_records``, but return an unclosed multiline quote as a null record flagged ``is_unclosed``."""
    blocks = _with_column_positions(
        _parse_header_names(
            _read_blocks(spark, export_dir, table).withColumnRenamed("header", "line")
        ),
        table,
    )
    lines = _split_blocks_into_lines(blocks, "width", "positions")
    return _map_fields_to_columns(
        lines.filter((F.col("line_no") > 0) | F.col("is_unclosed")),
        table,
        "is_unclosed",
    )


def read_lines(spark: SparkSession, export_dir: str, table: Table) -> DataFrame:
    """Read a table's files as a line table."""
    return _fail_on_unclosed_quotes(
        _split_blocks_into_lines(_read_blocks(spark, export_dir, table))
    )


def is_table_file(table: Table) -> Column:
    """Return a predicate matching rows whose ``file_name`` belongs to the table."""
    return F.col("file_name").startswith(f"{table.folder}/") | (
        F.col("file_name") == f"{table.folder}.csv"
    )


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return the header line number (``header_no``) and column ``names`` of each file in a line table."""
    if not fits_in_one_task(lines):
        # This predicate is pushed down to the scan, which then skips nearly all non-header lines.
        file_starts = lines.groupBy("file_name").agg(F.min("line_no").alias("start"))
        lines = lines.filter(
            F.col("line_no") <= file_starts.agg(F.max("start")).first()[0]
        )
    by_file = lines.groupBy("file_name")
    headers = by_file.agg(
        F.min("line_no").alias("header_no"), F.min_by("line", "line_no").alias("line")
    )
    return _parse_header_names(materialize_for_stats(headers))


def get_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-header lines, joined to ``headers`` on ``file_name``."""
    return lookup_join(lines, headers, ["file_name"]).filter(
        F.col("line_no") > F.col("header_no")
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Drop empty lines and add a ``fields`` column computed by ``cut_fields``."""
    return lines.filter(~F.col("line").eqNullSafe("")).withColumn(
        "fields", evaluate_once(cut_fields("line"))
    )


def records_from_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse the table's records from a line table, with the same schema as ``read_records``."""
    table_lines = lines.filter(is_table_file(table))
    return _map_fields_to_columns(
        get_data_lines(
            table_lines,
            _with_column_positions(extract_file_headers(table_lines), table),
        ),
        table,
    )


def _split_blocks_into_lines(blocks: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode blocks into a line table. ``line`` is null where ``is_unclosed`` is true."""
    # With a non-outer posexplode, Spark would infer a filter on the array and re-split each file to evaluate it.
    exploded = F.posexplode_outer("lines").alias("position", "line")
    lines = blocks.select(
        "file_name", "start", "unclosed_at", *extra_cols, exploded
    ).dropna(subset="position")
    is_unclosed = F.col("position").eqNullSafe(F.col("unclosed_at"))
    return lines.select(
        "file_name",
        (F.col("start") + F.col("position")).alias("line_no"),
        F.when(~is_unclosed, F.col("line")).alias("line"),
        is_unclosed.alias("is_unclosed"),
        *extra_cols,
    )


def _fail_on_unclosed_quotes(df: DataFrame) -> DataFrame:
    error_expr = F.raise_error(
        F.concat(F.lit("a quote is never closed in "), "file_name")
    )
    return df.filter(F.when(F.col("is_unclosed"), error_expr).otherwise(True)).drop(
        "is_unclosed"
    )


def _parse_header_names(headers: DataFrame) -> DataFrame:
    """Replace the header ``line`` with its parsed column ``names``, stripping any leading byte-order mark."""
    without_bom = headers.withColumn(
        "line", remove_prefix(F.col("line"), "\N{BYTE ORDER MARK}")
    )
    return without_bom.withColumn("names", split_fields("line")).drop("line")


def _with_column_positions(headers: DataFrame, table: Table) -> DataFrame:
    """Resolve the header position of each table column once per file."""
    expected_names = F.lit([name.upper() for name in table.columns])
    positions = F.transform(
        expected_names, lambda name: header_position(F.col("names"), name)
    )
    return headers.withColumns({"width": F.size("names"), "positions": positions}).drop(
        "names"
    )


def _map_fields_to_columns(
    lines: DataFrame, table: Table, *extra_cols: str
) -> DataFrame:
    surplus_fields = (F.size("fields") - F.col("width")).alias("surplus_fields")
    return with_fields(lines).select(
        "file_name", *_build_field_columns(table), surplus_fields, *extra_cols
    )


@cache
def _build_field_columns(table: Table) -> tuple[Column, ...]:
    return tuple(
        field_value(F.get("fields", F.col("positions")[index])).alias(name)
        for index, name in enumerate(table.columns)
    )


def _find_table_paths(filesystem: FileSystem, root: str, table: Table) -> list[str]:
    return list(
        filter(
            filesystem.exists, [f"{root}/{table.folder}", f"{root}/{table.folder}.csv"]
        )
    )


def _read_blocks(spark: SparkSession, export_dir: str, table: Table) -> DataFrame:
    """Read the table's files as blocks of complete records, with the schema of ``csv_ranges.read_in_ranges``."""
    filesystem = FileSystem(spark, export_dir)
    root = filesystem.qualify(export_dir).rstrip("/")
    max_bytes = int(
        spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(DEFAULT_WHOLE_FILE_BYTES))
    )
    paths = [literal_glob(path) for path in _find_table_paths(filesystem, root, table)]
    name = _relative_file_path(root)
    last_line = F.try_element_at("lines", F.lit(-1))
    whole_file_blocks = (
        spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
        .filter(
            (F.col("_metadata.file_size") <= max_bytes)
            & ~name.rlike(_HIDDEN_PATH_PATTERN)
        )
        .select(
            name.alias("file_name"),
            evaluate_once(split_records(F.col("value"))).alias("lines"),
        )
        .withColumns({"start": F.lit(0).cast("long"), "header": F.get("lines", 0)})
        .withColumn(
            "unclosed_at",
            F.when(
                has_line_break(last_line) & ends_inside_quotes(last_line),
                F.size("lines") - 1,
            ),
        )
    )
    files = list_export_files(spark, export_dir, table).items()
    large_or_hidden = {
        name: size
        for name, size in files
        if size > max_bytes or size and re.search(_HIDDEN_PATH_PATTERN, name)
    }
    return (
        whole_file_blocks.unionByName(
            read_in_ranges(spark, root, large_or_hidden, max_bytes)
        )
        if large_or_hidden
        else whole_file_blocks
    )


def _relative_file_path(root: str) -> Column:
    """Return the row's source file path relative to ``root``, decoded from Spark's percent-encoded URI."""
    uri = F.replace(F.col("_metadata.file_path"), F.lit(":///"), F.lit(":/"))
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(root) + 2))

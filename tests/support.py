"""Helpers for building inputs and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from payloom.operators.sizes import MAX_GROUP_ROWS_CONF
from payloom.schema import INPUT_SCHEMAS
from payloom.sources.csv_export import WHOLE_FILE_BYTES_SETTING

# Force small test inputs through the large-input code paths, with non-default Spark SQL settings.
FORCE_SPLIT_CONF = {
    MAX_GROUP_ROWS_CONF: "12",
    WHOLE_FILE_BYTES_SETTING: "60",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
}

DEFAULT_TIMESTAMP = "2020-01-01 00:00:00"

# The bonus for worker 9 is an orphan: it has no matching row in the worker table.
SMALL_COMPANY = {
    "worker": [
        (1, "Ada", "Ås", 100, DEFAULT_TIMESTAMP, "Ops"),
        (2, "Bo", "Bell", 200, DEFAULT_TIMESTAMP, "Ops"),
        (3, "Cy", "Cole", 200, DEFAULT_TIMESTAMP, "Lab"),
        (4, "Di", "Dorn", 0, "", "Lab"),
    ],
    "bonus": [
        (1, 60, DEFAULT_TIMESTAMP),
        (1, 40, DEFAULT_TIMESTAMP),
        (3, -5, ""),
        (9, 7, DEFAULT_TIMESTAMP),
    ],
    "title": [
        (1, "Lead", DEFAULT_TIMESTAMP),
        (1, "Lead", ""),
        (2, "Clerk", DEFAULT_TIMESTAMP),
    ],
}


def add_parquet_file(data_dir, table_name, rows):
    """Append rows to an input table in ``data_dir`` as a new Parquet part file."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name].toNullable())
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_inputs(data_dir, rows_by_table, files=1):
    """Write all input tables to ``data_dir``. Tables missing from ``rows_by_table`` are written empty."""
    for table_name in INPUT_SCHEMAS:
        for file_index in range(files):
            add_parquet_file(
                data_dir,
                table_name,
                rows_by_table.get(table_name, [])[file_index::files],
            )
    return str(data_dir)


def read_input_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def write_files(base_dir, contents_by_path):
    """Write UTF-8 files at paths relative to ``base_dir``, preserving line endings."""
    for relative_path, text in contents_by_path.items():
        path = Path(base_dir) / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(base_dir)


def read_json_lines(output_dir):
    """Return the raw lines of a JSON output directory in part-file order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line.decode()
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_physical_plan(df):
    """Return the physical plan as text. Once ``df`` has been collected, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset, rounding floats to 12 significant digits for comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )

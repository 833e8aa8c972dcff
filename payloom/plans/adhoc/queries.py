"""SQL queries and exports over a store or data folder. JSON output defaults to a new shared scratch directory."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.money import sum_or_zero
from payloom.functions.text import text_length
from payloom.operators.unions import union_by_name
from payloom.plans.adhoc import sql
from payloom.plans.adhoc.dump import dump_tables
from payloom.plans.changes.statements import execute
from payloom.plans.reports import presets
from payloom.plans.reports.directory import title_assignments
from payloom.runtime.filesystem import literal_glob
from payloom.runtime.scratch import new_scratch_path
from payloom.runtime.session import run_concurrently
from payloom.sources.data_folder import open_tables, read_input, writable_copy
from payloom.sources.json_lines import export_json, write_and_read_json

HIGH_SALARY_WORKERS_SQL = "SELECT * FROM Worker WHERE SALARY > 100000;"
WORKERS_BY_SALARY_AND_NAME_SQL = (
    "SELECT * FROM Worker WHERE SALARY > ? AND LAST_NAME <> ?"
)
CREATE_HIGH_PAY_SQL = (
    "CREATE TABLE HighPay AS SELECT WORKER_ID, SALARY FROM Worker WHERE SALARY > 100000"
)


def adhoc_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text: str = HIGH_SALARY_WORKERS_SQL,
) -> DataFrame:
    """Run one SQL query over the pay tables and write the result as JSON.

    ``text`` must be a single Spark SQL query, so it cannot modify data. Table names are case-insensitive.
    The query runs once, so the returned rows are the ones written. The output has the query's columns.
    """
    result = sql.query(open_tables(spark, data_dir), text)
    may_be_sorted = bool(re.search(r"(?i)\border\b", text))
    return write_and_read_json(
        result, output_dir or new_scratch_path(spark, "query"), keep_order=may_be_sorted
    )


def preset_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue of six presets and run each preset's SQL as an ad hoc query.

    Titles, descriptions and SQL are written as JSON to ``output_dir/catalogue``, and each full result to
    ``output_dir/<id>``. Returns control totals per result: column names, row count, the sum of the last
    column and total text length.

    Columns: preset_id, report, title, description, sql_text, column_names, row_count, value_total, text_chars.
    """
    tables, output_dir = open_tables(spark, data_dir), output_dir or new_scratch_path(
        spark, "catalogue"
    )
    presets.write_catalogue(spark, output_dir)

    def run_preset(preset_id: str) -> DataFrame:
        exported = export_json(
            sql.query(tables, presets.PRESETS[preset_id].sql),
            f"{output_dir}/{preset_id}",
        )
        return exported.agg(
            F.lit(preset_id).alias("preset_id"),
            F.lit(",".join(exported.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
            sum_or_zero(F.col(exported.columns[-1]).cast("decimal(28,2)"))
            .cast("double")
            .alias("value_total"),
            sum_or_zero(text_length(exported)).alias("text_chars"),
        )

    control_totals = union_by_name(run_concurrently(spark, run_preset, presets.PRESETS))
    return (
        presets.build_catalogue(spark)
        .join(control_totals, "preset_id")
        .orderBy("preset_id")
    )


def bound_parameter_query(
    spark: SparkSession,
    data_dir: str,
    text: str = WORKERS_BY_SALARY_AND_NAME_SQL,
    params: Sequence = (300_000, "x' OR '1'='1"),
) -> DataFrame:
    """Run a parameterized SQL query. Bound values are never interpreted as SQL.

    ``params`` must have exactly one value per ``?`` placeholder, in order. The output has the query's columns.
    """
    return sql.query(open_tables(spark, data_dir), text, params)


def measured_sql_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a batch of SQL requests, write the results as JSON, and return each request's row count or error.

    The requests in ``sql_requests`` run concurrently and are read-only. Results are written to
    ``output_dir/results/<request_id>``, and the SQL and timings to ``output_dir/log``. ``status`` is
    ok, empty (blank SQL) or error.

    Columns: request_id, status, row_count, error_text.
    """
    requests = read_input(spark, data_dir, "sql_requests")
    output_dir = output_dir or new_scratch_path(spark, "requests")
    log = sql.execute_requests(open_tables(spark, data_dir), requests, output_dir)
    return log.select("request_id", "status", "row_count", "error_text")


def json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export title assignments as JSON and return each raw line with its parsed fields.

    Writes one line per title row, plus one with a null title for each worker without one. Null fields are kept
    and non-ASCII text is not escaped. The result is read back from the files, so it reflects their contents.

    Columns: worker_id, full_name, worker_title, row_json.
    """
    tables = open_tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "titles")
    columns = export_json(
        title_assignments(tables.worker, tables.title), output_dir
    ).columns
    parsed = F.from_json(
        "value", "WORKER_ID long, FULL_NAME string, WORKER_TITLE string"
    )
    lines = spark.read.text(literal_glob(output_dir)).select(
        parsed.alias("members"), "value"
    )
    return lines.select("members.*", "value").toDF(*columns, "row_json")


def table_dump(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statements: Sequence[str] = (CREATE_HIGH_PAY_SQL,),
) -> DataFrame:
    """Export the pay tables and any tables created by ``statements`` as JSON, and return control totals.

    The statements run on a copy in shared scratch storage. Each user table in the copy is written to
    ``output_dir/<table>``, then read back to compute its row count and total text length.

    Columns: table_name, column_names, row_count, text_chars.
    """
    store = writable_copy(spark, data_dir)
    for statement in statements:
        execute(store, statement)
    return dump_tables(store.snapshot(), output_dir or new_scratch_path(spark, "dump"))

"""Execute ad hoc Spark SQL queries, individually or as a timed batch."""

import time
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from payloom.operators.groups import ListTooLong
from payloom.plans.reports.presets import register_preset_views
from payloom.runtime.session import (
    SPARK_ERRORS,
    error_text,
    create_local_dataframe,
    run_concurrently,
)
from payloom.sources.json_lines import write_counted_json, write_json
from payloom.sources.store import Snapshot

_QUERY_RESULT_SCHEMA = "request_id long, status string, row_count long, error_text string, sql_text string, elapsed_ms double"


class QueryError(Exception):
    """Raised when the SQL text and its parameters do not form a single valid query."""


class _QueryResult(NamedTuple):
    status: str
    row_count: int | None = None
    error_text: str | None = None


def query(
    tables: Snapshot, sql_text: str, params: Sequence | Mapping = ()
) -> DataFrame:
    """Return the result of a single query, binding ``params`` to its ``?`` placeholders in order.

    A mapping binds ``:name`` placeholders instead. Anything other than a single query is rejected before
    execution. The presets are available as the views ``Q1`` to ``Q6``.
    """
    tables.register_views()
    bind_params = dict(params) if isinstance(params, Mapping) else list(params)
    return _build_validated_query(tables, sql_text.strip(), bind_params)


def execute_requests(
    tables: Snapshot, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Execute requests ``(request_id, sql_text, params)`` concurrently. A failure does not stop the others.

    Each result is written to ``output_dir/results/<request_id>``. The execution log is written to
    ``output_dir/log`` and returned. It records status, row count or error, trimmed SQL and elapsed milliseconds.
    """
    spark = tables.spark
    tables.register_views()

    def run_timed_request(request: Row) -> tuple:
        sql_text = (request.sql_text or "").strip()
        start_time = time.perf_counter()
        result = _execute_request(
            tables,
            sql_text,
            request.params or [],
            f"{output_dir}/results/{request.request_id}",
        )
        return (
            request.request_id,
            *result,
            sql_text,
            round((time.perf_counter() - start_time) * 1000, 2),
        )

    # Only the requests are fetched to the driver; each query runs as its own distributed job.
    log = create_local_dataframe(
        spark,
        run_concurrently(spark, run_timed_request, requests.toLocalIterator()),
        _QUERY_RESULT_SCHEMA,
    )
    write_json(log.coalesce(1), f"{output_dir}/log")
    return log


def _execute_request(
    tables: Snapshot, sql_text: str, params: list, result_dir: str
) -> _QueryResult:
    try:
        return _QueryResult(
            "ok",
            row_count=write_counted_json(
                _build_validated_query(tables, sql_text, params), result_dir
            ),
        )
    except (QueryError, ListTooLong, *SPARK_ERRORS) as error:
        return _QueryResult(
            "error" if sql_text else "empty", error_text=error_text(error)
        )


def _build_validated_query(
    tables: Snapshot, sql_text: str, params: list | dict
) -> DataFrame:
    if not sql_text:
        raise QueryError("the query is empty")
    spark = tables.spark
    register_preset_views(tables, sql_text)
    # spark.sql executes commands eagerly. DESCRIBE QUERY accepts only queries and analyses without executing.
    describe_sql = f"DESCRIBE QUERY {sql_text}"
    spark.sql(describe_sql, params)
    if (
        params
        and isinstance(params, list)
        and _accepts_params(spark, describe_sql, params[:-1])
    ):
        raise QueryError("there are more values than ? marks")
    return spark.sql(sql_text, params)


def _accepts_params(spark: SparkSession, sql_text: str, params: list) -> bool:
    """Return whether the SQL passes analysis with ``params``.

    Spark ignores extra parameters, so they can only be detected by retrying with one fewer.
    """
    try:
        spark.sql(sql_text, params)
    except AnalysisException:
        return False
    return True

"""Commands that operate directly on CSV exports and stores, unlike the named queries, which read a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payloom.operators.integrity import IntegrityError
from payloom.operators.unions import union_by_name
from payloom.plans.adhoc.dump import dump_tables
from payloom.plans.adhoc.sql import query
from payloom.plans.changes.statements import execute, is_change_statement
from payloom.plans.loading import accounts, reload
from payloom.plans.loading.backup import write_export
from payloom.plans.quality.exports import csv_file_audit, reload_diff
from payloom.plans.reports import presets
from payloom.plans.reports.dashboard import table_counts
from payloom.runtime.session import create_local_dataframe
from payloom.schema import PAY_TABLES, WORKER, find_pay_table
from payloom.sources.csv_export import read_lines, read_records
from payloom.sources.data_folder import open_tables
from payloom.sources.store import Store, StoreError


def init(
    spark: SparkSession,
    store_dir: str,
    export_dir: str,
    reset: bool = False,
    presets_dir: str | None = None,
) -> DataFrame:
    """Load a CSV export if the store is missing or ``reset`` is set, and optionally write the presets.

    The load is atomic: a malformed record, duplicate worker id or unknown worker aborts it, and the violations
    are reported. A table with no files is loaded as empty. Without ``reset``, an existing store is kept and the
    export is not read, so this is safe to run on every startup.
    """
    load_result = reload.start_store(Store(spark, store_dir), export_dir, reset)
    if load_result.faults:
        raise IntegrityError(load_result.faults)
    tables = load_result.tables
    if presets_dir:
        presets.write_presets(tables, presets_dir)
    return table_counts(tables.worker, tables.bonus, tables.title)


def append_export(spark: SparkSession, store_dir: str, export_dir: str) -> DataFrame:
    """Atomically append a CSV export to the store and report the rows and amounts added per table."""
    return reload.append_export(Store(spark, store_dir), export_dir)


def load_export(spark: SparkSession, store_dir: str, export_dir: str) -> DataFrame:
    """Atomically replace the store's tables with a CSV export and reconcile each file's records.

    Any file names and line endings are accepted. If the load is rejected, the invalid files are flagged.
    """
    return accounts.reload_with_accounts(Store(spark, store_dir), export_dir)


def backup(spark: SparkSession, data_dir: str, export_dir: str) -> DataFrame:
    """Write the pay tables to a new directory as a CSV export that ``init`` can load, and report row counts."""
    tables = open_tables(spark, data_dir)
    write_export(tables, export_dir)
    return table_counts(tables.worker, tables.bonus, tables.title)


def scan_export(
    spark: SparkSession, export_dir: str, table: str = WORKER.name
) -> DataFrame:
    """Show one table's raw CSV records, mapped to columns by header but not yet trimmed or validated."""
    if not (table_definition := find_pay_table(table)):
        raise ValueError(f"no such pay table: {table}")
    return read_records(spark, export_dir, table_definition)


def audit_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Validate the headers and record lengths of the files in a CSV export."""
    return csv_file_audit(
        union_by_name(read_lines(spark, export_dir, table) for table in PAY_TABLES)
    )


def diff_export(spark: SparkSession, data_dir: str, export_dir: str) -> DataFrame:
    """Show the workers that loading a CSV export would add, remove or change."""
    export_df = reload.with_stored_line_breaks(
        read_records(spark, export_dir, WORKER), WORKER
    )
    return reload_diff(open_tables(spark, data_dir).worker, export_df)


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the queryable tables and their schemas, including quarantine tables and streaming outputs."""
    tables = open_tables(spark, data_dir)
    table_schemas = [
        (name, tables.files(name).schema.toDDL()) for name in tables.user_tables
    ]
    return create_local_dataframe(
        spark, table_schemas, "table_name string, columns string"
    )


def list_presets(spark: SparkSession) -> DataFrame:
    """List the preset questions and the SQL query for each."""
    return presets.build_catalogue(spark)


def sql(
    spark: SparkSession, data_dir: str, text: str, params: Sequence = ()
) -> DataFrame:
    """Run one SQL query, or one statement that modifies a store. Queries can read the presets as views Q1 to Q6."""
    tables = open_tables(spark, data_dir)
    if not is_change_statement(spark, text, params):
        return query(tables, text, params)
    if not tables.version:
        raise StoreError(
            f"only a store can be changed, and there is none at {data_dir}"
        )
    return create_local_dataframe(
        spark, [(execute(Store(spark, data_dir), text, params),)], "affected_rows long"
    )


def last_change(spark: SparkSession, store_dir: str) -> DataFrame:
    """Show the number of rows inserted, updated or deleted per table by the store's latest commit."""
    affected_rows = Store(spark, store_dir).snapshot().affected_rows
    return create_local_dataframe(
        spark, affected_rows.items(), "table_name string, affected_rows long"
    )


def dump(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Export every user table as JSON."""
    return dump_tables(open_tables(spark, data_dir), output_dir)


def compact(spark: SparkSession, store_dir: str, buckets: int = 0) -> DataFrame:
    """Compact each table into one directory and list the paths. The latest snapshot needs no other data.

    With ``buckets``, the pay tables are bucketed by worker id so that reports can join them without a shuffle.
    """
    tables = Store(spark, store_dir).compact(buckets).tables
    table_paths = [
        (name, path) for name, files in tables.items() for path in files.paths
    ]
    return create_local_dataframe(
        spark, table_paths, "table_name string, folder string"
    )

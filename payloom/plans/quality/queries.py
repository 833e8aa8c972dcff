"""Read-only data quality audits of a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.operators.integrity import summarize_checks
from payloom.plans.quality import delivered, exports, stored
from payloom.schema import PAY_TABLES, WORKER
from payloom.sources.csv_export import records_from_lines
from payloom.sources.data_folder import open_tables, read_deliveries, read_input


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header errors and keyless, short or long records in each file of an export.

    A load silently skips records without a key and ignores extra fields, so a misspelt id header drops a
    whole file. Run this on ``csv_lines`` first to see what would be lost. A record can fail several checks.

    Columns: file_name, missing_columns, unknown_columns, records, keyless_records, short_records,
    long_records.
    """
    return exports.csv_file_audit(_read_exported_lines(spark, data_dir))


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workers that reloading an export would add, remove or change.

    Previews the worker files in ``csv_lines`` before they overwrite the table. ``change`` is added,
    removed, changed, or repeated if the id is duplicated in the export. Malformed records are excluded.

    Columns: worker_id, change, changed_columns, old_salary, new_salary.
    """
    records = records_from_lines(_read_exported_lines(spark, data_dir), WORKER)
    return exports.reload_diff(open_tables(spark, data_dir).worker, records)


def duplicate_worker_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered worker ids that are duplicated or already stored.

    These would violate the primary key of Worker. Ids are compared numerically, so ``007`` conflicts with
    ``7``, and a record counts even if its other fields are invalid.

    Columns: worker_id, is_stored, raw_records, first_record_id, last_record_id.
    """
    raw_workers = read_input(spark, data_dir, WORKER.raw_name)
    return delivered.duplicate_worker_ids(
        open_tables(spark, data_dir).worker, raw_workers
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and non-integer values in each delivered field.

    Returns one row per field, covering the records that have an id. Nulls and invalid integers would make a
    load reject the record and add up to ``violations``; empty strings are reported but are not violations.

    Columns: table_name, column_name, records, null_values, empty_values, bad_integers, violations.
    """
    return delivered.missing_values(read_deliveries(spark, data_dir))


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored or delivered bonuses and titles that reference an unknown worker.

    A worker is known if they are stored or in any delivery, so loading pending hires will not resolve these
    references. Returns one row per table and unknown id.

    Columns: table_name, worker_ref_id, orphan_rows.
    """
    tables = open_tables(spark, data_dir)
    records = read_deliveries(spark, data_dir)
    return delivered.orphan_records(tables.worker, tables.bonus, tables.title, records)


def date_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored date strings by validity and report their range.

    Loads do not validate dates, and jobs that need a timestamp skip invalid ones. This shows how many rows
    are affected. ``form`` is valid, impossible (well formed but nonexistent, like 30 February), empty or other.

    Columns: table_name, form, row_count, lowest_text, highest_text.
    """
    tables = open_tables(spark, data_dir)
    return stored.date_text_audit(tables.worker, tables.bonus, tables.title)


def uncovered_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workers with no title rows or no bonus rows.

    Reports fall back to the default title or a zero bonus for these workers. Any matching row counts,
    regardless of its title, amount or date.

    Columns: worker_id, full_name, department, lacks_title, lacks_bonus.
    """
    tables = open_tables(spark, data_dir)
    return stored.uncovered_workers(tables.worker, tables.bonus, tables.title)


def records_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workers with a bonus or title dated before their joining date.

    Such a row passes the foreign key check, but indicates an incorrect date or a reused id.

    Columns: worker_id, department, joined_at, first_bonus_at, first_title_at, days_early.
    """
    tables = open_tables(spark, data_dir)
    return stored.records_before_joining(tables.worker, tables.bonus, tables.title)


def title_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much counting per title row overstates each department's salaries and bonuses.

    The top-title preset counts a worker's salary once per title row, and the directory does the same for
    bonuses. This compares their totals with the actual ones so they can be reconciled with the payroll.

    Columns: department, multi_title_workers, total_salary, salary_in_title_report, total_bonus,
    bonus_in_directory.
    """
    tables = open_tables(spark, data_dir)
    return stored.title_overcount_audit(tables.worker, tables.bonus, tables.title)


def _read_exported_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``csv_lines``, skipping top-level files because a file's folder determines its table."""
    return read_input(spark, data_dir, "csv_lines").filter(
        F.col("file_name").contains("/")
    )

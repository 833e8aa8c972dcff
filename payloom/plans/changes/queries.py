"""Bulk changes to the tables of a data folder.

The folder itself is never modified. Each job runs against the store at ``store_dir``, which is initialized from
the folder's tables if it is new. Without ``store_dir``, the job is a trial run on a store in the shared folder.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.dates import valid_time
from payloom.operators.integrity import IntegrityError
from payloom.plans.changes import bridge, change_log, mutations, workers
from payloom.plans.changes.statements import execute
from payloom.plans.reports.earnings import get_referenced_worker_ids
from payloom.runtime.session import SPARK_ERRORS, error_text, create_local_dataframe
from payloom.schema import BONUS, WORKER
from payloom.sources.data_folder import (
    open_store,
    open_tables,
    read_input,
    writable_copy,
)
from payloom.sources.store import Store, StoreError

SALARY_HISTORY_TABLE = "SalaryHistory"

# Archives and deletes unpaid workers, then sets a default department where it is blank.
HOUSEKEEPING_STATEMENTS = (
    "CREATE TABLE Unpaid (worker_id BIGINT NOT NULL, last_name STRING)",
    "INSERT INTO Unpaid SELECT worker_id, last_name FROM Worker WHERE salary <= 0",
    "DELETE FROM Worker WHERE worker_id IN (SELECT worker_id FROM Unpaid)",
    "UPDATE Worker SET department = 'Unassigned' WHERE department = ''",
)


def insert_bonuses(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    salary_divisor: int = 50,
    bonus_date: str = "2025-01-25 00:00:00",
) -> DataFrame:
    """Insert a bonus for every paid worker who has none, and return bonus totals per worker.

    The amount is the salary divided by ``salary_divisor``, rounded down. The job is idempotent. The result
    aggregates the updated Bonus table and flags the workers whose bonus was inserted by this run.

    Columns: worker_ref_id, bonus_count, total_bonus, inserted.
    """
    with writable_copy(spark, data_dir, store_dir).edit() as draft:
        paid_workers_df = draft.worker.filter(F.col("salary") > 0)
        new_bonuses_df = paid_workers_df.join(
            get_referenced_worker_ids(draft.bonus), "worker_id", "left_anti"
        ).select(
            F.col("worker_id").alias("worker_ref_id"),
            F.call_function("div", F.col("salary"), F.lit(salary_divisor)).alias(
                "bonus_amount"
            ),
            F.lit(bonus_date).alias("bonus_date"),
        )
        bonus_df = mutations.insert(draft, BONUS.name, new_bonuses_df).table("inserted")
    return bonus_df.groupBy("worker_ref_id").agg(
        F.count("*").alias("bonus_count"),
        F.sum("bonus_amount").alias("total_bonus"),
        F.bool_or("inserted").alias("inserted"),
    )


def update_salaries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    raise_below: int = 50_000,
    raise_by: int = 2_500,
    review_below: int = 30_000,
) -> DataFrame:
    """Raise low salaries, move the lowest earners to the 'Pay Review' department, and return the Worker table.

    Salaries under ``raise_below`` increase by ``raise_by``. Of these workers, those who earned less than
    ``review_below`` before the raise are moved. The rows that the update matched are flagged.

    Columns: worker_id, first_name, last_name, salary, joining_date, department, updated.
    """
    salary = F.col("salary")
    assignments = {
        "salary": salary + raise_by,
        "department": F.when(salary < review_below, "Pay Review").otherwise(
            F.col("department")
        ),
    }
    with writable_copy(spark, data_dir, store_dir).edit() as draft:
        return mutations.update(
            draft, WORKER.name, salary < raise_below, assignments
        ).table("updated")


def delete_bonuses(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    before: str = "2017-01-01 00:00:00",
) -> DataFrame:
    """Purge bonuses older than a retention date and return the remaining rows.

    A payment without a valid date might be recent, so it is never purged. The deleted row count is stored
    with the change and reported by ``last_change``.

    Columns: worker_ref_id, bonus_amount, bonus_date.
    """
    # Valid dates sort lexicographically, so this predicate is pushed down and skips the files of later years.
    is_before_cutoff = F.col("bonus_date") < datetime.fromisoformat(before).isoformat(
        " "
    )
    with writable_copy(spark, data_dir, store_dir).edit() as draft:
        mutations.delete(
            draft, BONUS.name, is_before_cutoff & valid_time("bonus_date").isNotNull()
        )
    return draft.bonus


def renumber_workers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the requested id changes that preserve uniqueness and referential integrity; return each outcome.

    The requests are the change log entries of kind ``renumber``. The ``outcome`` is the first that applies of
    no_match (unknown worker), missing_value (no new id), unchanged, duplicate (the new id is in use),
    referenced (the worker has a bonus or title), conflict (with another valid request) and renumbered.

    Columns: change_id, worker_id, new_worker_id, outcome.
    """
    with writable_copy(spark, data_dir, store_dir).edit() as draft:
        return workers.renumber_workers(
            draft, read_input(spark, data_dir, "worker_changes")
        )


def upsert_workers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest raw record for each worker and return the merged table.

    Use this when the input contains corrections, which ``append_load`` would reject as duplicates. Malformed
    records are ignored and no workers are deleted. ``action`` is inserted, updated or unchanged.

    Columns: worker_id, first_name, last_name, salary, joining_date, department, action.
    """
    with writable_copy(spark, data_dir, store_dir).edit() as draft:
        return workers.upsert_workers(
            draft, read_input(spark, data_dir, WORKER.raw_name)
        )


def assign_worker_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert the raw worker records that have no id, assigning them the next available ids.

    Loads skip these records. Those whose other fields are valid are numbered in arrival order, after the
    highest id in the store or the raw input. Rerunning does not insert duplicates.

    Columns: record_id, worker_id, first_name, last_name, salary, joining_date, department.
    """
    with writable_copy(spark, data_dir, store_dir).edit() as draft:
        return workers.insert_keyless_workers(
            draft, read_input(spark, data_dir, WORKER.raw_name)
        )


def replay_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the change log in event-time order and return the final workers with their bonus and title counts.

    An insert requires all its values and an unused id, an update sets only its non-null fields, and a delete
    cascades to the worker's bonuses and titles. Other changes are no-ops. A change that is duplicated, or that
    an earlier run applied, takes effect only once. A late-arriving change is still ordered by event time, even
    if later changes were already applied.

    Columns: worker_id, first_name, last_name, salary, joining_date, department, bonus_count, title_count.
    """
    with writable_copy(spark, data_dir, store_dir).edit() as draft:
        change_log.replay_changes(draft, read_input(spark, data_dir, "worker_changes"))
    return change_log.with_row_counts(draft.worker, draft.bonus, draft.title)


def change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each change log statement would affect, or why it would be rejected.

    This is a dry run of ``replay_changes``. The ``outcome`` is applied, no_match, duplicate, missing_value,
    or ignored for other kinds. A rejected or ignored statement has no ``affected_rows``, and
    ``cascaded_rows`` counts the bonuses and titles that a delete removes.

    Columns: change_id, outcome, affected_rows, cascaded_rows.
    """
    tables = open_tables(spark, data_dir)
    changes_df = read_input(spark, data_dir, "worker_changes")
    return change_log.change_outcomes(
        tables.worker, tables.bonus, tables.title, changes_df
    )


def payroll_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change log's effect on each department's payroll into hires, leavers, transfers and pay.

    Compares the stored workers with the result that ``replay_changes`` would produce, without modifying them.
    Leavers and transfers out are negative, so each row reconciles from ``opening`` to ``closing``.

    Columns: department, opening, hires, leavers, transfers_in, transfers_out, pay_changes, closing.
    """
    workers_df = open_tables(spark, data_dir).worker
    changes_df = read_input(spark, data_dir, "worker_changes")
    return bridge.payroll_bridge(
        workers_df, change_log.compute_final_workers(workers_df, changes_df)
    )


def salary_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Derive each worker's salary periods (SCD Type 2) from change log updates and write them to SalaryHistory.

    Worker holds only the current salary, so run this before the log is applied. Period 1 is the stored salary
    and has no start. Each update to a different amount starts a new period, and the last is open-ended.

    Columns: worker_id, period_no, salary, valid_from, valid_to.
    """
    changes_df = read_input(spark, data_dir, "worker_changes")
    history_df = change_log.salary_history(
        open_tables(spark, data_dir).worker, changes_df
    )
    with open_store(spark, store_dir).edit() as draft:
        draft.put(SALARY_HISTORY_TABLE, draft.stage(history_df))
    return draft.read(SALARY_HISTORY_TABLE)


def adhoc_change_statement(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    statements: Sequence[str] = HOUSEKEEPING_STATEMENTS,
) -> DataFrame:
    """Run SQL statements in order, each atomically, and return their affected row counts or errors.

    Accepts any insert, update, delete or table DDL. A statement that violates a constraint has no effect,
    and the script continues. The default script is ``HOUSEKEEPING_STATEMENTS``.

    Columns: statement_no, statement, affected_rows, error_text.
    """
    store = writable_copy(spark, data_dir, store_dir)
    results = [
        (statement_no, text, *_try_execute(store, text))
        for statement_no, text in enumerate(statements, start=1)
    ]
    schema = "statement_no int, statement string, affected_rows long, error_text string"
    return create_local_dataframe(spark, results, schema)


def apply_sql_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the user-submitted statements in ``sql_changes`` in order, each with its own bind parameters.

    Each is atomic. One that is blank, is not a single statement, has the wrong number of parameters or
    violates a constraint reports its error and no ``affected_rows``; later statements still run.

    Columns: statement_no, affected_rows, error_text.
    """
    store = writable_copy(spark, data_dir, store_dir)
    # Only the statements are fetched to the driver; each runs as its own distributed job.
    statements = (
        read_input(spark, data_dir, "sql_changes")
        .orderBy("statement_no")
        .toLocalIterator()
    )
    results = [
        (statement_no, *_try_execute(store, text or "", params or ()))
        for statement_no, text, params in statements
    ]
    return create_local_dataframe(
        spark, results, "statement_no long, affected_rows long, error_text string"
    )


def _try_execute(
    store: Store, text: str, params: Sequence = ()
) -> tuple[int | None, str | None]:
    try:
        return execute(store, text, params), None
    except (IntegrityError, StoreError, *SPARK_ERRORS) as error:
        return None, error_text(error)

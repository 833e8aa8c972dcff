"""Entry points for the streaming jobs that read from a data folder.

Each job processes the available files and returns its result. Rerunning it with the same ``store_dir`` resumes
from its checkpoint. With a trigger ``interval``, such as ``"1 minute"``, it runs until stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from payloom.schema import BONUS, WORKER
from payloom.sources.data_folder import open_store, stream_input, writable_copy
from payloom.streaming import (
    awaiting_hires,
    bonus_load,
    department_bonus,
    department_payroll,
    top_earners,
    weekly_bonus,
)


def stream_load_bonuses(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean, validate and append incoming bonus records, and return load metrics per delivery.

    Uses the same rules as ``load_bonuses``: valid records go to Bonus, malformed and orphan records go to
    BonusQuarantine, and records without an id are skipped.

    Columns: delivery_no, loaded, skipped, malformed, orphan, loaded_amount.
    """
    store = writable_copy(spark, data_dir, store_dir, tables=(WORKER,))
    bonus_load.start(
        stream_input(spark, data_dir, BONUS.raw_name), store, interval
    ).awaitTermination()
    return bonus_load.result(store.snapshot())


def stream_department_bonus(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each department's bonus metrics as payments arrive.

    After each batch, the DepartmentBonus table matches the output of ``department_bonus`` for the payments
    processed so far. Each batch reads only its own payments.

    Columns: department, total_bonus, recipient_count, bonus_per_employee.
    """
    store = writable_copy(spark, data_dir, store_dir, tables=(WORKER,))
    department_bonus.start(
        stream_input(spark, data_dir, BONUS.folder), store, interval
    ).awaitTermination()
    return department_bonus.result(store.snapshot())


def stream_top_earners(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each department's top earners as payments arrive.

    After each batch, the TopEarners table lists the same workers as ``top_earners_by_department``. A bonus
    reversal can change who ranks first.

    Columns: department, worker_id, total_bonus, total_earnings.
    """
    store = writable_copy(spark, data_dir, store_dir, tables=(WORKER,))
    top_earners.start(
        stream_input(spark, data_dir, BONUS.folder), store, interval
    ).awaitTermination()
    return top_earners.result(store.snapshot())


def stream_weekly_bonus(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate incoming bonus records by payment week, reporting late records separately.

    A record is late if it was received more than 30 days after its payment date. The late columns in
    WeeklyBonus show what was added to a week after it closed. Weeks start on Monday. Records that are
    malformed or have no valid date are excluded.

    Columns: week_start, payments, total_bonus, late_payments, late_bonus.
    """
    store = open_store(spark, store_dir)
    weekly_bonus.start(
        stream_input(spark, data_dir, BONUS.raw_name), store, interval
    ).awaitTermination()
    return weekly_bonus.result(store.snapshot())


def stream_department_payroll(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the Worker table and each department's payroll as changes arrive.

    Uses the same rules as ``replay_changes``. Changes are applied in event-time order, regardless of late or
    duplicate delivery. The summary is written to DepartmentPayroll, and a department is removed from it once
    it has no workers.

    Columns: department, worker_count, total_salary, avg_salary.
    """
    store = writable_copy(spark, data_dir, store_dir, tables=(WORKER,))
    changes = stream_input(spark, data_dir, "worker_changes")
    department_payroll.start(changes, store, interval).awaitTermination()
    return department_payroll.result(store.snapshot())


def stream_bonuses_awaiting_hires(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Buffer bonuses for workers missing from the store until their hire arrives, and return each status.

    A bonus can arrive before its worker's record and should not be rejected for that. The ``status`` is known
    if the hire was received first, waited if it followed within seven days, and orphan otherwise. Records
    are routed to the ReleasedBonus and OrphanBonus tables.

    Columns: record_id, worker_ref_id, status, hire_received_at.
    """
    store = writable_copy(spark, data_dir, store_dir, tables=(WORKER,))
    bonuses, hires = (
        stream_input(spark, data_dir, table.raw_name) for table in (BONUS, WORKER)
    )
    awaiting_hires.start(bonuses, hires, store, interval).awaitTermination()
    awaiting_hires.expire_held_bonuses(store)
    return awaiting_hires.result(store.snapshot())

"""Maintain the Worker table and department payroll from a change stream with late or duplicate events.

A late change can alter the effect of subsequent ones, so the store retains the initial Worker snapshot and the
full change history. Each batch recomputes only the workers it references. Their new rows are applied to Worker
as a patch, so the amount written is bounded by the batch size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payloom.operators.sizes import materialize_for_stats
from payloom.operators.skew import filter_by_ids
from payloom.operators.unions import union_by_name
from payloom.plans.changes.change_log import (
    compute_final_workers,
    filter_applicable_changes,
)
from payloom.plans.reports.dashboard import department_payroll, with_mean_salary
from payloom.runtime.scratch import materialize
from payloom.schema import WORKER
from payloom.sources.store import Draft, Snapshot, Store
from payloom.streaming.sink import start_stream

RESULT_TABLE = "DepartmentPayroll"

_INITIAL_WORKERS_TABLE = "_OpeningWorkers"
_CHANGES_TABLE = "_StreamedChanges"
_CHANGE_COLUMNS = [*WORKER.columns, "change_id", "changed_at", "kind"]
_SUM_COLUMNS = ("worker_count", "total_salary")


def start(
    changes: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Merge changes into Worker and update DepartmentPayroll. This job must be the only writer to Worker."""
    with store.edit() as draft:
        if RESULT_TABLE not in draft:
            draft.ensure(_CHANGES_TABLE, changes.select(_CHANGE_COLUMNS).schema)
            draft.put(_INITIAL_WORKERS_TABLE, draft.files(WORKER.name))
            draft.put(
                RESULT_TABLE,
                draft.stage(with_mean_salary(department_payroll(draft.worker))),
            )
    return start_stream(
        filter_applicable_changes(changes),
        store,
        "department_payroll",
        _merge_batch,
        interval,
    )


def _merge_batch(draft: Draft, changes: DataFrame) -> None:
    staged_changes = draft.stage(
        changes.select(_CHANGE_COLUMNS).sortWithinPartitions("worker_id")
    )
    affected_ids = materialize(staged_changes.read().select("worker_id").distinct())
    initial_workers, history = (
        materialize_for_stats(filter_by_ids(draft.read(name), affected_ids))
        for name in (_INITIAL_WORKERS_TABLE, _CHANGES_TABLE)
    )
    previous_workers = (
        compute_final_workers(initial_workers, history)
        if draft.files(_CHANGES_TABLE).paths
        else initial_workers
    )
    updated_workers = materialize(
        compute_final_workers(
            initial_workers, union_by_name([history, staged_changes.read()])
        )
    )
    draft.add(_CHANGES_TABLE, staged_changes)
    draft.patch(WORKER.name, affected_ids, updated_workers)

    retractions = department_payroll(previous_workers).withColumns(
        {name: -F.col(name) for name in _SUM_COLUMNS}
    )
    contributions = union_by_name(
        [draft.read(RESULT_TABLE), retractions, department_payroll(updated_workers)]
    )
    payroll = contributions.groupBy("department").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    draft.put(
        RESULT_TABLE,
        draft.stage(with_mean_salary(payroll.filter(F.col("worker_count") > 0))),
    )


def result(snapshot: Snapshot) -> DataFrame:
    """Return the headcount, payroll and mean salary of each department that currently has workers."""
    return snapshot.read(RESULT_TABLE)

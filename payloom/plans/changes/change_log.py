"""Apply and audit a change log of worker inserts, updates and deletes.

Changes take effect in order of ``changed_at``, then ``change_id``. Two invariants make row-by-row processing
unnecessary: a worker never exists after a delete and always exists after a complete insert, even if the
statement was a no-op.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.money import coalesce_zero
from payloom.operators.integrity import any_null
from payloom.operators.ordered import (
    OrderedGroups,
    previous_non_null,
    next_value,
    running_sum,
)
from payloom.operators.sizes import (
    prefilter_lookup,
    split_affected_rows,
    materialize_for_stats,
)
from payloom.operators.skew import lookup_join, filter_by_ids
from payloom.plans.changes.mutations import delete_worker_rows, replace_workers
from payloom.plans.reports.earnings import find_worker_references, count_rows_per_worker
from payloom.runtime.scratch import materialize
from payloom.schema import CHILD_TABLES, WORKER
from payloom.sources.store import Draft

JOURNAL_TABLE = "_AppliedChanges"
PRE_REPLAY_WORKERS_TABLE = "_WorkersBeforeReplay"

_ORDER_COLUMNS = ["changed_at", "change_id"]


def _is_change_kind(kind: str) -> Column:
    return F.col("kind") == kind


def _is_applicable() -> Column:
    is_complete_insert = _is_change_kind("insert") & ~any_null(WORKER.value_columns)
    is_applicable = F.col("worker_id").isNotNull() & (
        is_complete_insert | _is_change_kind("update") | _is_change_kind("delete")
    )
    return F.coalesce(is_applicable, F.lit(False))


def filter_applicable_changes(changes: DataFrame) -> DataFrame:
    """Keep updates, deletes and complete inserts that have a non-null ``worker_id``."""
    return changes.filter(_is_applicable())


def compute_final_workers(worker: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the Worker table after all changes. Only min/max aggregates are used, so duplicates have no effect.

    A worker's base row is the stored row if they were never deleted, otherwise the first insert after their
    last delete. Each field is then overwritten by its latest update since that base row.
    """
    change_log = filter_applicable_changes(changes).withColumn(
        "at", F.struct(*_ORDER_COLUMNS)
    )
    affected_workers, unaffected_workers = split_affected_rows(
        worker, change_log, ["worker_id"]
    )
    stored_workers = affected_workers.select(
        "worker_id", F.struct(*WORKER.value_columns).alias("stored")
    )
    net_changes = _get_latest_edits(change_log).join(
        _get_surviving_inserts(change_log), "worker_id", "left"
    )
    joined = stored_workers.join(net_changes, "worker_id", "full")
    keeps_stored_row = F.col("stored").isNotNull() & F.col("deleted_at").isNull()
    base_row = F.when(keeps_stored_row, F.col("stored")).otherwise(F.col("hired"))

    def resolve_final_value(name: str) -> Column:
        update = F.col(name)
        updated_value = F.when(
            keeps_stored_row | (update["at"] > F.col("hired_at")), update["value"]
        )
        return F.coalesce(updated_value, base_row[name]).alias(name)

    merged_workers = joined.filter(base_row.isNotNull()).select(
        "worker_id", *map(resolve_final_value, WORKER.value_columns)
    )
    return merged_workers.unionByName(unaffected_workers)


def _get_latest_edits(change_log: DataFrame) -> DataFrame:
    """Return each worker's latest delete time, and the time and value of the latest update to each field."""

    def get_latest_update(name: str) -> Column:
        updates_field = _is_change_kind("update") & F.col(name).isNotNull()
        return F.max(
            F.when(updates_field, F.struct("at", F.col(name).alias("value")))
        ).alias(name)

    deleted_at = F.max(F.when(_is_change_kind("delete"), F.col("at"))).alias(
        "deleted_at"
    )
    return change_log.groupBy("worker_id").agg(
        deleted_at, *map(get_latest_update, WORKER.value_columns)
    )


def _get_surviving_inserts(change_log: DataFrame) -> DataFrame:
    """Return the time and values of each worker's first insert that is not followed by a delete."""
    latest_deletes = (
        change_log.filter(_is_change_kind("delete"))
        .groupBy("worker_id")
        .agg(F.max("at").alias("deleted_at"))
    )
    inserts = lookup_join(
        change_log.filter(_is_change_kind("insert")),
        latest_deletes,
        ["worker_id"],
        "left",
    )
    surviving_inserts = inserts.filter(
        F.col("deleted_at").isNull() | (F.col("at") > F.col("deleted_at"))
    )
    return surviving_inserts.groupBy("worker_id").agg(
        F.min("at").alias("hired_at"),
        F.min_by(F.struct(*WORKER.value_columns), "at").alias("hired"),
    )


def replay_changes(draft: Draft, changes: DataFrame) -> None:
    """Apply changes that are not yet in the store's journal to Worker, Bonus and Title.

    The journal is committed with the tables, so reruns are idempotent. A late-arriving change may alter the
    effect of later ones, so an affected worker changed by an earlier run is recomputed from their pre-replay
    row and full change history. This overwrites any edits other jobs have made to that row in the meantime.
    Deletes cascade to bonuses and titles, and a new worker does not inherit orphaned rows with the same id.
    """
    draft.ensure_pay_tables()
    pending = filter_applicable_changes(changes)
    unreplayed_workers = draft.worker
    base_workers = unreplayed_workers
    history = pending
    if JOURNAL_TABLE in draft:
        pending = materialize(
            lookup_join(pending, draft.read(JOURNAL_TABLE), ["change_id"], "left_anti")
        )
        prior_changes = materialize(
            filter_by_ids(draft.read(JOURNAL_TABLE), _ids(pending))
        )
        recompute_ids = _ids(prior_changes)
        unreplayed_workers = draft.worker.join(recompute_ids, "worker_id", "left_anti")
        base_workers = unreplayed_workers.unionByName(
            filter_by_ids(draft.read(PRE_REPLAY_WORKERS_TABLE), recompute_ids)
        )
        history = prior_changes.unionByName(pending)
    change_flags = pending.groupBy("worker_id").agg(
        F.bool_or(_is_change_kind("delete")).alias("is_deleted"),
        F.bool_or(_is_change_kind("insert")).alias("is_inserted"),
    )
    stored_workers = prefilter_lookup(draft.worker, pending, ["worker_id"]).withColumn(
        "is_stored", F.lit(True)
    )
    should_clear_children = F.when(F.col("is_stored"), F.col("is_deleted")).otherwise(
        F.col("is_inserted")
    )
    staged = draft.stage_all(
        {
            "workers": compute_final_workers(base_workers, history),
            "applied": pending.sortWithinPartitions("worker_id"),
            "opening": unreplayed_workers.join(change_flags, "worker_id", "left_semi"),
            "cleared": change_flags.join(stored_workers, "worker_id", "left")
            .filter(should_clear_children)
            .select("worker_id"),
        }
    )
    delete_worker_rows(draft, CHILD_TABLES, staged["cleared"].read())
    replace_workers(draft, staged["workers"])
    draft.add(JOURNAL_TABLE, staged["applied"])
    draft.add(PRE_REPLAY_WORKERS_TABLE, staged["opening"])


def _ids(changes: DataFrame) -> DataFrame:
    return materialize_for_stats(changes.select("worker_id").distinct())


def with_row_counts(worker: DataFrame, bonus: DataFrame, title: DataFrame) -> DataFrame:
    """Add ``bonus_count`` and ``title_count`` to every worker."""
    result = worker
    for count_column, child_table in (("bonus_count", bonus), ("title_count", title)):
        result = result.join(
            count_rows_per_worker(child_table, count_column), "worker_id", "left"
        ).fillna({count_column: 0})
    return result


def change_outcomes(
    worker: DataFrame, bonus: DataFrame, title: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each change's ``outcome``, affected worker count, and count of cascade-deleted bonuses and titles."""
    statements = changes.select(
        *_ORDER_COLUMNS, "worker_id", "kind", _is_applicable().alias("is_runnable")
    )
    applicable_changes = statements.filter("is_runnable")
    deleted_ids = _ids(applicable_changes.filter(_is_change_kind("delete")))
    dependent_rows = (
        find_worker_references(child_table, deleted_ids)
        for child_table in (bonus, title)
    )
    child_counts = with_row_counts(worker.select("worker_id"), *dependent_rows).select(
        "worker_id", (F.col("bonus_count") + F.col("title_count")).alias("stored_rows")
    )
    annotated = OrderedGroups(
        applicable_changes, ["worker_id"], _ORDER_COLUMNS
    ).annotate_and_join(
        applicable_changes.distinct(),
        materialize_for_stats(child_counts),
        "left",
        left_present=previous_non_null(
            F.when(~_is_change_kind("update"), _is_change_kind("insert"))
        ),
        was_deleted=previous_non_null(F.when(_is_change_kind("delete"), True)),
    )
    worker_exists = F.coalesce("left_present", F.col("stored_rows").isNotNull())
    outcome = (
        F.when(_is_change_kind("insert") & worker_exists, "duplicate")
        .when(_is_change_kind("insert") | worker_exists, "applied")
        .otherwise("no_match")
    )
    cascade_count = F.when(
        _is_change_kind("delete") & F.col("was_deleted").isNull(), F.col("stored_rows")
    )
    applicable_outcomes = annotated.select(
        "change_id", outcome.alias("outcome"), cascade_count.alias("cascaded_rows")
    )

    skip_reason = (
        F.when(_is_change_kind("insert"), "missing_value")
        .when(_is_change_kind("update") | _is_change_kind("delete"), "no_match")
        .otherwise("ignored")
    )
    skipped_outcomes = statements.filter("NOT is_runnable").select(
        "change_id", skip_reason.alias("outcome")
    )
    affected_count = F.when(F.col("outcome") == "applied", 1).when(
        F.col("outcome") == "no_match", 0
    )
    return applicable_outcomes.unionByName(
        skipped_outcomes.distinct(), allowMissingColumns=True
    ).select(
        "change_id",
        "outcome",
        affected_count.cast("long").alias("affected_rows"),
        coalesce_zero("cascaded_rows").alias("cascaded_rows"),
    )


def salary_history(worker: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each stored worker's salary periods: one for the stored salary, then one per update that changes it.

    For updates with the same timestamp, the highest ``change_id`` is kept. Open-ended period bounds are null.
    """
    updates = changes.filter(
        _is_change_kind("update") & F.col("salary").isNotNull()
    ).select(
        "worker_id", F.col("changed_at").alias("valid_from"), "change_id", "salary"
    )
    deduplicated_updates = updates.groupBy("worker_id", "valid_from").agg(
        F.max_by("salary", "change_id").alias("salary")
    )
    salary_events = deduplicated_updates.unionByName(
        worker.select("worker_id", "salary"), allowMissingColumns=True
    )
    # Wrapping valid_from in a struct gives the stored salary's null start a non-null key that sorts first.
    sort_key = {"position": F.struct("valid_from")}
    groups = OrderedGroups(updates.withColumns(sort_key), ["worker_id"], ["position"])

    is_initial_salary = F.col("valid_from").isNull()
    annotated = groups.annotate(
        salary_events.withColumns(sort_key),
        salary_before=previous_non_null(F.col("salary")),
        is_stored=previous_non_null(F.when(is_initial_salary, True)),
    )
    period_starts = annotated.filter(
        is_initial_salary
        | (F.col("is_stored") & (F.col("salary") != F.col("salary_before")))
    )
    periods = groups.annotate(
        period_starts,
        number=running_sum(F.lit(1)),
        valid_to=next_value(F.col("valid_from")),
    )
    period_no = F.col("number").cast("int").alias("period_no")
    return periods.select("worker_id", period_no, "salary", "valid_from", "valid_to")

"""Bulk maintenance of the Worker table: upserting incoming records, and assigning and changing ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.operators.sizes import split_affected_rows, materialize_for_stats
from payloom.operators.skew import lookup_join, with_group_aggregates
from payloom.operators.unions import union_by_name
from payloom.plans.changes.mutations import insert, replace_workers
from payloom.plans.changes.new_ids import with_new_ids
from payloom.plans.loading.cleaning import (
    extract_worker_ids,
    clean_records,
    has_key,
    get_well_formed_records,
)
from payloom.plans.reports.earnings import (
    get_referenced_worker_ids,
    find_worker_references,
)
from payloom.runtime.scratch import materialize
from payloom.schema import WORKER
from payloom.sources.store import Draft

ASSIGNED_IDS_TABLE = "AssignedWorkerIds"


def merge_workers(worker: DataFrame, records: DataFrame) -> DataFrame:
    """Merge the latest well-formed record per id into ``worker`` and add the ``action`` taken for each row."""
    values = F.struct(*WORKER.value_columns)
    valid_records = get_well_formed_records(records, WORKER, "record_id")
    latest = valid_records.groupBy("worker_id").agg(
        F.max_by(values, "record_id").alias("new")
    )
    affected, unaffected = split_affected_rows(worker, valid_records, ["worker_id"])
    joined = affected.select("worker_id", values.alias("old")).join(
        latest, "worker_id", "full"
    )
    old = F.col("old")
    new = F.col("new")
    unchanged = F.lit("unchanged")
    action = (
        F.when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise(unchanged)
    )
    merged = joined.withColumns({"row": F.coalesce(new, old), "action": action})
    return merged.select("worker_id", "row.*", "action").unionByName(
        unaffected.withColumn("action", unchanged)
    )


def upsert_workers(draft: Draft, records: DataFrame) -> DataFrame:
    """Overwrite Worker with the result of ``merge_workers`` and return the written rows with their ``action``."""
    merged = draft.stage(merge_workers(draft.worker, records))
    draft.put(WORKER.name, merged.with_schema(WORKER.schema))
    return merged.read()


def insert_keyless_workers(draft: Draft, records: DataFrame) -> DataFrame:
    """Assign ids to otherwise valid records that have none, insert them, and return them with their ``record_id``.

    New ids start after the highest id in the table or the incoming records, so loading those records later
    causes no key collision. AssignedWorkerIds maps each record to its new id; reruns skip the records it lists.
    """
    draft.ensure_pay_tables()
    keyless = records.filter(~has_key(WORKER))
    if ASSIGNED_IDS_TABLE in draft:
        keyless = keyless.join(draft.read(ASSIGNED_IDS_TABLE), "record_id", "left_anti")
    valid_records = clean_records(keyless, WORKER, "record_id").dropna(
        subset=WORKER.value_columns
    )
    staged = draft.stage(
        with_new_ids(
            valid_records,
            ["record_id"],
            draft.worker,
            extract_worker_ids(records, WORKER),
        )
    )
    insert(draft, WORKER.name, staged.read().drop("record_id"))
    draft.add(ASSIGNED_IDS_TABLE, staged.select("record_id", "worker_id"))
    return staged.read()


def validate_renumbering(
    worker: DataFrame, bonus: DataFrame, title: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the ``outcome`` of each ``renumber`` request, validated before any request is applied.

    Id changes do not cascade, so a worker with a bonus or title cannot be renumbered. Otherwise valid
    requests that share an old or new id are all rejected as a ``conflict``.
    """
    requests = changes.filter(F.col("kind") == "renumber").select(
        "change_id", "worker_id", "new_worker_id"
    )
    requested_ids = materialize_for_stats(requests.select("worker_id").distinct())
    referenced_ids = get_referenced_worker_ids(
        find_worker_references(union_by_name([bonus, title]), requested_ids)
    )
    old_id_lookup = worker.select("worker_id", F.lit(True).alias("is_stored")).join(
        referenced_ids.withColumn("is_referenced", F.lit(True)), "worker_id", "left"
    )
    new_id_lookup = worker.select(
        F.col("worker_id").alias("new_worker_id"), F.lit(True).alias("is_taken")
    )
    with_taken_flag = lookup_join(
        requests.distinct(), new_id_lookup, ["new_worker_id"], "left"
    )
    flagged = lookup_join(
        with_taken_flag, old_id_lookup, ["worker_id"], "left", like=requests
    )
    rejection_reason = (
        F.when(F.col("is_stored").isNull(), "no_match")
        .when(F.col("new_worker_id").isNull(), "missing_value")
        .when(F.col("new_worker_id") == F.col("worker_id"), "unchanged")
        .when(F.col("is_taken"), "duplicate")
        .when(F.col("is_referenced"), "referenced")
    )
    validated = materialize(
        flagged.select(*requests.columns, rejection_reason.alias("outcome"))
    )

    candidates = validated.filter(F.col("outcome").isNull())
    candidates = with_group_aggregates(candidates, ["worker_id"], same_old=F.count("*"))
    candidates = with_group_aggregates(
        candidates, ["new_worker_id"], same_new=F.count("*")
    )
    outcome = F.when(F.greatest("same_old", "same_new") > 1, "conflict").otherwise(
        "renumbered"
    )
    return validated.dropna(subset="outcome").union(
        candidates.select(*requests.columns, outcome)
    )


def renumber_workers(draft: Draft, changes: DataFrame) -> DataFrame:
    """Apply the id changes accepted by ``validate_renumbering`` and return the outcome of every request."""
    outcomes = validate_renumbering(draft.worker, draft.bonus, draft.title, changes)
    accepted = outcomes.filter(F.col("outcome") == "renumbered").select(
        "worker_id", "new_worker_id"
    )
    renumbered = draft.worker.join(accepted, "worker_id", "left").select(
        F.coalesce("new_worker_id", "worker_id").alias("worker_id"),
        *WORKER.value_columns
    )
    replace_workers(draft, draft.stage(renumbered))
    return outcomes

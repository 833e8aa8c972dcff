"""Buffer bonuses for workers missing from the store until their hire record arrives on a second stream.

A bonus's status depends only on the records' ``received_at``, never on file read order. A watermarked join
would drop a hire that is read late; here it triggers reclassification of that worker's bonuses. Only a worker's
first hire record, or one with an earlier timestamp, can change a status, so other batches skip reading past results.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payloom.functions.dates import days, epoch_seconds
from payloom.operators.skew import lookup_join, filter_by_ids
from payloom.operators.unions import union_by_name
from payloom.plans.changes.mutations import delete_by_keys
from payloom.plans.loading.cleaning import extract_worker_ids
from payloom.runtime.scratch import materialize, materialize_with_metrics
from payloom.schema import BONUS, WORKER
from payloom.sources.store import Draft, Snapshot, Store
from payloom.streaming.sink import start_stream

RELEASED_TABLE = "ReleasedBonus"
HELD_TABLE = "HeldBonus"
ORPHANS_TABLE = "OrphanBonus"
WAIT_DAYS = 7

_HIRES_TABLE = "_Hires"
_CLOCK_KEY = "awaiting_hires_clock"
_JOIN_KEY = "worker_ref_id"
_RECORD_COLUMNS = ["record_id", _JOIN_KEY, "received_at", *BONUS.value_columns]
_OUTCOME_SCHEMA = (
    "record_id long, worker_ref_id long, received_at timestamp_ntz, bonus_amount string, bonus_date string, "
    "status string, hire_received_at timestamp_ntz"
)


def start(
    bonuses: DataFrame, hires: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Route bonuses for workers missing from the store to ReleasedBonus, HeldBonus and OrphanBonus.

    A bonus is released if its hire record was received before it or within ``WAIT_DAYS`` after it. Otherwise
    it is held with a provisional orphan status until either stream advances past that deadline.
    """
    with store.edit() as draft:
        draft.ensure(_HIRES_TABLE, "worker_ref_id long, hired_at timestamp_ntz")
        for table_name in (RELEASED_TABLE, HELD_TABLE, ORPHANS_TABLE):
            draft.ensure(table_name, _OUTCOME_SCHEMA)
    arrivals = union_by_name(
        [
            extract_worker_ids(
                bonuses, BONUS, "record_id", "received_at", *BONUS.value_columns
            ),
            extract_worker_ids(hires, WORKER, "received_at"),
        ]
    ).withColumnRenamed("worker_id", _JOIN_KEY)
    return start_stream(arrivals, store, "awaiting_hires", _process_batch, interval)


def _process_batch(draft: Draft, arrivals: DataFrame) -> None:
    unmatched, batch_max_time = _get_unmatched_arrivals(arrivals, draft.worker)
    if batch_max_time is None:
        return
    stream_time = draft.progress[_CLOCK_KEY] = max(
        batch_max_time, draft.progress.get(_CLOCK_KEY, batch_max_time)
    )

    is_hire = F.col("record_id").isNull()
    pending_dfs = [unmatched.filter(~is_hire), draft.read(HELD_TABLE)]
    affected_ids = materialize(
        union_by_name([unmatched, draft.read(HELD_TABLE)]).select(_JOIN_KEY).distinct()
    )
    known_hires = _get_earliest_hires(
        filter_by_ids(draft.read(_HIRES_TABLE), affected_ids)
    )
    new_hires, metrics = materialize_with_metrics(
        _get_earliest_hire_updates(unmatched.filter(is_hire), known_hires),
        all=F.count("*"),
        moved=F.count("known_at"),
    )
    if metrics.all:
        draft.add(
            _HIRES_TABLE,
            draft.stage(new_hires.drop("known_at").sortWithinPartitions(_JOIN_KEY)),
        )
        pending_dfs.append(
            _pop_worker_bonuses(draft, ORPHANS_TABLE, new_hires.select(_JOIN_KEY))
        )
    if metrics.moved:
        pending_dfs.append(
            _pop_worker_bonuses(
                draft,
                RELEASED_TABLE,
                new_hires.dropna(subset="known_at").select(_JOIN_KEY),
            )
        )

    is_orphan = F.col("status") == "orphan"
    is_overdue = epoch_seconds(F.col("received_at") + days(WAIT_DAYS)) < stream_time
    classified = _classify_bonuses(
        union_by_name(pending_dfs),
        _get_earliest_hires(union_by_name([known_hires, new_hires])),
    )
    splits = draft.stage_split(
        classified, released=~is_orphan, overdue=is_overdue, held=~is_overdue
    )
    draft.add(RELEASED_TABLE, splits["released"])
    draft.add(ORPHANS_TABLE, splits["overdue"])
    draft.put(HELD_TABLE, splits["held"])


def _get_unmatched_arrivals(
    arrivals: DataFrame, workers: DataFrame
) -> tuple[DataFrame, int | None]:
    """Return arrivals with no stored worker and the batch's max ``received_at`` in epoch seconds, in one pass."""
    stored_ids = workers.select(
        F.col("worker_id").alias(_JOIN_KEY), F.lit(True).alias("is_stored")
    )
    observation = Observation()
    flagged = lookup_join(arrivals, stored_ids, [_JOIN_KEY], "left")
    observed = flagged.observe(
        observation, epoch_seconds(F.max("received_at")).alias("latest")
    )
    return (
        materialize(observed.filter(F.col("is_stored").isNull()).drop("is_stored")),
        observation.get["latest"],
    )


def _get_earliest_hires(hires: DataFrame) -> DataFrame:
    return hires.groupBy(_JOIN_KEY).agg(F.min("hired_at").alias("hired_at"))


def _get_earliest_hire_updates(
    hire_records: DataFrame, known_hires: DataFrame
) -> DataFrame:
    """Return new or earlier hire times per worker, with the previous time, if any, in ``known_at``."""
    batch_hires = _get_earliest_hires(
        hire_records.withColumnRenamed("received_at", "hired_at")
    )
    joined = batch_hires.join(
        known_hires.withColumnRenamed("hired_at", "known_at"), _JOIN_KEY, "left"
    )
    return joined.filter(
        F.col("known_at").isNull() | (F.col("hired_at") < F.col("known_at"))
    )


def _pop_worker_bonuses(
    draft: Draft, table_name: str, worker_ids: DataFrame
) -> DataFrame:
    """Delete the given workers' bonuses from a table and return the deleted rows."""
    bonuses, metrics = materialize_with_metrics(
        filter_by_ids(draft.read(table_name), worker_ids), cases=F.count("*")
    )
    if metrics.cases:
        delete_by_keys(draft, table_name, worker_ids)
    return bonuses


def _classify_bonuses(bonuses: DataFrame, earliest_hires: DataFrame) -> DataFrame:
    hired_at = F.col("hired_at")
    received_at = F.col("received_at")
    is_within_deadline = hired_at <= received_at + days(WAIT_DAYS)
    status = (
        F.when(hired_at <= received_at, "known")
        .when(is_within_deadline, "waited")
        .otherwise("orphan")
    )
    return lookup_join(
        bonuses.select(_RECORD_COLUMNS), earliest_hires, [_JOIN_KEY], "left"
    ).select(
        *_RECORD_COLUMNS,
        status.alias("status"),
        F.when(is_within_deadline, hired_at).alias("hire_received_at")
    )


def expire_held_bonuses(store: Store) -> None:
    """Move all held bonuses to OrphanBonus. A hire received within the deadline can still release them."""
    with store.edit() as draft:
        draft.add(ORPHANS_TABLE, draft.files(HELD_TABLE))
        draft.drop(HELD_TABLE)
        draft.ensure(HELD_TABLE, _OUTCOME_SCHEMA)


def result(snapshot: Snapshot) -> DataFrame:
    """Return the status of each released or orphaned bonus."""
    outcomes = snapshot.read(RELEASED_TABLE).unionByName(snapshot.read(ORPHANS_TABLE))
    return outcomes.select("record_id", _JOIN_KEY, "status", "hire_received_at")

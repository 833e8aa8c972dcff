"""Incrementally update the dashboard's department bonus metrics as payments arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payloom.functions.money import rounded_ratio, sum_or_zero
from payloom.operators.sizes import prefilter_lookup
from payloom.operators.unions import union_by_name
from payloom.plans.reports.earnings import bonus_totals, get_referenced_worker_ids
from payloom.sources.store import Draft, Snapshot, Store
from payloom.streaming.sink import start_stream

RESULT_TABLE = "DepartmentBonus"

_RECIPIENTS_TABLE = "_BonusRecipients"
_SUM_COLUMNS = ("worker_count", "total_bonus", "recipient_count")


def start(
    bonus: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of payments into DepartmentBonus. The store's Worker table must not change."""
    with store.edit() as draft:
        if RESULT_TABLE not in draft:
            initial_contributions = draft.worker.withColumns(
                {
                    "worker_count": F.lit(1),
                    "total_bonus": F.lit(0),
                    "recipient_count": F.lit(0),
                }
            )
            draft.put(
                RESULT_TABLE,
                draft.stage(_aggregate_contributions(initial_contributions)),
            )
            draft.ensure(_RECIPIENTS_TABLE, "worker_id long")
    return start_stream(bonus, store, "department_bonus", _merge_batch, interval)


def _merge_batch(draft: Draft, bonus: DataFrame) -> None:
    """Update the department totals, counting each recipient only in the first batch that pays them."""
    recipients = prefilter_lookup(
        draft.read(_RECIPIENTS_TABLE), get_referenced_worker_ids(bonus), ["worker_id"]
    )
    existing_recipients = recipients.withColumn("recipient_count", F.lit(0))
    paid_workers = (
        draft.worker.select("worker_id", "department")
        .join(bonus_totals(bonus).drop("bonus_count"), "worker_id")
        .join(existing_recipients, "worker_id", "left")
        .fillna({"recipient_count": 1})
    )
    splits = draft.stage_split(
        paid_workers, first=F.col("recipient_count") == 1, again=F.lit(True)
    )
    draft.add(_RECIPIENTS_TABLE, splits["first"])
    contributions = union_by_name(
        [draft.read(RESULT_TABLE), (splits["first"] + splits["again"]).read()]
    )
    draft.put(RESULT_TABLE, draft.stage(_aggregate_contributions(contributions)))


def _aggregate_contributions(contributions: DataFrame) -> DataFrame:
    totals = contributions.groupBy("department").agg(
        *(sum_or_zero(name).alias(name) for name in _SUM_COLUMNS)
    )
    return totals.withColumn(
        "bonus_per_employee", rounded_ratio(F.col("total_bonus"), F.col("worker_count"))
    )


def result(snapshot: Snapshot) -> DataFrame:
    """Return each department's current bonus total, distinct recipient count and bonus per worker."""
    return snapshot.read(RESULT_TABLE).drop("worker_count")

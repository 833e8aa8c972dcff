"""Incrementally load bonus records as their files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payloom.functions.money import sum_or_zero
from payloom.operators.unions import union_by_name
from payloom.plans.loading.quarantine import load_records
from payloom.schema import BONUS
from payloom.sources.store import Draft, Snapshot, Store
from payloom.streaming.sink import start_stream

_LOAD_METRICS_TABLE = "_BonusTallies"
_STATUSES = ("loaded", "skipped", "malformed", "orphan")
_METRIC_COLUMNS = (*_STATUSES, "loaded_amount")


def start(
    records: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append valid records to Bonus, and malformed or orphan records to BonusQuarantine with a reason."""
    with store.edit() as draft:
        draft.ensure(
            _LOAD_METRICS_TABLE,
            ", ".join(f"{name} long" for name in ("delivery_no", *_METRIC_COLUMNS)),
        )
    return start_stream(records, store, "bonus_load", _load_batch, interval)


def _load_batch(draft: Draft, records: DataFrame) -> None:
    """Load a micro-batch. Metrics are computed from the newly written files and committed with them."""
    load_result = load_records(draft, BONUS, records)
    outcomes = union_by_name(
        [load_result.loaded, load_result.refused, load_result.skipped]
    )
    metrics = outcomes.groupBy("delivery_no").agg(
        *(F.count_if(F.col("status") == status).alias(status) for status in _STATUSES),
        sum_or_zero(F.when(F.col("status") == "loaded", F.col("bonus_amount"))).alias(
            "loaded_amount"
        ),
    )
    draft.add(_LOAD_METRICS_TABLE, draft.stage(metrics))


def result(snapshot: Snapshot) -> DataFrame:
    """Return the record counts by status and the total amount loaded for each delivery."""
    return (
        snapshot.read(_LOAD_METRICS_TABLE)
        .groupBy("delivery_no")
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    )

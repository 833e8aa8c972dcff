"""Incrementally update each department's top earners as bonuses and bonus reversals arrive.

A stateful aggregation tracks every worker's bonus total and emits those that changed in each batch. Only these
workers and the current top earners need to be ranked, unless a department's maximum earnings decreased. In
that case, only that department is recomputed from all of its workers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payloom.functions.money import coalesce_zero
from payloom.operators.groups import top_per_group
from payloom.operators.skew import lookup_join
from payloom.plans.reports.earnings import bonus_totals
from payloom.runtime.scratch import materialize_with_metrics
from payloom.runtime.session import get_unset_settings, temporary_settings
from payloom.sources.store import Draft, Snapshot, Store
from payloom.streaming.sink import start_stream

RESULT_TABLE = "TopEarners"

_TOTALS_TABLE = "_BonusTotals"
_MAX_TOTALS_FOLDERS = 32

# The state has one row for every worker id ever paid, so store it off-heap and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    bonuses: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start the stream that maintains TopEarners. The store's Worker table must not change."""
    with store.edit() as draft:
        if RESULT_TABLE not in draft:
            draft.ensure(
                _TOTALS_TABLE, "worker_id long, total_bonus long, bonus_count long"
            )
            initial_workers = draft.worker.withColumn(
                "total_bonus", F.lit(0).cast("long")
            )
            draft.put(
                RESULT_TABLE,
                draft.stage(
                    _get_top_earners(_calculate_total_earnings(initial_workers))
                ),
            )
    with temporary_settings(
        store.spark, get_unset_settings(store.spark, _STATE_SETTINGS)
    ):
        return start_stream(
            bonus_totals(bonuses),
            store,
            "top_earners",
            _update_top_earners,
            interval,
            "update",
        )


def _update_top_earners(draft: Draft, changed_totals: DataFrame) -> None:
    staged_totals = draft.stage(changed_totals)
    draft.add(_TOTALS_TABLE, staged_totals)
    if len(draft.files(_TOTALS_TABLE).paths) > _MAX_TOTALS_FOLDERS:
        draft.put(_TOTALS_TABLE, draft.stage(_get_latest_totals(draft)))

    previous_top = draft.read(RESULT_TABLE)
    unchanged_top = previous_top.join(staged_totals.read(), "worker_id", "left_anti")
    staged_top = draft.stage(
        _get_top_earners(
            _join_bonus_totals(draft.worker, staged_totals.read(), "inner").unionByName(
                unchanged_top
            )
        )
    )

    max_earnings = _get_max_earnings_by_department(previous_top, "best_before").join(
        _get_max_earnings_by_department(staged_top.read(), "best_after"), "department"
    )
    decreased = max_earnings.filter(F.col("best_after") < F.col("best_before")).select(
        "department"
    )
    stale_departments, metrics = materialize_with_metrics(
        decreased, departments=F.count("*")
    )
    if metrics.departments:
        affected_workers = lookup_join(
            draft.worker, stale_departments, ["department"], "left_semi"
        )
        valid_top = lookup_join(
            staged_top.read(), stale_departments, ["department"], "left_anti"
        )
        staged_top = draft.stage(
            _get_top_earners(
                _join_bonus_totals(affected_workers, _get_latest_totals(draft), "left")
            ).unionByName(valid_top)
        )
    draft.put(RESULT_TABLE, staged_top)


def _get_latest_totals(draft: Draft) -> DataFrame:
    """Return each worker's latest total. ``bonus_count`` only increases, so it serves as the version."""
    versions = draft.read(_TOTALS_TABLE).groupBy("worker_id")
    return versions.agg(
        F.max_by("total_bonus", "bonus_count").alias("total_bonus"),
        F.max("bonus_count").alias("bonus_count"),
    )


def _join_bonus_totals(workers: DataFrame, totals: DataFrame, how: str) -> DataFrame:
    return _calculate_total_earnings(workers.join(totals, "worker_id", how))


def _calculate_total_earnings(workers: DataFrame) -> DataFrame:
    total_bonus = coalesce_zero("total_bonus")
    return workers.select(
        "department",
        "worker_id",
        total_bonus.alias("total_bonus"),
        (F.col("salary") + total_bonus).alias("total_earnings"),
    )


def _get_top_earners(earnings: DataFrame) -> DataFrame:
    return top_per_group(earnings, ["department"], "total_earnings")


def _get_max_earnings_by_department(
    top_earners: DataFrame, output_column: str
) -> DataFrame:
    return top_earners.groupBy("department").agg(
        F.max("total_earnings").alias(output_column)
    )


def result(snapshot: Snapshot) -> DataFrame:
    """Return the current top earners in each department, including ties."""
    return snapshot.read(RESULT_TABLE)

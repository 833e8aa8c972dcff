"""Aggregate incoming bonus records by payment week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payloom.functions.dates import days, valid_time, week_start
from payloom.functions.evaluation import filter_not_null
from payloom.functions.money import sum_or_zero
from payloom.plans.loading.cleaning import get_well_formed_records
from payloom.runtime.session import temporary_settings
from payloom.schema import BONUS
from payloom.sources.store import Draft, Snapshot, Store
from payloom.streaming.sink import small_state_settings, start_stream

RESULT_TABLE = "WeeklyBonus"
LATE_AFTER_DAYS = 30


def aggregate_weekly_totals(records: DataFrame) -> DataFrame:
    """Count and sum valid records per week, split into on-time and late. Accepts batch or streaming input.

    Lateness is based on each record's own arrival time. A watermark would drop late records and make results
    depend on batch boundaries; even without one, the state holds only one row per calendar week.
    """
    payments = get_well_formed_records(records, BONUS, "received_at").withColumn(
        "paid_at", valid_time("bonus_date")
    )
    is_late = F.col("received_at") - F.col("paid_at") > days(LATE_AFTER_DAYS)
    by_week = filter_not_null(payments, "paid_at").groupBy(
        week_start(F.col("paid_at")).alias("week_start")
    )
    return by_week.agg(
        F.count_if(~is_late).alias("payments"),
        sum_or_zero(F.when(~is_late, F.col("bonus_amount"))).alias("total_bonus"),
        F.count_if(is_late).alias("late_payments"),
        sum_or_zero(F.when(is_late, F.col("bonus_amount"))).alias("late_bonus"),
    )


def start(
    records: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start the stream that maintains WeeklyBonus."""
    totals = aggregate_weekly_totals(records)
    with store.edit() as draft:
        draft.ensure(RESULT_TABLE, totals.schema)
    with temporary_settings(store.spark, small_state_settings(totals)):
        return start_stream(
            totals, store, "weekly_bonus", _replace_totals, interval, "complete"
        )


def _replace_totals(draft: Draft, totals: DataFrame) -> None:
    draft.put(RESULT_TABLE, draft.stage(totals))


def result(snapshot: Snapshot) -> DataFrame:
    """Return the current weekly totals."""
    return snapshot.read(RESULT_TABLE)

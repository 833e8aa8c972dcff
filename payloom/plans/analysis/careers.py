"""Title history analyses: validity periods, the title held at each payment, and paths between titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.dates import epoch_seconds, valid_time
from payloom.functions.evaluation import filter_not_null
from payloom.functions.money import coalesce_zero
from payloom.operators.graphs import shortest_paths
from payloom.operators.ordered import OrderedGroups, previous_non_null, next_value
from payloom.operators.unions import union_by_name
from payloom.plans.analysis.bonuses import get_all_payments
from payloom.runtime.scratch import materialize
from payloom.schema import DEFAULT_TITLE


def _select_title_assignments(title: DataFrame) -> DataFrame:
    return title.select(
        F.col("worker_ref_id").alias("worker_id"),
        valid_time("affected_from").alias("at"),
        F.col("worker_title").alias("title"),
    )


def _deduplicate_title_assignments(assignments: DataFrame) -> DataFrame:
    """Drop assignments with invalid dates and keep the title that sorts first per worker and timestamp."""
    return (
        filter_not_null(assignments, "at")
        .groupBy("worker_id", "at")
        .agg(F.min("title").alias("title"))
    )


def _get_title_changes(title: DataFrame) -> tuple[DataFrame, OrderedGroups]:
    """Return the rows where a worker's title differs from ``previous_title``, and their ``OrderedGroups``."""
    assignments = _select_title_assignments(title)
    groups = OrderedGroups(assignments, ["worker_id"], ["at"])
    annotated = groups.annotate(
        _deduplicate_title_assignments(assignments),
        previous_title=previous_non_null(F.col("title")),
    )
    return annotated.filter(~F.col("title").eqNullSafe(F.col("previous_title"))), groups


def title_periods(title: DataFrame) -> DataFrame:
    """Return each continuous period a worker held one title, with its end time and the previous title."""
    title_changes, groups = _get_title_changes(title)
    return groups.annotate(title_changes, valid_to=next_value(F.col("at"))).select(
        F.col("worker_id").alias("worker_ref_id"),
        F.col("at").alias("valid_from"),
        "title",
        "valid_to",
        "previous_title",
    )


def title_career_paths(title: DataFrame) -> DataFrame:
    """Return the shortest path length from each title to every title reachable through observed transitions."""
    title_changes, _ = _get_title_changes(title)
    transitions = materialize(
        title_changes.dropna(subset="previous_title")
        .groupBy(
            F.col("previous_title").alias("source"), F.col("title").alias("target")
        )
        .agg(F.count_distinct("worker_id").alias("workers"))
    )
    paths = shortest_paths(transitions).join(transitions, ["source", "target"], "left")
    return paths.select(
        F.col("source").alias("from_title"),
        F.col("target").alias("to_title"),
        F.col("hops").alias("min_moves"),
        coalesce_zero("workers").alias("direct_workers"),
    )


def bonus_by_title_held(
    worker: DataFrame, bonus: DataFrame, title: DataFrame
) -> DataFrame:
    """Aggregate bonuses by department and the recipient's title at the time of payment.

    This is an as-of join: titles and payments are unioned into one timeline per worker, and each payment takes
    the latest preceding title. Unlike a range join, it never pairs a worker's payments with all their titles.
    """
    assignments = _select_title_assignments(title)
    payment_events = get_all_payments(bonus).select(
        "worker_id", _timeline_sort_key("paid_at", 1), "bonus_amount"
    )
    groups = OrderedGroups(
        [assignments.select("worker_id", _timeline_sort_key("at", 0)), payment_events],
        ["worker_id"],
        ["turn"],
    )
    title_events = _deduplicate_title_assignments(assignments).select(
        "worker_id", _timeline_sort_key("at", 0), "title"
    )
    events = union_by_name([title_events, filter_not_null(payment_events, "turn")])
    annotated = groups.annotate(events, held=previous_non_null(F.col("title")))
    worker_totals = (
        annotated.filter(F.col("title").isNull())
        .groupBy("worker_id", F.coalesce("held", F.lit(DEFAULT_TITLE)).alias("title"))
        .agg(F.count("*").alias("payments"), F.sum("bonus_amount").alias("total_bonus"))
    )
    return (
        worker_totals.join(worker, "worker_id")
        .groupBy("department", "title")
        .agg(
            F.sum("payments").alias("payments"),
            F.count("*").alias("recipient_count"),
            F.sum("total_bonus").alias("total_bonus"),
        )
    )


def _timeline_sort_key(timestamp_column: str, tie_breaker: int) -> Column:
    """Build an event sort key. Within the same second, a title (0) sorts before a payment (1)."""
    return (2 * epoch_seconds(F.col(timestamp_column)) + tie_breaker).alias("turn")

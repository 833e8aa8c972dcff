"""Audits of the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.dates import matches_date_format, valid_time
from payloom.functions.text import full_name
from payloom.operators.unions import union_by_name
from payloom.plans.reports.earnings import (
    get_referenced_worker_ids,
    count_rows_per_worker,
    with_earnings,
)


def date_text_audit(worker: DataFrame, bonus: DataFrame, title: DataFrame) -> DataFrame:
    """Return the count and range of valid, impossible, empty and other date strings per table.

    Dates repeat heavily, so rows are pre-aggregated by date string and each distinct value is validated once.
    """
    date_sources = {
        "worker": (worker, "joining_date"),
        "bonus": (bonus, "bonus_date"),
        "title": (title, "affected_from"),
    }
    date_counts = union_by_name(
        df.groupBy(F.col(column).alias("text"))
        .count()
        .withColumn("table_name", F.lit(name))
        for name, (df, column) in date_sources.items()
    )
    category = (
        F.when(valid_time("text").isNotNull(), "valid")
        .when(matches_date_format("text"), "impossible")
        .when(F.col("text") == "", "empty")
        .otherwise("other")
    )
    return date_counts.groupBy("table_name", category.alias("form")).agg(
        F.sum("count").alias("row_count"),
        F.min("text").alias("lowest_text"),
        F.max("text").alias("highest_text"),
    )


def uncovered_workers(
    worker: DataFrame, bonus: DataFrame, title: DataFrame
) -> DataFrame:
    """Return the workers that are missing title rows, bonus rows or both."""
    title_refs = get_referenced_worker_ids(title).withColumn(
        "lacks_title", F.lit(False)
    )
    bonus_refs = get_referenced_worker_ids(bonus).withColumn(
        "lacks_bonus", F.lit(False)
    )
    flagged = (
        worker.join(title_refs, "worker_id", "left")
        .join(bonus_refs, "worker_id", "left")
        .fillna(True)
    )
    return flagged.filter(F.col("lacks_title") | F.col("lacks_bonus")).select(
        "worker_id",
        full_name().alias("full_name"),
        "department",
        "lacks_title",
        "lacks_bonus",
    )


def title_overcount_audit(
    worker: DataFrame, bonus: DataFrame, title: DataFrame
) -> DataFrame:
    """Compare each department's actual salary and bonus totals with totals counted once per title row."""
    workers = with_earnings(worker, bonus).join(
        count_rows_per_worker(title, "title_rows"), "worker_id", "left"
    )
    fanout = F.coalesce("title_rows", F.lit(1))
    return workers.groupBy("department").agg(
        F.count_if(fanout > 1).alias("multi_title_workers"),
        F.sum("salary").alias("total_salary"),
        F.sum(fanout * F.col("salary")).alias("salary_in_title_report"),
        F.sum("total_bonus").alias("total_bonus"),
        F.sum(fanout * F.col("total_bonus")).alias("bonus_in_directory"),
    )


def records_before_joining(
    worker: DataFrame, bonus: DataFrame, title: DataFrame
) -> DataFrame:
    """Return the workers whose first bonus or first title is dated before their joining date.

    Invalid dates are ignored. The comparison is by day, since a title is often dated midnight on the first
    day of work. Each child table is aggregated to one timestamp per worker before the join.
    """
    date_sources = {
        "first_bonus_at": (bonus, "bonus_date"),
        "first_title_at": (title, "affected_from"),
    }
    dates = worker.select(
        "worker_id", "department", valid_time("joining_date").alias("joined_at")
    )
    for name, (child_df, column) in date_sources.items():
        by_worker = child_df.groupBy(F.col("worker_ref_id").alias("worker_id"))
        dates = dates.join(
            by_worker.agg(F.min(valid_time(column)).alias(name)), "worker_id", "left"
        )
    days_early = F.datediff("joined_at", F.least(*date_sources))
    return dates.withColumn("days_early", days_early).filter(F.col("days_early") > 0)

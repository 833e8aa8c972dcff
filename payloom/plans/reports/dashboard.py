"""Metrics for the executive dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.money import rounded_mean, rounded_ratio, sum_or_zero
from payloom.operators.unions import merge_single_row_frames, union_by_name
from payloom.plans.reports.directory import earnings_leaderboard
from payloom.plans.reports.earnings import preaggregate_bonuses, with_earnings
from payloom.runtime.session import run_concurrently
from payloom.sources.json_lines import export_json
from payloom.sources.store import Snapshot

_OVERVIEW_COLUMNS = [
    "section",
    "department",
    "worker_id",
    "title",
    "worker_count",
    "avg_salary",
    "total_salary",
    "total_bonus",
    "recipient_count",
    "bonus_per_employee",
    "total_earnings",
]


def table_counts(worker: DataFrame, bonus: DataFrame, title: DataFrame) -> DataFrame:
    """Return a single row with the row count of each pay table."""
    tables = {"worker_rows": worker, "bonus_rows": bonus, "title_rows": title}
    return merge_single_row_frames(
        df.agg(F.count("*").alias(name)) for name, df in tables.items()
    )


def company_kpis(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """One row: headcount, mean salary and the sum of all bonuses, those of unknown workers included."""
    worker_kpis = worker.agg(
        F.count("*").alias("total_workers"), rounded_mean("salary").alias("avg_salary")
    )
    return merge_single_row_frames(
        [worker_kpis, bonus.agg(sum_or_zero("bonus_amount").alias("total_bonus"))]
    )


def department_payroll(worker: DataFrame) -> DataFrame:
    """Return ``worker_count`` and ``total_salary`` per department."""
    return worker.groupBy("department").agg(
        F.count("*").alias("worker_count"), F.sum("salary").alias("total_salary")
    )


def with_mean_salary(payroll: DataFrame) -> DataFrame:
    avg_salary = rounded_ratio(F.col("total_salary"), F.col("worker_count"))
    return payroll.withColumn("avg_salary", avg_salary)


def department_summary(worker: DataFrame) -> DataFrame:
    """Return headcount, mean salary and total salary per department, largest headcount first."""
    summary = with_mean_salary(department_payroll(worker))
    columns = ["department", "worker_count", "avg_salary", "total_salary"]
    return summary.select(columns).orderBy(F.desc("worker_count"), "department")


def department_bonus(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Return each department's total bonus, recipient count and bonus per worker, including non-recipients."""
    by_department = with_earnings(worker, bonus).groupBy("department")
    return by_department.agg(
        F.sum("total_bonus").alias("total_bonus"),
        F.count_if(F.col("bonus_count") > 0).alias("recipient_count"),
        rounded_ratio(F.sum("total_bonus"), F.count("*")).alias("bonus_per_employee"),
    ).orderBy(F.desc("total_bonus"), "department")


def write_dashboard(tables: Snapshot, output_dir: str) -> DataFrame:
    """Write the dashboard's four panels as JSON to ``output_dir/<panel>``, from a single snapshot.

    Returns an overview of what was written, with a ``section`` for the company, departments and earners.
    """
    worker = tables.worker
    bonus = preaggregate_bonuses(tables.bonus)
    panels = {
        "company_kpis": company_kpis(worker, bonus),
        "department_summary": department_summary(worker),
        "department_bonus": department_bonus(worker, bonus),
        "earnings_leaderboard": earnings_leaderboard(worker, bonus, tables.title),
    }
    kpis, payroll, bonuses, leaderboard = run_concurrently(
        tables.spark,
        lambda name: export_json(panels[name], f"{output_dir}/{name}"),
        panels,
    )
    sections = {
        "overall": kpis.withColumnRenamed("total_workers", "worker_count"),
        "department": payroll.join(bonuses, "department"),
        "earner": leaderboard,
    }
    section_dfs = (
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    return union_by_name(section_dfs).select(_OVERVIEW_COLUMNS)

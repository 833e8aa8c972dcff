"""The six preset payroll reports and their catalogue."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.money import rounded_mean
from payloom.functions.text import full_name
from payloom.operators.groups import ListTooLong, concat_ordered_values, top_per_group
from payloom.operators.sizes import materialize_for_stats
from payloom.operators.skew import lookup_join
from payloom.operators.unions import union_by_name
from payloom.plans.reports.earnings import (
    bonus_totals,
    preaggregate_bonuses,
    with_earnings,
    with_titles,
)
from payloom.runtime.session import create_local_dataframe, run_concurrently
from payloom.schema import BONUS, TITLE, WORKER, Table
from payloom.sources.json_lines import export_json, write_json
from payloom.sources.store import Snapshot


def avg_salary_by_department(worker: DataFrame) -> DataFrame:
    """Return the mean salary per department, rounded to two decimal places, highest first."""
    avg_salaries = worker.groupBy("department").agg(
        rounded_mean("salary").alias("avg_salary")
    )
    return avg_salaries.orderBy(F.desc("avg_salary"), "department")


def headcount_by_department(worker: DataFrame) -> DataFrame:
    """Return the number of workers per department, largest first."""
    counts = worker.groupBy("department").agg(F.count("*").alias("worker_count"))
    return counts.orderBy(F.desc("worker_count"), "department")


def shared_salaries(worker: DataFrame) -> DataFrame:
    """Return salaries shared by multiple workers, highest first, with the workers' names ordered by id.

    Lists are never truncated. If one would exceed Spark's value size limit, ``ListTooLong`` is raised
    before it is built.
    """
    names = worker.select("salary", "worker_id", full_name().alias("workers"))
    try:
        name_lists = concat_ordered_values(
            names, ["salary"], "worker_id", "workers", ", "
        )
    except ListTooLong as error:
        raise ListTooLong(
            f"{error}; shared_salary_members gives the same workers as rows"
        ) from error
    return (
        name_lists.withColumnRenamed("count", "worker_count")
        .filter("worker_count > 1")
        .orderBy(F.desc("salary"))
    )


def shared_salary_members(worker: DataFrame) -> DataFrame:
    """Return one row per worker whose salary is shared, with the number of workers who earn it."""
    names = worker.select("salary", "worker_id", full_name().alias("full_name"))
    salary_counts = (
        worker.groupBy("salary")
        .agg(F.count("*").alias("worker_count"))
        .filter("worker_count > 1")
    )
    return lookup_join(names, materialize_for_stats(salary_counts), ["salary"])


def top_bonus_department(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Return the department with the highest total bonus, breaking ties by name; empty without bonuses."""
    recipients = worker.join(bonus_totals(bonus), "worker_id")
    totals = recipients.groupBy("department").agg(
        F.sum("total_bonus").alias("total_bonus")
    )
    return totals.orderBy(F.desc("total_bonus"), "department").limit(1)


def top_earners_by_department(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Return the workers with the highest salary plus bonuses in each department, including ties."""
    earners = with_earnings(worker, bonus).select(
        "department",
        "worker_id",
        full_name().alias("full_name"),
        "salary",
        "total_bonus",
        "total_earnings",
    )
    return top_per_group(earners, ["department"], "total_earnings").orderBy(
        "department", "worker_id"
    )


def top_title_by_department(worker: DataFrame, title: DataFrame) -> DataFrame:
    """Return the titles with the highest total salary per department. A salary counts once per title row."""
    total_salary = F.sum(F.col("salary") * F.col("title_rows")).alias("total_salary")
    totals = with_titles(worker, title).groupBy("department", "title").agg(total_salary)
    return top_per_group(totals, ["department"], "total_salary").orderBy(
        "department", "title"
    )


@dataclass(frozen=True)
class Preset:
    """A preset query, computed by calling ``report`` with the tables listed in ``reads``.

    ``sql`` is the equivalent query on the view named after the preset's id, so it uses the report's plan.
    ``item`` and ``value`` name the columns that summarize the result in the overview.
    """

    title: str
    description: str
    sql: str
    report: Callable[..., DataFrame]
    reads: tuple[Table, ...]
    value: str
    item: str | None = None


PRESETS = {
    "Q1": Preset(
        "Mean salary by department",
        "What each department pays on average, highest first.",
        "SELECT department, avg_salary FROM Q1 ORDER BY avg_salary DESC, department",
        avg_salary_by_department,
        reads=(WORKER,),
        value="avg_salary",
    ),
    "Q2": Preset(
        "Headcount by department",
        "How many people work in each department, largest first.",
        "SELECT department, worker_count FROM Q2 ORDER BY worker_count DESC, department",
        headcount_by_department,
        reads=(WORKER,),
        value="worker_count",
    ),
    "Q3": Preset(
        "Shared salaries",
        "Which salaries two or more people earn, and who they are.",
        "SELECT salary, workers, worker_count FROM Q3 ORDER BY salary DESC",
        shared_salaries,
        reads=(WORKER,),
        item="salary",
        value="worker_count",
    ),
    "Q4": Preset(
        "Top bonus department",
        "Which department has spent the most on bonuses.",
        "SELECT department, total_bonus FROM Q4",
        top_bonus_department,
        reads=(WORKER, BONUS),
        value="total_bonus",
    ),
    "Q5": Preset(
        "Top earners by department",
        "Who has the highest salary plus bonuses in each department.",
        "SELECT department, worker_id, full_name, salary, total_bonus, total_earnings FROM Q5 "
        "ORDER BY department, worker_id",
        top_earners_by_department,
        reads=(WORKER, BONUS),
        item="worker_id",
        value="total_earnings",
    ),
    "Q6": Preset(
        "Top title by department",
        "Which title takes the most salary in each department; untitled workers count as Executive.",
        "SELECT department, title, total_salary FROM Q6 ORDER BY department, title",
        top_title_by_department,
        reads=(WORKER, TITLE),
        item="title",
        value="total_salary",
    ),
}


def build_catalogue(spark: SparkSession) -> DataFrame:
    """List each preset's id, report name, title, description and SQL text without running it."""
    rows = [
        (key, preset.report.__name__, preset.title, preset.description, preset.sql)
        for key, preset in PRESETS.items()
    ]
    schema = "preset_id string, report string, title string, description string, sql_text string"
    return create_local_dataframe(spark, rows, schema)


def write_catalogue(spark: SparkSession, output_dir: str) -> None:
    """Write the catalogue as JSON to ``output_dir/catalogue``, alongside the preset results."""
    write_json(build_catalogue(spark).coalesce(1), f"{output_dir}/catalogue")


def register_preset_views(tables: Snapshot, sql_text: str) -> None:
    """Register presets as temp views, as in ``SELECT * FROM Q5``, unless a table has the same name.

    Planning a report on large tables triggers Spark jobs, so only presets named in ``sql_text`` are registered.
    """
    for preset_id, preset in PRESETS.items():
        if preset_id not in tables and re.search(rf"(?i)\b{preset_id}\b", sql_text):
            inputs = (tables.read(table.name) for table in preset.reads)
            preset.report(*inputs).createOrReplaceTempView(preset_id)


def write_presets(
    tables: Snapshot, output_dir: str, preset_ids: Sequence[str] = ()
) -> DataFrame:
    """Write the catalogue and the full results of the given presets (default: all) as JSON.

    Each result goes to ``output_dir/<id>``. Returns an overview of what was written: ``report``,
    ``department``, ``item`` and ``value`` per row.
    """
    if unknown_ids := [
        preset_id for preset_id in preset_ids if preset_id not in PRESETS
    ]:
        raise ValueError(f"no such preset: {unknown_ids}; choose from {list(PRESETS)}")
    selected_presets = {
        preset_id: PRESETS[preset_id] for preset_id in preset_ids or PRESETS
    }
    write_catalogue(tables.spark, output_dir)
    required_tables = [
        table for preset in selected_presets.values() for table in preset.reads
    ]
    inputs = {table: tables.read(table.name) for table in set(required_tables)}
    if required_tables.count(BONUS) > 1:
        inputs[BONUS] = preaggregate_bonuses(inputs[BONUS])

    def write_preset(preset_id: str) -> DataFrame:
        preset = selected_presets[preset_id]
        result = preset.report(*(inputs[table] for table in preset.reads))
        return _build_overview(
            preset_id, export_json(result, f"{output_dir}/{preset_id}")
        )

    return union_by_name(run_concurrently(tables.spark, write_preset, selected_presets))


def _build_overview(preset_id: str, result: DataFrame) -> DataFrame:
    preset = PRESETS[preset_id]
    department = F.col("department") if "department" in result.columns else F.lit("")
    item = F.col(preset.item).cast("string") if preset.item else F.lit("")
    return result.select(
        F.lit(preset_id).alias("report"),
        department.alias("department"),
        item.alias("item"),
        F.col(preset.value).cast("double").alias("value"),
    )

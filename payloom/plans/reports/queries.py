"""Standard reports over a store or data folder. JSON output defaults to a new shared scratch folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payloom.plans.reports import dashboard, directory, presets
from payloom.runtime.scratch import new_scratch_path
from payloom.sources.data_folder import open_tables
from payloom.sources.json_lines import export_json


def avg_salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary per department, highest first.

    Preset Q1. All workers are included regardless of salary, and the mean is rounded to two decimal places.

    Columns: department, avg_salary.
    """
    return presets.avg_salary_by_department(open_tables(spark, data_dir).worker)


def headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of workers per department, largest first.

    Preset Q2. Ties are sorted by department name.

    Columns: department, worker_count.
    """
    return presets.headcount_by_department(open_tables(spark, data_dir).worker)


def shared_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salaries shared by multiple workers, each with the list of their names.

    Preset Q3, company-wide and highest salary first. The list is never truncated: full names are ordered by
    id and joined by a comma and a space. Spark cannot hold a 2 GB list, so the job fails fast in that case;
    use ``shared_salary_members`` instead.

    Columns: salary, workers, worker_count.
    """
    return presets.shared_salaries(open_tables(spark, data_dir).worker)


def shared_salary_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workers who share a salary, one per row.

    This is ``shared_salaries`` in a form that can be filtered and joined, and that scales to millions of
    workers per salary.

    Columns: salary, worker_id, full_name, worker_count.
    """
    return presets.shared_salary_members(open_tables(spark, data_dir).worker)


def top_bonus_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department with the highest total bonus.

    Preset Q4. Ties go to the name that sorts first. The result is empty if no worker has a bonus.

    Columns: department, total_bonus.
    """
    tables = open_tables(spark, data_dir)
    return presets.top_bonus_department(tables.worker, tables.bonus)


def top_earners_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workers with the highest salary plus bonuses in each department.

    Preset Q5, sorted by department and id, including ties.

    Columns: department, worker_id, full_name, salary, total_bonus, total_earnings.
    """
    tables = open_tables(spark, data_dir)
    return presets.top_earners_by_department(tables.worker, tables.bonus)


def top_title_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles with the highest total salary in each department.

    Preset Q6, sorted by department and title, including ties. A worker's salary is counted once per title
    row, or once under the default title if they have none.

    Columns: department, title, total_salary.
    """
    tables = open_tables(spark, data_dir)
    return presets.top_title_by_department(tables.worker, tables.title)


def run_presets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Write all six presets, or those with the given ``ids``, as JSON and return a combined overview.

    All presets read the same snapshot. Full results go to ``output_dir/<id>``, and titles and descriptions
    to ``output_dir/catalogue``. The overview reduces each row to its labels and main metric; unused labels
    are empty strings.

    Columns: report, department, item, value.
    """
    tables = open_tables(spark, data_dir)
    return presets.write_presets(
        tables, output_dir or new_scratch_path(spark, "presets"), ids
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each pay table.

    A quick status check that returns a single row, computed from the Parquet footers.

    Columns: worker_rows, bonus_rows, title_rows.
    """
    tables = open_tables(spark, data_dir)
    return dashboard.table_counts(tables.worker, tables.bonus, tables.title)


def company_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide headcount, mean salary and total bonus.

    Always returns one row. The total includes bonuses paid to ids that are not in Worker.

    Columns: total_workers, avg_salary, total_bonus.
    """
    tables = open_tables(spark, data_dir)
    return dashboard.company_kpis(tables.worker, tables.bonus)


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, mean salary and total salary per department.

    The dashboard's staffing panel, with the largest department first.

    Columns: department, worker_count, avg_salary, total_salary.
    """
    return dashboard.department_summary(open_tables(spark, data_dir).worker)


def department_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total bonus, recipient count and bonus per worker for each department.

    The dashboard's bonus panel, with the highest total first. The total is divided by the full headcount
    so that departments can be compared. Departments without bonuses show zeros.

    Columns: department, total_bonus, recipient_count, bonus_per_employee.
    """
    tables = open_tables(spark, data_dir)
    return dashboard.department_bonus(tables.worker, tables.bonus)


def dashboard_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's four panels as JSON and return a combined overview.

    The panels are ``company_kpis``, ``department_summary``, ``department_bonus`` and
    ``earnings_leaderboard``. They share one snapshot and a single scan of the bonus table. In the
    overview, ``section`` is overall, department or earner, and metrics that do not apply to a section are
    null.

    Columns: section, department, worker_id, title, worker_count, avg_salary, total_salary, total_bonus,
    recipient_count, bonus_per_employee, total_earnings.
    """
    tables = open_tables(spark, data_dir)
    return dashboard.write_dashboard(
        tables, output_dir or new_scratch_path(spark, "dashboard")
    )


def earnings_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per worker and distinct title, highest earnings first.

    These are the rows of ``employee_directory`` in a different order, so a title stored twice doubles the
    bonuses here too. No row limit is applied.

    Columns: worker_id, full_name, department, title, salary, total_bonus, total_earnings.
    """
    tables = open_tables(spark, data_dir)
    return directory.earnings_leaderboard(tables.worker, tables.bonus, tables.title)


def employee_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the employee directory, one row per worker and title, as JSON and return it.

    Rows are sorted by id and title. A worker without titles appears once, under the default title and with
    ``is_title_defaulted`` set. Bonuses are counted once per title row; for actual totals, see
    ``current_title_directory``.

    Columns: worker_id, full_name, first_name, last_name, department, title, salary, total_bonus,
    total_earnings, joining_date, is_title_defaulted, bonus_count.
    """
    tables = open_tables(spark, data_dir)
    directory_df = directory.employee_directory(
        tables.worker, tables.bonus, tables.title
    )
    export_json(directory_df, output_dir or new_scratch_path(spark, "directory"))
    return directory_df


def current_title_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per worker, with the latest title and actual earnings.

    Use this for further aggregation, as each bonus counts once. A title without a valid date is used only
    if the worker has no dated one, and ties go to the title that sorts first.

    Columns: worker_id, department, title, title_since, is_title_defaulted, total_bonus, total_earnings.
    """
    tables = open_tables(spark, data_dir)
    return directory.current_title_directory(tables.worker, tables.bonus, tables.title)


def directory_search(
    spark: SparkSession,
    data_dir: str,
    last_name: str = "__A%",
    outside_department: str = "field%",
) -> DataFrame:
    """Find workers whose last name matches one wildcard pattern and whose department does not match another.

    A pattern must match the entire string. ``%`` matches any sequence of characters and ``_`` a single one;
    matching is case-insensitive for ASCII letters only.

    Columns: worker_id, full_name, department, salary.
    """
    worker = open_tables(spark, data_dir).worker
    return directory.search(
        worker, like={"last_name": last_name}, unlike={"department": outside_department}
    )

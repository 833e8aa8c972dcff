"""Entry points for running the pay analyses on a store or data folder."""

from pyspark.sql import DataFrame, SparkSession

from payloom.plans.analysis import bonuses, careers, duplicates, salaries, sketches
from payloom.sources.data_folder import open_store, open_tables

RECIPIENT_SKETCHES_TABLE = "MonthlyRecipients"


def bonus_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bonus payment with its worker's running total.

    Only known workers are included. The total runs up to and including the payment's date, so payments with
    the same timestamp share a total. It is null where the date is invalid.

    Columns: worker_id, full_name, department, bonus_date, bonus_amount, running_total.
    """
    tables = open_tables(spark, data_dir)
    return bonuses.bonus_ledger(tables.worker, tables.bonus)


def monthly_bonus_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bonuses by department and month, with year-to-date and prior-year totals.

    Only payments with a known worker and a valid date are included. Months are formatted as ``yyyy-MM`` and
    omitted if they have no payments; ``prior_year_total`` is null if the same month a year earlier had none.

    Columns: department, month, payments, total_bonus, year_to_date, prior_year_total.
    """
    tables = open_tables(spark, data_dir)
    return bonuses.monthly_bonus_trend(tables.worker, tables.bonus)


def repeated_bonus_payments(
    spark: SparkSession, data_dir: str, within_days: int = bonuses.REPEAT_WINDOW_DAYS
) -> DataFrame:
    """Find suspected duplicate bonus payments.

    A positive amount is flagged if one account received it more than once at the same timestamp, or had already
    received it in the preceding ``within_days`` days. ``suspect_amount`` is the potential overpayment.

    Columns: worker_ref_id, bonus_amount, bonus_date, payments, previous_date, suspect_amount.
    """
    return bonuses.repeated_bonus_payments(
        open_tables(spark, data_dir).bonus, within_days
    )


def title_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's title history as validity periods.

    A period ends when a different title takes effect; the current period is open-ended. Titles without a
    valid date are excluded. If several take effect at the same timestamp, the one that sorts first is kept.

    Columns: worker_ref_id, valid_from, title, valid_to, previous_title.
    """
    return careers.title_periods(open_tables(spark, data_dir).title)


def title_career_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reachable title pairs with the minimum number of transitions between them.

    A transition is a step from one of a worker's ``title_periods`` to the next. A path may combine transitions
    from different workers. ``direct_workers`` counts those who moved directly from one title to the other.

    Columns: from_title, to_title, min_moves, direct_workers.
    """
    return careers.title_career_paths(open_tables(spark, data_dir).title)


def bonus_by_title_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bonuses by department and the title held at the time of payment.

    Each payment with a known worker and a valid date is counted once, under the latest title in effect at
    that time, or under the default title if there was none yet.

    Columns: department, title, payments, recipient_count, total_bonus.
    """
    tables = open_tables(spark, data_dir)
    return careers.bonus_by_title_held(tables.worker, tables.bonus, tables.title)


def earnings_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank workers by earnings, within their department and overall.

    Earnings are salary plus bonuses, and rank 1 is the highest. Ranks are dense: ties share a rank and leave
    no gaps.

    Columns: worker_id, department, total_earnings, department_rank, overall_rank.
    """
    tables = open_tables(spark, data_dir)
    return salaries.earnings_rank(tables.worker, tables.bonus)


def payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headcount, payroll and bonuses by department and joining year, with subtotals.

    ``level`` is cohort, department or total, and each level sums to the same totals. A department's
    workers without a valid joining date form a cohort whose year is null.

    Columns: level, department, joining_year, worker_count, total_salary, total_bonus.
    """
    tables = open_tables(spark, data_dir)
    return salaries.payroll_rollup(tables.worker, tables.bonus)


def salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary percentiles for each department.

    Percentiles show the variation in pay that a mean hides. They are interpolated between adjacent salaries
    and are not rounded.

    Columns: department, worker_count, min_salary, p25, p50, p75, p90, max_salary.
    """
    return salaries.salary_percentiles(open_tables(spark, data_dir).worker)


def salary_outliers(
    spark: SparkSession, data_dir: str, factor: int = salaries.OUTLIER_FACTOR
) -> DataFrame:
    """Find salaries far enough from their department's median to suggest data entry errors.

    ``direction`` is high above ``factor`` times the exact median, and low below the median divided by
    ``factor``. Departments with a non-positive median have no usable baseline and are skipped.

    Columns: worker_id, department, salary, median_salary, direction.
    """
    return salaries.salary_outliers(open_tables(spark, data_dir).worker, factor)


def duplicate_worker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of worker records that likely refer to the same person.

    Records match if they share a valid joining timestamp and at least two of first name, last name and salary.
    Clusters are connected components, identified by their lowest id. Unmatched workers are omitted.

    Columns: worker_id, cluster_id, cluster_size.
    """
    return duplicates.duplicate_worker_clusters(open_tables(spark, data_dir).worker)


def approx_bonus_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each department's bonus payments.

    A quantile sketch avoids sorting the payments. Each estimate is an actual payment amount, typically
    within 0.05% of the target rank. The payment count is exact.

    Columns: department, payments, p50, p90, p99.
    """
    tables = open_tables(spark, data_dir)
    return sketches.approx_bonus_percentiles(tables.worker, tables.bonus)


def approx_bonus_recipients(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches of bonus recipients and estimate distinct counts by month, year and overall.

    Distinct counts are not additive, but the sketches in MonthlyRecipients can be merged for any range of
    months without rescanning Bonus. ``period`` is ``yyyy-MM``, ``yyyy`` or ``all``. Estimates are
    typically within 1%, and the payment count is exact.

    Columns: period, payments, recipient_estimate.
    """
    monthly_sketches = sketches.monthly_recipient_sketches(
        open_tables(spark, data_dir).bonus
    )
    with open_store(spark, store_dir).edit() as draft:
        draft.put(RECIPIENT_SKETCHES_TABLE, draft.stage(monthly_sketches))
    return sketches.recipients_by_period(draft.read(RECIPIENT_SKETCHES_TABLE))


def frequent_bonus_recipients(
    spark: SparkSession, data_dir: str, one_in: int = sketches.HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Find accounts that receive a disproportionate share of all bonus payments.

    Useful for detecting pooled or misused accounts. Every account with at least ``1 / one_in`` of all payments
    is returned with its exact count, whether or not it is a known worker.

    Columns: worker_ref_id, payments_estimate, total_payments.
    """
    return sketches.frequent_bonus_recipients(
        open_tables(spark, data_dir).bonus, one_in
    )

"""Forecast each department's annual bonus spending.

A small department's own trend is mostly noise, so all departments use the company-wide growth rate. Each
prior year is projected forward at that rate, and the forecast is an exponentially weighted average of the
projections that favors recent years.
"""

import statistics

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.evaluation import filter_not_null
from payloom.functions.money import sum_or_zero
from payloom.plans.analysis.bonuses import get_all_payments
from payloom.runtime.scratch import materialize

# Exponential decay factor: the weight of each year relative to the following year.
YEARLY_WEIGHT = 0.5
MIN_GROWTH, MAX_GROWTH = 0.5, 2.0


def bonus_budget_forecast(worker: DataFrame, bonus: DataFrame, year: int) -> DataFrame:
    """Forecast each department's total for ``year`` from all prior years, alongside previous-year and actual totals."""
    age, spent = F.col("age"), F.col("spent")
    spending = materialize(_spending_by_age(worker, bonus, year))
    # Years have four digits, which bounds the number of rows collected to the driver.
    growth = _median_growth_ratio(
        dict(spending.filter(age > 0).groupBy(age).agg(F.sum(spent)).collect())
    )

    weighted_sum = sum_or_zero(
        F.when(age > 0, spent * F.pow(F.lit(growth * YEARLY_WEIGHT), age))
    )
    # Years before a department's first payment are uninformative, so they get zero weight.
    years_active = F.greatest(F.max(F.when(spent != 0, age)), F.lit(1))
    total_weight = (
        YEARLY_WEIGHT
        * (1 - F.pow(F.lit(YEARLY_WEIGHT), years_active))
        / (1 - YEARLY_WEIGHT)
    )
    return spending.groupBy("department").agg(
        sum_or_zero(F.when(age == 1, spent)).alias("last_year_total"),
        (weighted_sum / total_weight).alias("forecast_total"),
        sum_or_zero(F.when(age == 0, spent)).alias("actual_total"),
    )


def _spending_by_age(worker: DataFrame, bonus: DataFrame, year: int) -> DataFrame:
    """Sum bonuses by department and ``age``, the number of years before ``year``.

    A department with workers who have no payments also gets a row with null ``age`` and ``spent``.
    """
    # Valid dates sort lexicographically, so this filter is pushed down to the scan and skips later years' files.
    through_year = bonus.filter(F.col("bonus_date") < f"{year:04d}-13")
    payments = filter_not_null(
        get_all_payments(through_year).withColumn("age", year - F.year("paid_at")),
        "age",
    )
    per_worker = payments.groupBy("worker_id", "age").agg(
        F.sum("bonus_amount").alias("spent")
    )
    grouped = worker.join(per_worker, "worker_id", "left").groupBy("department", "age")
    return grouped.agg(F.sum("spent").alias("spent"))


def _median_growth_ratio(totals_by_age: dict[int, int]) -> float:
    """Return the clipped median year-over-year ratio, which is robust to a single outlier or partial year."""
    positive_totals = {age: total for age, total in totals_by_age.items() if total > 0}
    ratios = [
        total / positive_totals[age + 1]
        for age, total in positive_totals.items()
        if age + 1 in positive_totals
    ]
    return (
        min(max(statistics.median(ratios), MIN_GROWTH), MAX_GROWTH) if ratios else 1.0
    )

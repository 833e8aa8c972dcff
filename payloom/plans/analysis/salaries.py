"""Pay distribution within and across departments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.dates import valid_time
from payloom.functions.money import sum_or_zero
from payloom.operators.groups import exact_percentiles
from payloom.operators.ordered import OrderedGroups, dense_rank
from payloom.operators.sizes import materialize_for_stats
from payloom.operators.skew import lookup_join
from payloom.operators.unions import union_by_name
from payloom.plans.reports.earnings import with_earnings
from payloom.runtime.scratch import materialize

OUTLIER_FACTOR = 5
REPORTED_PERCENTILES = [25, 50, 75, 90]


def earnings_rank(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Compute each worker's dense rank by salary plus bonuses, within their department and company-wide.

    Only each department's distinct totals are ranked. The ranks are then joined back to the workers.
    """
    join_keys = ["department", "total_earnings"]
    earnings = materialize(with_earnings(worker, bonus).select("worker_id", *join_keys))
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    helper_columns = {
        "company": F.lit(0),
        "descending": F.bitwise_not("total_earnings"),
    }
    ranked = distinct_totals = materialize(
        earnings.select(join_keys).distinct().withColumns(helper_columns)
    )
    rank_partitions = {"department_rank": "department", "overall_rank": "company"}
    for rank_column, partition_key in rank_partitions.items():
        groups = OrderedGroups(distinct_totals, [partition_key], ["descending"])
        ranked = groups.annotate(ranked, **{rank_column: dense_rank()}).select(
            *ranked.columns, rank_column
        )
    return lookup_join(earnings, ranked, join_keys).select(
        *earnings.columns, *rank_partitions
    )


def payroll_rollup(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Aggregate headcount, payroll and bonuses by department and joining year, by department, and overall."""
    cohorts = (
        with_earnings(worker, bonus)
        .groupBy("department", F.year(valid_time("joining_date")).alias("joining_year"))
        .agg(
            F.count("*").alias("worker_count"),
            F.sum("salary").alias("total_salary"),
            F.sum("total_bonus").alias("total_bonus"),
        )
    )
    sums = [
        sum_or_zero(name).alias(name)
        for name in ("worker_count", "total_salary", "total_bonus")
    ]
    # Spark's rollup would expand each worker into three rows and omit the grand total for an empty table.
    levels = {
        "cohort": cohorts,
        "department": cohorts.groupBy("department").agg(*sums),
        "total": cohorts.agg(*sums),
    }
    return union_by_name(
        df.select(F.lit(level).alias("level"), "*") for level, df in levels.items()
    )


def salary_percentiles(worker: DataFrame) -> DataFrame:
    """Compute the exact minimum, quartiles, 90th percentile and maximum of each department's salaries."""
    return exact_percentiles(
        worker, ["department"], "salary", REPORTED_PERCENTILES
    ).select(
        "department",
        F.col("count").alias("worker_count"),
        F.col("min").alias("min_salary"),
        *(
            F.col(f"p{percentile}").cast("double")
            for percentile in REPORTED_PERCENTILES
        ),
        F.col("max").alias("max_salary"),
    )


def salary_outliers(worker: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Find salaries above ``median * factor`` or below ``median / factor`` in departments with a positive median."""
    median = F.col("p50")
    salary = F.col("salary").cast("decimal(20,0)")
    medians = exact_percentiles(worker, ["department"], "salary", [50]).select(
        "department", median
    )
    workers_with_median = lookup_join(
        worker, materialize_for_stats(medians.filter(median > 0)), ["department"]
    )
    direction = F.when(salary > median * factor, "high").when(
        salary * factor < median, "low"
    )
    return workers_with_median.filter(direction.isNotNull()).select(
        "worker_id",
        "department",
        "salary",
        median.cast("double").alias("median_salary"),
        direction.alias("direction"),
    )

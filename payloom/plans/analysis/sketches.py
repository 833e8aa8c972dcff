"""Bonus statistics from bounded-size sketches, built per task and merged by Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.operators.skew import lookup_join
from payloom.plans.analysis.bonuses import get_all_payments, get_dated_payments

# A KLL sketch of this size has a normalized rank error of about 0.04%.
QUANTILE_SKETCH_SIZE = 8192
# A HyperLogLog sketch of 2 ** 14 buckets has a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

HEAVY_HITTER_ONE_IN = 500
_COUNTERS_PER_CANDIDATE = 16


def approx_bonus_percentiles(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Return each department's exact payment count and actual payment amounts approximating p50, p90 and p99."""
    payments = lookup_join(
        get_all_payments(bonus), worker.select("worker_id", "department"), ["worker_id"]
    )
    sketches = payments.groupBy("department").agg(
        F.count("*").alias("payments"),
        F.kll_sketch_agg_bigint("bonus_amount", QUANTILE_SKETCH_SIZE).alias("amounts"),
    )
    estimates = (
        F.kll_sketch_get_quantile_bigint("amounts", F.lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in (50, 90, 99)
    )
    return sketches.select("department", "payments", *estimates)


def monthly_recipient_sketches(bonus: DataFrame) -> DataFrame:
    """Return the ``payments`` count and a HyperLogLog sketch of ``recipients`` per ``year`` and ``month``."""
    payments_by_month = get_dated_payments(bonus).groupBy(
        F.year("paid_at").alias("year"), F.month("paid_at").alias("month")
    )
    return payments_by_month.agg(
        F.count("*").alias("payments"),
        F.hll_sketch_agg("worker_id", DISTINCT_SKETCH_BITS).alias("recipients"),
    )


def recipients_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into payment counts and distinct recipient estimates by month, year and overall."""
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("payments").alias("payments"),
            F.hll_sketch_estimate(F.hll_union_agg("recipients")).alias(
                "recipient_estimate"
            ),
        )
    )


def frequent_bonus_recipients(
    bonus: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Find accounts with at least ``1 / one_in`` of all payments (heavy hitters), with their exact counts.

    The first pass counts payments in a fixed number of hash buckets. A heavy hitter's bucket must also meet
    the threshold, so the second pass only counts the accounts in those buckets.
    """
    bucket = F.pmod(
        F.xxhash64("worker_ref_id"), F.lit(one_in * _COUNTERS_PER_CANDIDATE)
    )
    bucket_counts = dict(bonus.groupBy(bucket).count().collect())
    total_payments = sum(bucket_counts.values())
    frequent_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count * one_in >= total_payments
    ]
    candidates = bonus.filter(bucket.isin(frequent_buckets))
    account_counts = candidates.groupBy("worker_ref_id").agg(
        F.count("*").alias("payments_estimate")
    )
    heavy_hitters = account_counts.filter(
        F.col("payments_estimate") * one_in >= total_payments
    )
    return heavy_hitters.withColumn(
        "total_payments", F.lit(total_payments).cast("long")
    )

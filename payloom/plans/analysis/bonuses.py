"""Time series analyses of bonus payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payloom.functions.dates import days, valid_time
from payloom.functions.evaluation import filter_not_null
from payloom.functions.text import full_name
from payloom.operators.ordered import (
    OrderedGroups,
    previous_non_null,
    running_sum,
    tied_rows,
)
from payloom.operators.skew import lookup_join

REPEAT_WINDOW_DAYS = 14


def get_all_payments(bonus: DataFrame) -> DataFrame:
    """Return bonuses keyed by ``worker_id``, with a ``paid_at`` timestamp that is null for invalid dates."""
    payments = bonus.withColumnRenamed("worker_ref_id", "worker_id")
    return payments.withColumn("paid_at", valid_time("bonus_date"))


def get_dated_payments(bonus: DataFrame) -> DataFrame:
    """Return the rows of ``get_all_payments`` with a non-null ``paid_at``."""
    return filter_not_null(get_all_payments(bonus), "paid_at")


def bonus_ledger(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Return every payment to a known worker, with their running total up to and including its date.

    Payments with the same timestamp share a total. Payments with an invalid date have a null running total
    and are excluded from the sum.
    """
    payments = get_all_payments(bonus)
    worker_details = worker.select(
        "worker_id", full_name().alias("full_name"), "department"
    )
    has_valid_date = F.col("paid_at").isNotNull()
    ledger = OrderedGroups(payments, ["worker_id"], ["paid_at"]).annotate_and_join(
        payments,
        worker_details,
        "inner",
        total=running_sum(F.when(has_valid_date, F.col("bonus_amount")).otherwise(0)),
    )
    running_total = F.when(has_valid_date, F.col("total")).alias("running_total")
    return ledger.select(
        *worker_details.columns, "bonus_date", "bonus_amount", running_total
    )


def monthly_bonus_trend(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Aggregate bonuses by department and month, with totals for the year to date and the prior-year month."""
    departments = worker.select("worker_id", "department")
    monthly_totals = (
        lookup_join(
            get_dated_payments(bonus),
            departments,
            ["worker_id"],
            like=get_all_payments(bonus),
        )
        .groupBy(
            "department",
            F.year("paid_at").alias("year"),
            F.month("paid_at").alias("month_no"),
        )
        .agg(F.count("*").alias("payments"), F.sum("bonus_amount").alias("total_bonus"))
    )
    # These window partitions hold one row per calendar month, regardless of department size.
    ytd_window = Window.partitionBy("department", "year").orderBy("month_no")
    prior_year_window = (
        Window.partitionBy("department", "month_no")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return monthly_totals.repartition("department").select(
        "department",
        F.format_string("%04d-%02d", "year", "month_no").alias("month"),
        "payments",
        "total_bonus",
        F.sum("total_bonus").over(ytd_window).alias("year_to_date"),
        F.sum("total_bonus").over(prior_year_window).alias("prior_year_total"),
    )


def repeated_bonus_payments(
    bonus: DataFrame, within_days: int = REPEAT_WINDOW_DAYS
) -> DataFrame:
    """Find positive amounts paid to a worker more than once, at the same timestamp or within ``within_days``.

    ``suspect_amount`` is the potential overpayment: all payments at a timestamp if they follow a recent
    payment, otherwise all but one. The bonuses are shuffled once; only suspected duplicates are then grouped.
    """
    positive_bonuses = bonus.filter(F.col("bonus_amount") > 0)
    paid_at = F.col("paid_at")
    groups = OrderedGroups(
        get_all_payments(positive_bonuses), ["worker_id", "bonus_amount"], ["paid_at"]
    )
    annotated = groups.annotate(
        get_dated_payments(positive_bonuses),
        payments=tied_rows(),
        before=previous_non_null(paid_at),
    )
    has_recent_payment = (F.col("before") < paid_at) & (
        paid_at - F.col("before") <= days(within_days)
    )
    suspected_duplicates = (
        annotated.filter(has_recent_payment | (F.col("payments") > 1))
        .groupBy("worker_id", "bonus_amount", "paid_at", "payments")
        .agg(F.max(F.when(has_recent_payment, F.col("before"))).alias("previous"))
    )
    duplicate_count = F.col("payments") - F.col("previous").isNull().cast("long")
    # A valid date casts back to exactly its source string, so the string does not need to be shuffled.
    return suspected_duplicates.select(
        F.col("worker_id").alias("worker_ref_id"),
        "bonus_amount",
        paid_at.cast("string").alias("bonus_date"),
        "payments",
        F.col("previous").cast("string").alias("previous_date"),
        (F.col("bonus_amount") * duplicate_count).alias("suspect_amount"),
    )

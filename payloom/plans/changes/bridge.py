"""Reconcile payroll between two snapshots of the Worker table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.money import sum_or_zero

BRIDGE_METRICS = (
    "opening",
    "hires",
    "leavers",
    "transfers_in",
    "transfers_out",
    "pay_changes",
    "closing",
)


def payroll_bridge(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each department's ``opening`` payroll, five signed movements, and resulting ``closing`` payroll.

    A worker who changes department is transferred at their old salary, and any pay change is attributed to
    the new department, so transfers net to zero across the company.
    """
    pay_struct = F.struct("department", "salary")
    joined = before.select("worker_id", pay_struct.alias("old")).join(
        after.select("worker_id", pay_struct.alias("new")), "worker_id", "full"
    )
    old_salary = F.col("old.salary")
    new_salary = F.col("new.salary")
    transfer_amount = F.when(
        F.col("old.department") != F.col("new.department"), old_salary
    )
    old_entry = _entry(
        "old",
        opening=old_salary,
        leavers=F.when(new_salary.isNull(), -old_salary),
        transfers_out=-transfer_amount,
    )
    new_entry = _entry(
        "new",
        hires=F.when(old_salary.isNull(), new_salary),
        transfers_in=transfer_amount,
        pay_changes=new_salary - old_salary,
        closing=new_salary,
    )
    entries = joined.select(F.inline(F.array(old_entry, new_entry))).dropna(
        subset="department"
    )
    return entries.groupBy("department").agg(
        *(sum_or_zero(name).alias(name) for name in BRIDGE_METRICS)
    )


def _entry(side: str, **amounts: Column) -> Column:
    """Build a struct of a worker's contributions to the metrics of their old or new department."""
    metrics = (
        amounts.get(name, F.lit(0).cast("long")).alias(name) for name in BRIDGE_METRICS
    )
    return F.struct(F.col(side)["department"].alias("department"), *metrics)

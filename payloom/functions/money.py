"""Exact arithmetic on integer monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def sum_or_zero(amount: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount))


def rounded_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half away from zero to two decimals, or null unless ``count`` is positive.

    Rounding uses integer arithmetic. Rounding the quotient would cause double rounding errors for values
    very close to a tie.
    """
    total = total.cast("decimal(30,0)")
    count = count.cast("decimal(20,0)")
    numerator = total * 200 + F.when(total < 0, -count).otherwise(count)
    return F.when(
        count > 0, (numerator - numerator % (count * 2)) / (count * 200)
    ).cast("double")


def rounded_mean(amount: str) -> Column:
    """Return the exact aggregate mean rounded to two decimals, even if the sum would overflow 64 bits."""
    return rounded_ratio(F.sum(F.col(amount).cast("decimal(20,0)")), F.count(amount))

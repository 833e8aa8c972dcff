"""Helpers that control column name resolution and prevent repeated expression evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row, however often it is used downstream.

    Predicate pushdown inlines a projected expression into the filter, so Spark evaluates it twice. Filters are
    not pushed below a generator. Use the result as a top-level column in a ``select``.
    """
    return F.explode(F.array(expr))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where an expensive column is null, without evaluating it twice."""
    return df.withColumn(column, evaluate_once(F.col(column))).filter(
        F.col(column).isNotNull()
    )

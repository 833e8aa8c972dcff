"""Helpers for combining DataFrames without a join."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_single_row_frames(dfs: Iterable[DataFrame]) -> DataFrame:
    """Merge single-row DataFrames with disjoint columns into one row."""
    unioned = union_by_name(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))

"""Per-group top rows, ranks, percentiles and lists, computed without sorting a whole group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.operators.ordered import SLICE_COLUMN, OrderedGroups, running_sum
from payloom.operators.sizes import fits_in_one_task, materialize_for_stats
from payloom.operators.skew import lookup_join, with_group_aggregates
from payloom.runtime.scratch import materialize

# Spark rows are limited to 2 GB. This leaves room for the other columns.
MAX_VALUE_BYTES = 2000 << 20


class ListTooLong(ValueError):
    """Raised when a group's concatenated list would exceed the maximum size of a Spark value."""


def top_per_group(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Return the rows with the maximum ``value`` in each group, including ties. Keys must not be null.

    Ties are unbounded, so rows are joined to their group's maximum instead of being ranked in one task.
    A large input is first reduced to the top rows of each partition, so it is computed only once.
    """
    candidates = (
        df if fits_in_one_task(df) else materialize(_top_per_partition(df, keys, value))
    )
    group_max = candidates.groupBy(keys).agg(F.max(value).alias(value))
    return lookup_join(candidates, group_max, [*keys, value], "left_semi").select(
        df.columns
    )


def _top_per_partition(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Return each group's top rows per partition. Spark applies the rank filter before the shuffle."""
    rank = F.rank().over(Window.partitionBy(*keys, "_task").orderBy(F.desc(value)))
    ranked = df.withColumn("_task", F.spark_partition_id()).withColumn("_rank", rank)
    return ranked.filter("_rank = 1").select(df.columns)


def exact_percentiles(
    df: DataFrame, keys: list[str], value: str, percents: list[int]
) -> DataFrame:
    """Compute ``count``, ``min``, ``max`` and each ``p<percent>`` of an integer column per group.

    A percentile is at position ``percent / 100 * (count - 1)`` in the sorted values, linearly
    interpolated as an exact decimal. It is derived from a cumulative histogram, so no task has to hold
    all of a group's values.
    """
    histogram = materialize_for_stats(
        df.groupBy(*keys, value).agg(F.count("*").alias("copies"))
    )
    with_size = with_group_aggregates(histogram, keys, size=F.sum("copies"))
    cumulative = OrderedGroups(histogram, keys, [value]).annotate(
        with_size, end=running_sum(F.col("copies"))
    )

    def value_at(position: Column) -> Column:
        in_bucket = (F.col("end") - F.col("copies") <= position) & (
            position < F.col("end")
        )
        return F.max(F.when(in_bucket, F.col(value))).cast("decimal(20,0)")

    def percentile(percent: int) -> Column:
        scaled_pos = (F.col("size") - 1) * percent
        lower, upper = (
            value_at(F.call_function("div", scaled_pos + offset, F.lit(100)))
            for offset in (0, 99)
        )
        return (
            lower + (upper - lower) * F.max(scaled_pos % 100).cast("decimal(2,0)") / 100
        )

    return cumulative.groupBy(keys).agg(
        F.max("size").alias("count"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        *(percentile(percent).alias(f"p{percent}") for percent in percents),
    )


def concat_ordered_values(
    df: DataFrame, keys: list[str], order_by: str, text: str, separator: str
) -> DataFrame:
    """Concatenate each group's ``text`` values, sorted ascending by ``order_by``, and add their ``count``.

    A hot group is sorted and concatenated per slice, and only the partial results are merged in one task.
    Its total length is checked first, so ``ListTooLong`` is raised before any text is shuffled.
    """

    def concat_sorted(sort_col: str) -> Column:
        values = F.sort_array(F.collect_list(F.struct(sort_col, text)))[text]
        return F.array_join(values, separator).alias(text)

    groups = OrderedGroups(df, keys, [order_by])
    aggregates = concat_sorted(order_by), F.count("*").alias("count")
    if not groups.is_sliced:
        return df.groupBy(keys).agg(*aggregates)

    total_bytes = F.sum(F.octet_length(text) + len(separator.encode())).alias("bytes")
    group_sizes = df.filter(groups.is_hot).groupBy(keys).agg(total_bytes)
    if too_long := group_sizes.filter(F.col("bytes") > MAX_VALUE_BYTES).first():
        raise ListTooLong(
            f"the list for {too_long.asDict()} is longer than a Spark value can be"
        )
    partials = groups.with_slices(df).groupBy(*keys, SLICE_COLUMN).agg(*aggregates)
    return partials.groupBy(keys).agg(
        concat_sorted(SLICE_COLUMN), F.sum("count").alias("count")
    )

"""Skew-tolerant ordered window functions that avoid processing a hot group in a single task.

A hot group is range-partitioned into slices at sampled quantiles of its sort key, and the window runs within
each slice. Per-slice summaries then give each slice its *carry*: the contribution of the other slices. Results
are exact for any choice of boundaries. Without hot groups the plan is a plain window.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payloom.operators.sizes import get_max_group_rows, get_shuffle_partitions
from payloom.operators.skew import (
    SAMPLE_SEED,
    SAMPLES_PER_GROUP,
    join_hot_key_summary,
    find_hot_keys,
)
from payloom.operators.unions import union_by_name
from payloom.runtime.scratch import materialize

MAX_BOUNDARIES = 20_000

SLICE_COLUMN = "_slice"
_BOUNDARIES_COLUMN = "_cuts"
_SALT_COLUMN = "_spread"
_NULL_SLICE = -1


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be computed per slice.

    Attributes:
        local: Evaluates the function over an ordered window.
        summary: Aggregates one slice, given the sort key.
        carry: Computes the contribution of the other slices, given the summaries and a window over them.
        merge: Combines a row's local value with its slice's carry.
        contributes: Optional predicate selecting the only rows that affect the summary.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    contributes: Column | None = None


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null value, including rows tied with the current row."""
    return SlicedWindowFunction(
        local=lambda window: F.sum(value).over(window),
        summary=lambda sort_key: F.sum(value),
        carry=lambda total, window: F.sum(total).over(window)
        - F.when(_is_boundary_slice(), 0).otherwise(total),
        merge=lambda local, carry: F.when(_is_boundary_slice(), 0).otherwise(local)
        + F.coalesce(carry, F.lit(0)),
    )


def dense_rank() -> SlicedWindowFunction:
    """Return the dense rank: one plus the number of distinct preceding sort keys."""
    return SlicedWindowFunction(
        local=lambda window: F.dense_rank().over(window).cast("long"),
        summary=F.count_distinct,
        carry=lambda count, window: F.sum(count).over(window) - count,
        merge=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def tied_rows() -> SlicedWindowFunction:
    """Return the number of rows with the current row's sort key, including the row itself."""
    return SlicedWindowFunction(
        local=lambda window: F.count("*").over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        ),
        summary=lambda sort_key: F.count("*"),
        carry=lambda count, window: count,
        merge=lambda local, carry: F.when(_is_boundary_slice(), carry).otherwise(local),
    )


def previous_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value before the current row. Tied rows may or may not be considered."""
    return SlicedWindowFunction(
        local=lambda window: _previous_non_null_over(value, window),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=_previous_non_null_over,
        merge=F.coalesce,
        contributes=value.isNotNull(),
    )


def next_value(value: Column) -> SlicedWindowFunction:
    """Return the next row's value, like ``lead``. That value must not be null, and the order must have no ties."""
    return SlicedWindowFunction(
        local=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda first, window: _previous_non_null_over(
            first, window.orderBy(F.desc(SLICE_COLUMN))
        ),
        merge=F.coalesce,
    )


def _previous_non_null_over(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _is_boundary_slice() -> Column:
    """Match odd-numbered slices. Their rows share one sort key, so they can be salted across tasks."""
    return F.col(SLICE_COLUMN) % 2 != 0


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order_by``, with hot groups split into slices.

    Slice boundaries are sampled from ``source``, a DataFrame or a list of DataFrames to union. They apply to
    any DataFrame with the same key and sort columns, so sample the cheapest one that has a similar
    distribution. Only ``running_sum`` supports null sort keys; they sort first.

    Example::

        accounts = OrderedGroups(payments, ["worker_id"], ["paid_at"])
        ledger = accounts.annotate(payments, balance=running_sum(F.col("bonus_amount")))
    """

    def __init__(
        self, source: DataFrame | list[DataFrame], keys: list[str], order_by: list[str]
    ):
        dfs = [
            df.select(*keys, *order_by)
            for df in (source if isinstance(source, list) else [source])
        ]
        self._keys = keys
        self._order = order_by
        # A plain column is compared and aggregated several times faster than a struct.
        self._position = (
            F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
        )
        self._hot = find_hot_keys(union_by_name(dfs), keys)
        self._cuts, self._most_cuts = None, 0
        if self._hot:
            # Collect the boundaries once so that they stay the same across later stages and retries.
            sampled = self._sample_cuts(dfs)
            if boundaries := sampled.toArrow():
                self._cuts = sampled.sparkSession.createDataFrame(
                    boundaries, sampled.schema
                )
                self._most_cuts = max(map(len, boundaries[_BOUNDARIES_COLUMN]))

    @property
    def is_sliced(self) -> bool:
        return self._cuts is not None

    @property
    def is_hot(self) -> Column:
        """A predicate matching the rows of hot groups."""
        return self._hot.match

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, a slice id that increases with the sort key in hot groups and is 0 elsewhere.

        The id is twice the number of boundaries below the row, plus one if it is on a boundary. That number
        comes from a binary search with one projection per step, which keeps it within Spark's codegen.
        """
        if SLICE_COLUMN in df.columns:
            return df
        num_below = F.col(SLICE_COLUMN)
        search_df = join_hot_key_summary(df, self._cuts, self._keys).withColumn(
            SLICE_COLUMN, F.lit(0)
        )
        for step in (
            2**power for power in reversed(range(self._most_cuts.bit_length()))
        ):
            is_above_boundary = self._position > F.get(
                _BOUNDARIES_COLUMN, num_below + (step - 1)
            )
            search_df = search_df.withColumn(
                SLICE_COLUMN, num_below + F.when(is_above_boundary, step).otherwise(0)
            )
        slice_id = (
            F.when(F.col(_BOUNDARIES_COLUMN).isNull(), 0)
            .when(self._position.isNull(), _NULL_SLICE)
            .when(
                self._position == F.get(_BOUNDARIES_COLUMN, num_below),
                2 * num_below + 1,
            )
            .otherwise(2 * num_below)
        )
        return search_df.withColumn(SLICE_COLUMN, slice_id).drop(_BOUNDARIES_COLUMN)

    def annotate(self, df: DataFrame, **functions: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function.

        The result keeps the slice and salt columns so that a subsequent call reuses the same shuffle. Select
        the columns you need before passing it to another ``OrderedGroups``.
        """
        if not self.is_sliced:
            return self._windowed(df, self._keys, functions)
        sliced = self.with_slices(df)
        salted = sliced if _SALT_COLUMN in df.columns else self._spread(sliced)
        windowed = self._windowed(
            salted, [*self._keys, SLICE_COLUMN, _SALT_COLUMN], functions
        )
        carries = {f"_carry_{name}": func for name, func in functions.items()}
        merged_cols = {
            name: func.merge(F.col(name), F.col(f"_carry_{name}"))
            for name, func in functions.items()
        }
        with_carries = join_hot_key_summary(
            windowed, self.carries(sliced, **carries), [*self._keys, SLICE_COLUMN]
        )
        return with_carries.withColumns(merged_cols).drop(*carries)

    def annotate_and_join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str,
        **functions: SlicedWindowFunction,
    ) -> DataFrame:
        """Add one column per window function, then join a lookup with unique keys, shuffling ``df`` once.

        Non-hot groups are already partitioned by the join key. Hot groups use a broadcast join, bounded by
        the cap on hot keys. Their rows are materialized because they are also needed to compute the carries.
        """
        if not self.is_sliced:
            return self.annotate(df, **functions).join(lookup, self._keys, how)
        is_hot = self.is_hot
        non_hot_df = self._windowed(df.filter(~is_hot), self._keys, functions).join(
            lookup, self._keys, how
        )
        hot_df = self.annotate(materialize(df.filter(is_hot)), **functions).drop(
            SLICE_COLUMN, _SALT_COLUMN
        )
        return non_hot_df.unionByName(
            hot_df.join(F.broadcast(lookup.filter(is_hot)), self._keys, how)
        )

    def carries(
        self, sliced: DataFrame, **functions: SlicedWindowFunction
    ) -> DataFrame:
        """Compute each function's carry from the output of ``with_slices``, as one row per hot group and slice."""
        hot_df = sliced.filter(self._hot.match)
        if all(func.contributes is not None for func in functions.values()):
            hot_df = hot_df.filter(
                reduce(or_, (func.contributes for func in functions.values()))
            )
        summaries = hot_df.groupBy(*self._keys, SLICE_COLUMN).agg(
            *(
                func.summary(self._position).alias(name)
                for name, func in functions.items()
            )
        )
        slice_ids = F.explode(
            F.sequence(F.lit(_NULL_SLICE), 2 * F.size(_BOUNDARIES_COLUMN))
        ).alias(SLICE_COLUMN)
        slices = join_hot_key_summary(
            self._cuts.select(*self._keys, slice_ids),
            summaries,
            [*self._keys, SLICE_COLUMN],
        )
        slice_window = Window.partitionBy(self._keys).orderBy(SLICE_COLUMN)
        return slices.withColumns(
            {
                name: func.carry(F.col(name), slice_window)
                for name, func in functions.items()
            }
        )

    def _spread(self, sliced: DataFrame) -> DataFrame:
        """Repartition by slice, salting the rows that fall on a boundary.

        The partition count is explicit. Rows of one key compress so well that AQE, which coalesces by size
        in bytes, would otherwise merge their slices back into a few tasks.
        """
        salted = sliced.withColumn(
            _SALT_COLUMN,
            F.when(_is_boundary_slice(), F.spark_partition_id()).otherwise(0),
        )
        return salted.repartition(
            get_shuffle_partitions(sliced), *self._keys, SLICE_COLUMN, _SALT_COLUMN
        )

    def _windowed(
        self,
        df: DataFrame,
        partition_by: list[str],
        functions: dict[str, SlicedWindowFunction],
    ) -> DataFrame:
        window = Window.partitionBy(partition_by).orderBy(self._order)
        return df.withColumns(
            {name: func.local(window) for name, func in functions.items()}
        )

    def _sample_cuts(self, dfs: list[DataFrame]) -> DataFrame:
        """Sample ascending, evenly spaced slice boundaries per hot group, up to ``MAX_BOUNDARIES`` in total."""
        rows_per_slice = max(
            get_max_group_rows(dfs[0]), 2 * self._hot.total // MAX_BOUNDARIES
        )
        samples_per_slice = min(SAMPLES_PER_GROUP, rows_per_slice)
        # Sample before the union so that the sort columns are computed only for the sampled rows.
        sample = union_by_name(
            df.sample(samples_per_slice / rows_per_slice, SAMPLE_SEED) for df in dfs
        )
        row_number = F.row_number().over(
            Window.partitionBy(self._keys).orderBy(self._order)
        )
        numbered = sample.filter(self._hot.match).withColumn("_number", row_number)
        boundary_rows = numbered.filter(
            F.col("_number") % samples_per_slice == 0
        ).limit(MAX_BOUNDARIES)
        boundaries = F.sort_array(F.collect_set(self._position))
        return boundary_rows.groupBy(self._keys).agg(
            boundaries.alias(_BOUNDARIES_COLUMN)
        )

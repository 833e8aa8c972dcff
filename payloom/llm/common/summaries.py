"""Per-key aggregates, computed with map-side partial aggregation and joined back with salting to avoid skew."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.operators.sizes import get_max_group_rows
from payloom.operators.skew import MAX_HOT_KEYS, HotKeyStats, salted_join
from payloom.runtime.scratch import materialize_with_metrics

ROW_COUNT_COLUMN = "group_rows"


@dataclass(frozen=True)
class Summary:
    """A materialized aggregate table with one row per key.

    Attributes:
        table: The keys, their aggregates, and each key's input row count in ``ROW_COUNT_COLUMN``.
        groups: The number of keys.
        hot: The hot keys, whose row counts exceed the per-task limit.
    """

    table: DataFrame
    groups: int
    hot: HotKeyStats

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the aggregates back to the input rows, salting hot keys."""
        return salted_join(df, self.table.drop(ROW_COUNT_COLUMN), self.hot, how)

    def with_table(self, table: DataFrame) -> "Summary":
        """Return a copy with a different aggregate table, covering the same keys or a subset of them."""
        return replace(self, table=table)


def summarize(
    df: DataFrame,
    keys: list[str],
    having: Column | None = None,
    weight: str | None = None,
    **aggregates: Column
) -> Summary:
    """Aggregate rows by non-null keys and keep the groups that satisfy ``having``.

    For pre-aggregated input, ``weight`` names the column with the number of source rows each row represents.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregated_df = df.groupBy(keys).agg(
        (F.sum(weight) if weight else F.count("*")).alias(ROW_COUNT_COLUMN), *agg_exprs
    )
    table, metrics = materialize_with_metrics(
        aggregated_df if having is None else aggregated_df.filter(having),
        groups=F.count("*"),
        largest=F.max(ROW_COUNT_COLUMN),
    )
    hot_key_counts = {}
    if metrics.groups and metrics.largest > get_max_group_rows(df):
        hot_keys_df = (
            table.filter(F.col(ROW_COUNT_COLUMN) > get_max_group_rows(df))
            .orderBy(F.desc(ROW_COUNT_COLUMN))
            .limit(MAX_HOT_KEYS)
        )
        hot_key_counts = dict(
            hot_keys_df.select(F.xxhash64(*keys), ROW_COUNT_COLUMN).collect()
        )
    return Summary(table, metrics.groups, HotKeyStats(keys, hot_key_counts))

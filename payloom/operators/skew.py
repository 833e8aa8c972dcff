"""Skew-tolerant joins and group aggregates that stay parallel when a few keys hold most of the rows.

Hot keys are detected by sampling the key columns. The sample affects only partitioning: every row is
processed, and results are the same regardless of which keys are detected.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.operators.sizes import (
    get_max_group_rows,
    hint_hash_join_if_fits,
    fits_in_one_task,
    prefilter_lookup,
    will_be_broadcast,
)

SAMPLES_PER_GROUP = 20
SAMPLE_SEED = 1

# Only the most frequent keys are split. Any other key holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4096
MAX_LISTED_IDS = 1000

_SALT = "_salt"


@dataclass(frozen=True)
class HotKeyStats:
    """Estimated row counts for up to ``MAX_HOT_KEYS`` key hashes. Falsy if there are no hot keys."""

    keys: list[str]
    rows_by_hash: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.rows_by_hash)

    @property
    def largest(self) -> int:
        """The estimated row count of the hottest key."""
        return max(self.rows_by_hash.values())

    @property
    def total(self) -> int:
        """The estimated total row count of all hot keys."""
        return sum(self.rows_by_hash.values())

    @property
    def match(self) -> Column:
        """A predicate matching the rows that have a hot key."""
        key_cols = ", ".join(f"`{key}`" for key in self.keys)
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.rows_by_hash)
        return F.expr(f"xxhash64({key_cols}) IN ({hashes})")


def find_hot_keys(df: DataFrame, keys: list[str]) -> HotKeyStats:
    """Find the keys with more rows than one task should process. Small inputs are not scanned."""
    if fits_in_one_task(df):
        return HotKeyStats(keys, {})
    max_rows = get_max_group_rows(df)
    min_samples = min(SAMPLES_PER_GROUP, max_rows)
    sample = df.select(keys).sample(min_samples / max_rows, SAMPLE_SEED)
    counts = (
        sample.groupBy(F.xxhash64(*keys)).count().filter(F.col("count") >= min_samples)
    )
    top_counts = counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    return HotKeyStats(
        keys,
        {key_hash: count * max_rows // min_samples for key_hash, count in top_counts},
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a table with one row per key. ``how`` is inner, left, left_semi or left_anti.

    Spark broadcasts the lookup table if it is within the broadcast threshold. Otherwise, hot keys are
    salted across tasks and their lookup rows are replicated per salt. The join keys must have the same
    names and types on both sides. If ``facts`` is expensive to compute, pass a cheaper DataFrame with a
    similar key distribution as ``like``, to be sampled for hot keys instead.
    """
    sample_source = facts if like is None else like
    lookup = prefilter_lookup(lookup, facts, keys)
    if fits_in_one_task(sample_source) or will_be_broadcast(lookup):
        return facts.join(lookup, keys, how)
    return salted_join(
        facts, hint_hash_join_if_fits(lookup), find_hot_keys(sample_source, keys), how
    )


def filter_by_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is in ``ids``, a single-column DataFrame of distinct integers.

    The filter is pushed down to the scan, as an IN list for a few ids and as a range otherwise. If the table
    is clustered by id, only the row groups and pages that may contain them are read.
    """
    (key,) = ids.columns
    id_values = [value for (value,) in ids.take(MAX_LISTED_IDS + 1)]
    if len(id_values) <= MAX_LISTED_IDS:
        literals = ", ".join(f"{value}L" for value in id_values)
        return table.filter(f"`{key}` IN ({literals})" if id_values else "false")
    in_range = F.col(key).between(*ids.agg(F.min(key), F.max(key)).first())
    return lookup_join(table.filter(in_range), ids, [key], "left_semi")


def salted_join(
    facts: DataFrame, lookup: DataFrame, hot_keys: HotKeyStats, how: str = "inner"
) -> DataFrame:
    """Join as in ``lookup_join``, salting the hot keys supplied by the caller."""
    if not hot_keys:
        return facts.join(lookup, hot_keys.keys, how)
    num_salts = min(
        MAX_SALTS, 2 * math.ceil(hot_keys.largest / get_max_group_rows(facts))
    )
    # Salting by partition id also separates identical rows and, unlike a random salt, is stable across task retries.
    salted = facts.withColumn(
        _SALT, F.when(hot_keys.match, F.spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = F.when(hot_keys.match, num_salts - 1).otherwise(0)
    replicated = lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))
    return salted.join(replicated, [*hot_keys.keys, _SALT], how).drop(_SALT)


def with_group_aggregates(
    df: DataFrame, keys: list[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, using a single shuffle.

    Non-hot groups use a window. Hot groups are salted across tasks and get their values from a partial
    aggregation.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        window = Window.partitionBy(keys)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    hot_aggregates = (expr.alias(f"_hot_{name}") for name, expr in aggregates.items())
    summary = df.filter(hot_keys.match).groupBy(keys).agg(*hot_aggregates)
    window = Window.partitionBy(*keys, _SALT)
    agg_cols = {
        name: F.when(hot_keys.match, F.col(f"_hot_{name}")).otherwise(expr.over(window))
        for name, expr in aggregates.items()
    }
    salted = df.withColumn(
        _SALT, F.when(hot_keys.match, F.spark_partition_id()).otherwise(0)
    )
    return (
        join_hot_key_summary(salted, summary, keys)
        .withColumns(agg_cols)
        .select(*df.columns, *aggregates)
    )


def join_hot_key_summary(
    df: DataFrame, summary: DataFrame, keys: list[str]
) -> DataFrame:
    """Left-join a summary of hot keys using null-safe equality.

    The summary is broadcast, so it must have one row per hot key or per hot key slice; both counts are capped.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    joined = df.join(
        F.broadcast(summary.withColumnsRenamed(key_aliases)), join_condition, "left"
    )
    return joined.drop(*key_aliases.values())

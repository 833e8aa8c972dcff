"""Group rows that share a key into bounded-size tiles for pairwise comparison.

A tile is one row with two arrays, ``left`` and ``right``, for a task to compare. A non-skewed key produces one
tile. A hot key's rows are hash-partitioned into slices of about ``tile_rows``, with one tile per pair of slices.
Every pair of rows is therefore compared exactly once, no task receives an entire hot key, and individual pairs
are never materialized as rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.llm.common.summaries import ROW_COUNT_COLUMN, summarize


def build_cross_join_tiles(df: DataFrame, key: str, tile_rows: int) -> DataFrame:
    """Build tiles covering every (``left``, ``right``) pair per key. Each input row sets exactly one of the two."""
    is_left = F.col("left").isNotNull()
    with_counts_df = _with_slice_counts(
        df, key, tile_rows, lefts=is_left, rights=~is_left
    )
    opposite_slice_count = F.when(is_left, F.col("rights")).otherwise(F.col("lefts"))
    replicated_df = with_counts_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), opposite_slice_count - 1))
    )
    assigned_df = replicated_df.select(
        key,
        F.when(is_left, _slice_id("left", "lefts"))
        .otherwise(F.col("other"))
        .alias("left_slice"),
        F.when(is_left, F.col("other"))
        .otherwise(_slice_id("right", "rights"))
        .alias("right_slice"),
        "left",
        "right",
    )
    return _collect_tiles(assigned_df, key).filter(
        (F.size("left") > 0) & (F.size("right") > 0)
    )


def build_self_join_tiles(df: DataFrame, key: str, tile_rows: int) -> DataFrame:
    """Build tiles covering every pair of ``member`` values per key.

    In a ``diagonal`` tile, the members of ``left`` are compared with each other and ``right`` is empty.
    """
    with_counts_df = _with_slice_counts(df, key, tile_rows, slices=F.lit(True))
    sliced_df = with_counts_df.withColumn("own", _slice_id("member", "slices"))
    replicated_df = sliced_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    assigned_df = replicated_df.select(
        key,
        F.least("own", "other").alias("left_slice"),
        F.greatest("own", "other").alias("right_slice"),
        F.when(F.col("own") <= F.col("other"), F.col("member")).alias("left"),
        F.when(F.col("own") > F.col("other"), F.col("member")).alias("right"),
    )
    return _collect_tiles(assigned_df, key).withColumn(
        "diagonal", F.col("left_slice") == F.col("right_slice")
    )


def _with_slice_counts(
    df: DataFrame, key: str, tile_rows: int, **predicates: Column
) -> DataFrame:
    counts = {
        name: F.greatest(F.ceil(F.count_if(pred) / tile_rows), F.lit(1))
        for name, pred in predicates.items()
    }
    hot_key_summary = summarize(
        df, [key], having=F.col(ROW_COUNT_COLUMN) > tile_rows, **counts
    )
    if not hot_key_summary.groups:
        return df.withColumns(dict.fromkeys(predicates, F.lit(1)))
    return hot_key_summary.join(df, "left").fillna(1, list(predicates))


def _slice_id(value_column: str, slice_count_column: str) -> Column:
    return F.pmod(F.xxhash64(value_column), F.col(slice_count_column))


def _collect_tiles(assigned_df: DataFrame, key: str) -> DataFrame:
    """Aggregate rows into tiles. Repartition first, since a map-side ``collect_list`` would not shrink the shuffle."""
    tile_keys = [key, "left_slice", "right_slice"]
    agg_exprs = (F.collect_list(side).alias(side) for side in ("left", "right"))
    return assigned_df.repartition(*tile_keys).groupBy(tile_keys).agg(*agg_exprs)

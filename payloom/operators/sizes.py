"""Size-based plan selection. Sizes come from file listings and Parquet footers, so no Spark job is triggered."""

from functools import lru_cache
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.runtime.filesystem import FileSystem, path_from_uri
from payloom.runtime.scratch import materialize

MAX_GROUP_ROWS_CONF = "spark.payloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

# Inputs above either limit (bytes per allowed row, file count) are treated as large without reading footers.
_BYTES_PER_ROW = 32
_MAX_FOOTERS = 64
# Prefiltering adds a scan of the facts, which pays off only if the lookup table is this many times larger.
_PREFILTER_RATIO = 10
_SMALL_BYTES_PER_CORE = 4 << 20


def get_max_group_rows(df: DataFrame) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial shuffle partition count, before AQE coalesces small partitions."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def fits_in_one_task(df: DataFrame) -> bool:
    """Return whether a single task could process all of the DataFrame's source rows.

    Size in bytes is not enough to tell, since Parquet compresses millions of rows of one key to a few kilobytes.
    """
    max_rows = get_max_group_rows(df)
    size = input_bytes(df)
    if size > max_rows * _BYTES_PER_ROW:
        return False
    files = tuple(sorted(uri for uri in df.inputFiles() if uri.endswith(".parquet")))
    return (
        len(files) <= _MAX_FOOTERS
        and _count_parquet_rows(df.sparkSession, files, size) <= max_rows
    )


def will_be_broadcast(df: DataFrame) -> bool:
    """Whether Spark's own estimate of the frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(df) <= _get_broadcast_threshold(df)


def hint_hash_join_if_fits(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``lookup`` as the build side, to avoid sorting the larger side.

    The hint is added only if each partition is within the broadcast threshold. Keys must be unique so that
    the partitions are evenly sized.
    """
    fits = _estimated_bytes(lookup) <= _get_broadcast_threshold(
        lookup
    ) * get_shuffle_partitions(lookup)
    return lookup.hint("shuffle_hash") if fits else lookup


def prefilter_lookup(lookup: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Filter a large lookup table to the keys of a small fact table, before an outer, semi or anti join.

    Those joins cannot broadcast the facts, so Spark would shuffle the whole lookup for one small batch. A
    semi join from the lookup to the facts can broadcast them. For other sizes, the lookup is returned unchanged.
    """
    if fits_in_one_task(lookup) or input_bytes(lookup) < _PREFILTER_RATIO * input_bytes(
        facts
    ):
        return lookup
    fact_keys = facts.select(keys).distinct()
    return (
        lookup.join(fact_keys, keys, "left_semi")
        if will_be_broadcast(fact_keys)
        else lookup
    )


def split_affected_rows(
    table: DataFrame, changes: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into the rows that ``changes`` may affect and the rest, which can skip the merge shuffle.

    If ``prefilter_lookup`` does not apply to these input sizes, all rows are treated as affected.
    """
    affected = prefilter_lookup(table, changes, keys)
    if affected is table:
        return table, table.filter(F.lit(False))
    return affected, table.join(changes.select(keys).distinct(), keys, "left_anti")


def materialize_for_stats(summary: DataFrame) -> DataFrame:
    """Materialize a summary of a large input so that Spark has accurate size statistics for join planning.

    If the summary is small, it is broadcast and the other side is never shuffled.
    """
    return summary if fits_in_one_task(summary) else materialize(summary)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input, which may be a single row group, to parallelize expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores) if input_bytes(df) < cores * _SMALL_BYTES_PER_CORE else df
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the DataFrame's sources, in bytes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


@lru_cache(maxsize=256)
def _count_parquet_rows(spark: SparkSession, files: tuple[str, ...], size: int) -> int:
    """Sum the footer row counts. ``size`` is only part of the cache key, so that rewritten files are recounted."""
    roots = {urlsplit(uri)[:2]: path_from_uri(uri) for uri in files}
    filesystems = {root: FileSystem(spark, path) for root, path in roots.items()}
    return sum(
        filesystems[urlsplit(uri)[:2]].parquet_rows(path_from_uri(uri)) for uri in files
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()

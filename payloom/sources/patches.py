"""Merge-on-read patches (upserts and tombstones) for tables keyed by their first column.

A stream writes one small patch per micro-batch instead of rewriting every affected file. Reads require
an extra join until the patches are compacted into the base table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payloom.runtime.filesystem import literal_glob


def build_patch(keys_df: DataFrame, upserts_df: DataFrame, version: int) -> DataFrame:
    """Build a patch with each ``key``, its new ``row`` (null for a delete) and the patch ``version``."""
    keyed_df = upserts_df.select(upserts_df[0].alias("key"), F.struct("*").alias("row"))
    return (
        keys_df.toDF("key")
        .join(keyed_df, "key", "left")
        .withColumn("version", F.lit(version).cast("long"))
    )


def merge_patches(base_df: DataFrame, patch_paths: Sequence[str]) -> DataFrame:
    """Merge patches into one, keeping the latest version of each key."""
    row_schema = base_df.schema.toNullable()
    schema = (
        StructType()
        .add("key", row_schema[0].dataType)
        .add("row", row_schema)
        .add("version", "long")
    )
    by_key = (
        base_df.sparkSession.read.schema(schema)
        .parquet(*map(literal_glob, patch_paths))
        .groupBy("key")
    )
    return by_key.agg(
        F.max_by("row", "version").alias("row"), F.max("version").alias("version")
    )


def read_patched(base_df: DataFrame, patch_paths: Sequence[str]) -> DataFrame:
    """Return the base table with the patches applied."""
    patch_df = merge_patches(base_df, patch_paths)
    key = base_df.columns[0]
    unchanged_df = base_df.join(
        patch_df.select(F.col("key").alias(key)), key, "left_anti"
    )
    return unchanged_df.unionByName(
        patch_df.filter(F.col("row").isNotNull()).select("row.*")
    )

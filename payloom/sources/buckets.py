"""Parquet datasets bucketed by their first column, so joins and aggregations on it avoid a shuffle.

Spark stores bucketing metadata in the catalog, not in the files. Each folder is therefore registered as
a uniquely named external table, which is dropped as soon as it has been written or opened.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payloom.operators.skew import find_hot_keys
from payloom.runtime.filesystem import literal_glob


def fills_buckets_evenly(df: DataFrame, num_buckets: int) -> bool:
    """Check that no hot key exceeds the average bucket size, since each bucket is read by a single task."""
    hot_keys = find_hot_keys(df, df.columns[:1])
    return not hot_keys or hot_keys.largest * num_buckets <= df.count()


def write_bucketed(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write the DataFrame to a new folder with one sorted file per bucket."""
    key = df.columns[0]
    repartitioned_df = df.repartition(num_buckets, key)
    # Disable globbing: Spark reopens the folder after writing and would treat brackets in the path as a glob.
    writer = (
        repartitioned_df.write.option("__globPaths__", False)
        .bucketBy(num_buckets, key)
        .sortBy(key)
    )
    with _temporary_table_name(df.sparkSession) as name:
        writer.saveAsTable(name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession, schema: StructType, path: str, num_buckets: int
) -> DataFrame:
    """Read a folder written by ``write_bucketed``."""
    bucket_spec = f"CLUSTERED BY ({schema.names[0]}) INTO {num_buckets} BUCKETS"
    columns = schema.toNullable().toDDL()
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {bucket_spec} LOCATION ?",
            [literal_glob(path)],
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files intact."""
    name = f"payloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

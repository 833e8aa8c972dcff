"""Read inputs from a data folder, where each is a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from payloom.runtime.filesystem import FileSystem, literal_glob
from payloom.runtime.scratch import new_scratch_path
from payloom.schema import INPUT_SCHEMAS, PAY_TABLES, Table
from payloom.sources.store import FileSet, Snapshot, Store

DEFAULT_BYTES_PER_BATCH = 64 << 30


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input dataset with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        literal_glob(f"{data_dir}/{name}.parquet")
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    """Read the raw, unvalidated records for each pay table."""
    return {table: read_input(spark, data_dir, table.raw_name) for table in PAY_TABLES}


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input dataset as a file stream, processing any backlog in size-limited micro-batches."""
    path = f"{data_dir}/{name}.parquet"
    # The file source requires a folder or a glob, so pass a single file as a glob matching only that file.
    is_file = FileSystem(spark, path).is_file(path)
    source = (
        f"{literal_glob(data_dir)}/{{{name}.parquet}}"
        if is_file
        else literal_glob(path)
    )
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(source)


def open_tables(spark: SparkSession, location: str) -> Snapshot:
    """Return a snapshot of the pay tables at ``location``, which may be a store or a data folder."""
    store = Store(spark, location)
    snapshot = store.snapshot()
    if snapshot.version:
        return snapshot
    paths = {table: f"{store.location}/{table.folder}.parquet" for table in PAY_TABLES}
    tables = {
        table.name: FileSet(spark, table.schema, (path,))
        for table, path in paths.items()
    }
    return Snapshot(spark, tables)


def open_store(spark: SparkSession, store_dir: str | None = None) -> Store:
    """Open the store at ``store_dir``, defaulting to a new store in the shared folder."""
    return Store(spark, store_dir or new_scratch_path(spark, "store"))


def writable_copy(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tables: tuple[Table, ...] = PAY_TABLES,
) -> Store:
    """Open a store and, if it is new, initialize it as a shallow clone of the tables in ``data_dir``.

    The clone references the source files instead of copying them. Changes are written to new files and
    never modify the source, but the source must remain available while the store is in use.
    """
    store = open_store(spark, store_dir)
    with store.edit() as draft:
        if draft.version == 1:
            source = open_tables(spark, data_dir)
            filesystem = FileSystem(spark, data_dir)
            for table in tables:
                files = source.tables.get(table.name)
                if files and (source.version or filesystem.exists(files.paths[0])):
                    draft.put(table.name, files)
    return store

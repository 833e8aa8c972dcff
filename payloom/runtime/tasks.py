"""Utilities for running NumPy code on executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import payloom
from payloom.runtime.filesystem import TemporaryFolder
from payloom.runtime.scratch import get_shared_folder

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, Any]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_batches(
    frame: DataFrame,
    function: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields batches as dicts of column name to array or list."""
    distribute_package(frame.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in function(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(process_partition, schema)


def distribute_package(spark: SparkSession) -> None:
    """Ship the payloom package to the executors, unless it runs from a zip already submitted with the job."""
    context = spark.sparkContext
    package_dir = Path(payloom.__file__).parent
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    path = folder.qualify(f"{folder.path}/payloom-sources.zip")
    folder.create(path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_package.add(context)

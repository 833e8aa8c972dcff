"""Materialize intermediate results to shared storage so they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from payloom.runtime.filesystem import TemporaryFolder, literal_glob

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all cluster nodes. It must be configured unless running in local mode."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="payloom-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for use when no output path was specified."""
    location = f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    logger.info("No place was named for the %s, so %s is used", purpose, location)
    return location


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in the shared folder and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics. The files are kept until the
    enclosing ``scratch_scope`` exits or, without one, until the application ends.
    """
    spark = frame.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    path = f"{folder.path}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(literal_glob(path))


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Return the materialized DataFrame and its metrics, observed during the write to avoid an extra job."""
    observation = Observation()
    df = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return df, Row(**observation.get)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running jobs don't accumulate temporary files."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield

"""Input features and result type shared by the per-worker models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.dates import valid_time
from payloom.plans.reports.earnings import latest_titles
from payloom.runtime.scratch import materialize

HOLD_OUT_ONE_IN = 5


@dataclass(frozen=True)
class ModelRun:
    """A model's predictions and a single row of holdout metrics for the model and its baseline."""

    predictions: DataFrame
    scores: DataFrame


def build_worker_profiles(worker: DataFrame, title: DataFrame) -> DataFrame:
    """Materialize one row per worker with their latest title, joining year and ``held_out`` flag."""
    with_titles = worker.join(latest_titles(title), "worker_id", "left")
    return materialize(
        with_titles.select(
            "worker_id",
            (F.col("worker_id") % HOLD_OUT_ONE_IN == 0).alias("held_out"),
            "salary",
            "department",
            F.year(valid_time("joining_date")).alias("joining_year"),
            "title",
            "title_since",
        )
    )

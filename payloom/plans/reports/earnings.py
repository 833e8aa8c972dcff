"""Per-worker aggregates shared by the reports.

Bonuses and titles are aggregated before they are joined to ``worker``. Map-side aggregation reduces skewed
keys such as pooled accounts, and no join multiplies a worker's titles by their bonuses.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.dates import epoch_seconds, valid_time
from payloom.functions.money import coalesce_zero
from payloom.operators.skew import lookup_join
from payloom.runtime.scratch import materialize
from payloom.schema import DEFAULT_TITLE


def get_referenced_worker_ids(child_df: DataFrame) -> DataFrame:
    """Return the distinct ``worker_id`` values referenced by a bonus or title table."""
    return child_df.select(F.col("worker_ref_id").alias("worker_id")).distinct()


def find_worker_references(child_df: DataFrame, worker_ids: DataFrame) -> DataFrame:
    """Return ``worker_ref_id`` for each bonus or title row matching ``worker_ids``, which must be distinct."""
    join_keys = ["worker_ref_id"]
    return lookup_join(
        child_df.select(join_keys), worker_ids.toDF(*join_keys), join_keys, "left_semi"
    )


def count_rows_per_worker(child_df: DataFrame, count_column: str) -> DataFrame:
    """Count the rows of a bonus or title table per ``worker_id``, as ``count_column``."""
    return child_df.groupBy(F.col("worker_ref_id").alias("worker_id")).agg(
        F.count("*").alias(count_column)
    )


def bonus_totals(bonus: DataFrame) -> DataFrame:
    """Return ``total_bonus`` and ``bonus_count`` for each ``worker_id`` that has a bonus row."""
    return bonus.groupBy(F.col("worker_ref_id").alias("worker_id")).agg(
        F.sum("bonus_amount").alias("total_bonus"), F.count("*").alias("bonus_count")
    )


def preaggregate_bonuses(bonus: DataFrame) -> DataFrame:
    """Materialize per-worker totals to reuse in place of the bonus table in reports that only need sums."""
    return materialize(
        bonus.groupBy("worker_ref_id").agg(F.sum("bonus_amount").alias("bonus_amount"))
    )


def with_earnings(worker: DataFrame, bonus: DataFrame) -> DataFrame:
    """Add ``total_bonus``, ``bonus_count`` and ``total_earnings`` to each worker; missing bonuses count as 0."""
    joined = worker.join(bonus_totals(bonus), "worker_id", "left")
    filled = joined.withColumns(
        {name: coalesce_zero(name) for name in ("total_bonus", "bonus_count")}
    )
    return filled.withColumn("total_earnings", F.col("salary") + F.col("total_bonus"))


def with_titles(worker: DataFrame, title: DataFrame) -> DataFrame:
    """Return one row per worker and distinct ``title``, with its row count as ``title_rows``.

    Workers without a title get the default title.
    """
    title_counts = title.groupBy(
        F.col("worker_ref_id").alias("worker_id"), "worker_title"
    ).count()
    return worker.join(title_counts, "worker_id", "left").select(
        *worker.columns,
        F.coalesce("worker_title", F.lit(DEFAULT_TITLE)).alias("title"),
        F.coalesce("count", F.lit(1)).alias("title_rows"),
        F.col("worker_title").isNull().cast("int").alias("is_title_defaulted"),
    )


def latest_titles(title: DataFrame) -> DataFrame:
    """Return the ``title`` with the latest valid date per ``worker_id``, and that date as ``title_since``.

    Rows without a valid date count as oldest and leave ``title_since`` null. Ties go to the title that sorts
    first.
    """
    titles_with_age = title.withColumn(
        "age", -epoch_seconds(valid_time("affected_from"))
    )
    is_undated = F.col("age").isNull()
    sort_key = F.struct(
        is_undated.alias("is_undated"),
        "age",
        F.col("worker_title").alias("title"),
        F.when(~is_undated, F.col("affected_from")).alias("title_since"),
    )
    latest = titles_with_age.groupBy(F.col("worker_ref_id").alias("worker_id")).agg(
        F.min(sort_key).alias("latest")
    )
    return latest.select("worker_id", "latest.title", "latest.title_since")

"""Directory reports that list workers with their titles and earnings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.text import full_name, matches_wildcard
from payloom.operators.skew import lookup_join
from payloom.plans.reports.earnings import (
    latest_titles,
    get_referenced_worker_ids,
    with_earnings,
    with_titles,
)
from payloom.schema import DEFAULT_TITLE


def employee_directory(
    worker: DataFrame, bonus: DataFrame, title: DataFrame
) -> DataFrame:
    """Return one row per worker and distinct title, sorted by id and title.

    Bonuses count once per title row: a title stored twice doubles that row's ``total_bonus`` and
    ``bonus_count``. ``current_title_directory`` counts them once.
    """
    return _directory_rows(worker, bonus, title).orderBy("worker_id", "title")


def earnings_leaderboard(
    worker: DataFrame, bonus: DataFrame, title: DataFrame
) -> DataFrame:
    """Return all directory rows, highest earnings first."""
    earnings = _directory_rows(worker, bonus, title).select(
        "worker_id",
        "full_name",
        "department",
        "title",
        "salary",
        "total_bonus",
        "total_earnings",
    )
    return earnings.orderBy(F.desc("total_earnings"), "worker_id", "title")


def _directory_rows(worker: DataFrame, bonus: DataFrame, title: DataFrame) -> DataFrame:
    total_bonus = F.col("total_bonus") * F.col("title_rows")
    return with_titles(with_earnings(worker, bonus), title).select(
        "worker_id",
        full_name().alias("full_name"),
        "first_name",
        "last_name",
        "department",
        "title",
        "salary",
        total_bonus.alias("total_bonus"),
        (F.col("salary") + total_bonus).alias("total_earnings"),
        "joining_date",
        "is_title_defaulted",
        (F.col("bonus_count") * F.col("title_rows")).alias("bonus_count"),
    )


def current_title_directory(
    worker: DataFrame, bonus: DataFrame, title: DataFrame
) -> DataFrame:
    """Return exactly one row per worker, with the latest title and each bonus counted once."""
    joined = with_earnings(worker, bonus).join(
        latest_titles(title), "worker_id", "left"
    )
    return joined.select(
        "worker_id",
        "department",
        F.coalesce("title", F.lit(DEFAULT_TITLE)).alias("title"),
        "title_since",
        F.col("title").isNull().cast("int").alias("is_title_defaulted"),
        "total_bonus",
        "total_earnings",
    )


def title_assignments(worker: DataFrame, title: DataFrame) -> DataFrame:
    """Return each title row of a known worker, plus a null-title row for each worker without a title."""
    names = worker.select("worker_id", full_name().alias("full_name"))
    assignments = title.select(
        F.col("worker_ref_id").alias("worker_id"), "worker_title"
    )
    # A left join from worker cannot split the title rows of a skewed key; an anti join plus an inner join can.
    unmatched = names.join(get_referenced_worker_ids(title), "worker_id", "left_anti")
    return unmatched.unionByName(
        lookup_join(assignments, names, ["worker_id"]), allowMissingColumns=True
    )


def search(
    worker: DataFrame, like: dict[str, str], unlike: dict[str, str] | None = None
) -> DataFrame:
    """Return the workers whose columns match all ``like`` patterns and none of the ``unlike`` patterns."""
    matches = worker.withColumn("full_name", full_name())
    for column, pattern in like.items():
        matches = matches.filter(matches_wildcard(column, pattern))
    for column, pattern in (unlike or {}).items():
        matches = matches.filter(~matches_wildcard(column, pattern))
    return matches.select("worker_id", "full_name", "department", "salary")

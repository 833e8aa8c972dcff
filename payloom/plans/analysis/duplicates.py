"""Detect duplicate worker records stored under different ids."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.dates import valid_time
from payloom.functions.evaluation import filter_not_null
from payloom.operators.graphs import connected_components
from payloom.operators.skew import with_group_aggregates

COMPARED_COLUMNS = ("first_name", "last_name", "salary")


def duplicate_worker_clusters(worker: DataFrame) -> DataFrame:
    """Return likely duplicate workers with their cluster's lowest id and size.

    Two workers match if they have the same valid joining timestamp and equal values in at least two of the
    compared columns; empty names never match. Each cluster is a connected component of the match graph.
    """
    members = connected_components(_build_match_edges(worker)).toDF(
        "worker_id", "cluster_id"
    )
    return with_group_aggregates(members, ["cluster_id"], cluster_size=F.count("*"))


def _build_match_edges(worker: DataFrame) -> DataFrame:
    """Link each worker to the lowest id per match key, giving the same components as linking all pairs."""

    def build_match_key(rule_id: int, columns: tuple[str, str]) -> Column:
        first_value, second_value = (F.col(name).cast("string") for name in columns)
        return F.struct(
            F.lit(rule_id).alias("rule"),
            first_value.alias("one"),
            second_value.alias("other"),
        )

    dated_workers = filter_not_null(
        worker.withColumn("joined_at", valid_time("joining_date")), "joined_at"
    )
    match_keys = (
        build_match_key(*rule) for rule in enumerate(combinations(COMPARED_COLUMNS, 2))
    )
    worker_keys = dated_workers.select(
        "worker_id", "joined_at", F.inline(F.array(*match_keys))
    )
    matches = with_group_aggregates(
        worker_keys.filter((F.col("one") != "") & (F.col("other") != "")),
        ["joined_at", "rule", "one", "other"],
        lowest_id=F.min("worker_id"),
    )
    return matches.select(F.col("worker_id").alias("a"), F.col("lowest_id").alias("b"))

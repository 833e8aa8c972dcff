"""Id generation for new workers that have no worker id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.operators.ordered import OrderedGroups, next_value, running_sum
from payloom.operators.unions import union_by_name
from payloom.runtime.scratch import materialize

MAX_WORKER_ID = 2**63 - 1


def with_new_ids(
    new_workers_df: DataFrame, order_by: list[str], *existing_dfs: DataFrame
) -> DataFrame:
    """Fill each null ``worker_id`` with the next id after the maximum across all inputs, or from 1 if none.

    Ids are consecutive in ``order_by`` order, which must have no ties. If they would overflow 64 bits, they
    are allocated from the highest gap that fits them all. The rows without an id form a single group, which
    is numbered slice by slice if it is large.
    """
    worker_id = F.col("worker_id")
    ids_df = union_by_name(
        [
            new_workers_df.select(worker_id),
            *(df.select(worker_id).dropna() for df in existing_dfs),
        ]
    )
    max_id = F.coalesce(F.max(worker_id), F.lit(0))
    id_offset, missing_count = ids_df.agg(
        max_id, F.count_if(worker_id.isNull())
    ).first()
    if id_offset + missing_count > MAX_WORKER_ID:
        id_offset = _find_id_before_gap(ids_df.dropna(), missing_count)
    missing_id_df = new_workers_df.filter(worker_id.isNull())
    numbered_df = OrderedGroups(missing_id_df, ["worker_id"], order_by).annotate(
        missing_id_df, _place=running_sum(F.lit(1))
    )
    assigned_df = numbered_df.withColumn("worker_id", F.col("_place") + id_offset)
    return new_workers_df.filter(worker_id.isNotNull()).union(
        assigned_df.select(new_workers_df.columns)
    )


def _find_id_before_gap(ids_df: DataFrame, gap_size: int) -> int:
    """Return the highest id followed by ``gap_size`` unused ids, or else an offset that fits them below all ids."""
    used_ids_df = materialize(ids_df.distinct().withColumn("company", F.lit(0)))
    ordered_ids = OrderedGroups(used_ids_df, ["company"], ["worker_id"])
    gaps_df = ordered_ids.annotate(used_ids_df, next_id=next_value(F.col("worker_id")))
    is_large_enough = (
        F.col("next_id").cast("decimal(20,0)") - F.col("worker_id") > gap_size
    )
    id_before_gap, min_id = gaps_df.agg(
        F.max(F.when(is_large_enough, F.col("worker_id"))), F.min("worker_id")
    ).first()
    return min_id - gap_size - 1 if id_before_gap is None else id_before_gap

"""Test that shuffle output recomputed after executor loss is consistent with the surviving map outputs."""

import pytest

from payloom.catalogue import get_named_queries
from payloom.runtime.session import temporary_settings
from tests.support import FORCE_SPLIT_CONF, to_multiset


def get_shuffle_ids(spark):
    ids_text = (
        spark._jsc.sc().env().mapOutputTracker().shuffleStatuses().keys().mkString(" ")
    )
    return set(map(int, ids_text.split()))


def drop_alternate_map_outputs(spark, shuffle_ids):
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    for shuffle_id in shuffle_ids:
        status = tracker.shuffleStatuses().get(shuffle_id)
        if status.isDefined():
            for map_index in range(0, status.get().numAvailableMapOutputs(), 2):
                status.get().removeMapOutput(map_index, block_manager_id)


@pytest.mark.parametrize(
    "name", ["bonus_ledger", "earnings_rank", "monthly_bonus_trend", "change_outcomes"]
)
def test_salted_and_sliced_jobs_return_same_rows_after_shuffle_output_loss(
    spark, awkward_dir, name
):
    with temporary_settings(spark, FORCE_SPLIT_CONF):
        existing_shuffle_ids = get_shuffle_ids(spark)
        result_df = get_named_queries()[name](spark, awkward_dir)
        expected = to_multiset(result_df)
        query_shuffle_ids = get_shuffle_ids(spark) - existing_shuffle_ids
        assert query_shuffle_ids
        drop_alternate_map_outputs(spark, query_shuffle_ids)
        assert to_multiset(result_df) == expected

"""Test recovery from executor loss: recomputed shuffle output must be consistent with the surviving output."""

import pytest

from payloom.llm import queries
from payloom.runtime.session import temporary_settings
from tests.support import to_multiset
from tests.test_recovery import drop_alternate_map_outputs, get_shuffle_ids


@pytest.mark.parametrize(
    "query",
    [
        queries.mixed_sources,
        queries.packed_documents,
        queries.simhash_duplicates,
        queries.nearest_neighbours,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, query):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        existing_shuffle_ids = get_shuffle_ids(spark)
        result_df = query(spark, sample_dir)
        expected = to_multiset(result_df)
        drop_alternate_map_outputs(spark, get_shuffle_ids(spark) - existing_shuffle_ids)
        assert to_multiset(result_df) == expected

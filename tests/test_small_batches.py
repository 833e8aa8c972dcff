"""Jobs that join a small batch to a large Worker table pre-filter the table. Their results must not change."""

import random
import re

import pytest

from payloom.catalogue import get_named_queries
from payloom.operators.sizes import MAX_GROUP_ROWS_CONF
from payloom.plans.changes.change_log import compute_final_workers
from payloom.runtime.session import temporary_settings
from payloom.sources.data_folder import read_input
from tests import awkward_data
from tests.support import to_multiset, get_physical_plan, run_sql, write_inputs
from tests.test_query_results import BRUTE_FORCE, EQUIVALENT_SQL


@pytest.fixture(scope="module")
def large_company(spark, tmp_path_factory):
    """Yield the edge-case inputs with thousands of extra workers, with thresholds set so only Worker is large."""
    rng = random.Random(8)
    inputs = awkward_data.generate_inputs(seed=3)
    inputs["worker"] += [
        (worker_id, rng.randbytes(150).hex(), "", 1, "", "Crowd")
        for worker_id in range(1000, 4000)
    ]
    thresholds = {
        MAX_GROUP_ROWS_CONF: "5000",
        "spark.sql.autoBroadcastJoinThreshold": "50k",
    }
    with temporary_settings(spark, thresholds):
        yield write_inputs(tmp_path_factory.mktemp("large"), inputs)


@pytest.mark.parametrize(
    "name",
    [
        "append_load",
        "lenient_load",
        "duplicate_worker_ids",
        "upsert_workers",
        "replay_changes",
    ],
)
def test_prefiltering_preserves_results(spark, large_company, name):
    expected = (
        run_sql(large_company, EQUIVALENT_SQL[name])[1]
        if name in EQUIVALENT_SQL
        else BRUTE_FORCE[name](large_company)
    )
    assert to_multiset(get_named_queries()[name](spark, large_company)) == to_multiset(
        expected
    )


def test_workers_without_changes_are_not_shuffled(spark, large_company):
    worker_df, changes_df = (
        read_input(spark, large_company, name) for name in ("worker", "worker_changes")
    )
    plan = get_physical_plan(compute_final_workers(worker_df, changes_df))
    assert {"LeftSemi", "LeftAnti"} <= set(
        re.findall(r"BroadcastHashJoin.*(Left\w+)", plan)
    )

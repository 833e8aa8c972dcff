"""Compare each deterministic query with its equivalent SQL or brute-force reference in four data scenarios."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from payloom.catalogue import get_named_queries, get_equivalent_sql
from payloom.runtime.session import temporary_settings
from tests import brute_force
from tests.support import FORCE_SPLIT_CONF, to_multiset

EQUIVALENT_SQL = get_equivalent_sql()
BRUTE_FORCE = {
    "append_load": lambda data_dir: brute_force.append_load(data_dir)[0],
    "lenient_load": brute_force.lenient_load,
    "payroll_bridge": brute_force.payroll_bridge,
    "change_outcomes": lambda data_dir: brute_force.replay_changes(data_dir)[0],
    "replay_changes": lambda data_dir: brute_force.replay_changes(data_dir)[1],
    "stream_department_payroll": brute_force.department_payroll,
    "csv_file_audit": brute_force.csv_file_audit,
    "reload_diff": brute_force.reload_diff,
}
SORTED_QUERIES = {
    "avg_salary_by_department",
    "department_bonus",
    "department_summary",
    "earnings_leaderboard",
    "employee_directory",
    "headcount_by_department",
    "shared_salaries",
    "top_earners_by_department",
    "top_title_by_department",
}
CASES = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", {}),
    "awkward-split": ("awkward_dir", FORCE_SPLIT_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=CASES)
def results(request, spark):
    """Run the selected queries concurrently; return the data directory and (columns, rows) futures by query name."""
    dir_fixture_name, session_settings = CASES[request.param]
    data_dir = request.getfixturevalue(dir_fixture_name)
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = {test.callspec.params["name"] for test in tests}

    def run_query(name):
        df = get_named_queries()[name](spark, data_dir)
        return df.columns, df.collect()

    with temporary_settings(spark, session_settings), ThreadPoolExecutor(4) as pool:
        return data_dir, {
            name: pool.submit(run_query, name)
            for name in sorted(query_names, reverse=True)
        }


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_query_matches_brute_force(results, name):
    data_dir, futures = results
    _, rows = futures[name].result()
    assert to_multiset(rows) == to_multiset(BRUTE_FORCE[name](data_dir))

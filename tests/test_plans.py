"""Test physical plan properties that cannot be verified from query results on small datasets."""

import re

import pytest

from payloom.catalogue import get_named_queries
from payloom.operators.skew import MAX_LISTED_IDS, find_hot_keys, filter_by_ids
from payloom.runtime.scratch import materialize
from payloom.runtime.session import temporary_settings
from tests.support import FORCE_SPLIT_CONF, get_physical_plan


def get_executed_plan(spark, data_dir, query_name):
    """Run a query and return its executed plan, with auto-broadcast disabled to simulate large-table joins."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with temporary_settings(spark, large_table_conf):
        df = get_named_queries()[query_name](spark, data_dir)
        df.collect()
        return get_physical_plan(df)


@pytest.mark.parametrize(
    "name",
    [
        "top_bonus_department",
        "top_earners_by_department",
        "department_bonus",
        "earnings_leaderboard",
        "current_title_directory",
        "payroll_rollup",
        "company_kpis",
    ],
)
def test_reports_scan_bonuses_once_and_aggregate_before_shuffle(
    spark, company_dir, name
):
    plan = get_executed_plan(spark, company_dir, name)
    assert len(re.findall(r"FileScan.*bonus\.parquet", plan)) == 1
    assert "partial_sum(bonus_amount" in plan
    assert not re.search(
        "bonus_date|Python|Cartesian|NestedLoop|Broadcast|Expand|Window", plan
    )


def test_bound_parameter_filter_is_pushed_down(spark, company_dir):
    assert "GreaterThan(salary,300000)" in get_executed_plan(
        spark, company_dir, "bound_parameter_query"
    )


@pytest.mark.parametrize(
    "name", ["monthly_bonus_trend", "repeated_bonus_payments", "bonus_ledger"]
)
def test_each_date_is_parsed_once(spark, company_dir, name):
    assert get_executed_plan(spark, company_dir, name).count("try_cast(bonus_date") == 1


def test_bonus_ledger_shuffles_each_table_once(spark, company_dir):
    assert (
        get_executed_plan(spark, company_dir, "bonus_ledger").count(
            "Exchange hashpartitioning"
        )
        == 2
    )


@pytest.mark.parametrize(
    "name", ["department_bonus", "current_title_directory", "bonus_ledger"]
)
def test_bucketed_store_aggregates_and_joins_without_worker_key_shuffle(
    spark, store, name
):
    store.compact(buckets=4)
    assert "Exchange hashpartitioning(worker" not in get_executed_plan(
        spark, store.location, name
    )


@pytest.mark.parametrize(
    ("name", "table", "scans", "shuffles"),
    [
        ("bonus_ledger", "bonus", 1, 5),
        ("change_outcomes", "worker_changes", 2, 7),
        ("shared_salaries", "worker", 1, 2),
        ("top_earners_by_department", "bonus", 0, 3),
        ("employee_directory", "bonus", 1, 4),
    ],
)
def test_hot_key_plans_stay_within_scan_and_shuffle_limits(
    spark, awkward_dir, name, table, scans, shuffles
):
    with temporary_settings(spark, FORCE_SPLIT_CONF):
        plan = get_executed_plan(spark, awkward_dir, name)
    assert len(re.findall(rf"FileScan.*/{table}\.parquet", plan)) == scans
    assert plan.count("+- Exchange hashpartitioning") <= shuffles
    assert not re.search(
        "Python|Cartesian|NestedLoop|Expand|ExistingRDD|SinglePartition", plan
    )


def test_hot_key_is_detected_in_highly_compressed_data(spark):
    assert find_hot_keys(
        materialize(spark.range(2_000_000).selectExpr("7 AS account")), ["account"]
    )


@pytest.mark.parametrize(
    ("count", "pushed"),
    [(3, "In(id"), (MAX_LISTED_IDS + 1, "LessThanOrEqual(id,1000)")],
)
def test_filter_by_ids_is_pushed_down(spark, count, pushed):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        filtered_df = filter_by_ids(materialize(spark.range(5000)), spark.range(count))
        assert filtered_df.count() == count and pushed in get_physical_plan(filtered_df)

"""DML on large tables skips work that is only cheap on small tables, but must produce the same results."""

import re

import pytest
from pyspark.sql import functions as F

from payloom.operators import membership
from payloom.operators.integrity import IntegrityError, has_duplicate_keys
from payloom.operators.sizes import MAX_GROUP_ROWS_CONF
from payloom.plans.changes.statements import execute
from payloom.runtime.scratch import materialize
from payloom.runtime.session import create_local_dataframe, temporary_settings
from payloom.sources.store import Draft
from tests.support import (
    SMALL_COMPANY,
    add_parquet_file,
    to_multiset,
    get_physical_plan,
)

FORCE_LARGE_TABLE_CONF = {
    MAX_GROUP_ROWS_CONF: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
BOUNDARY_VALUES = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]


@pytest.fixture
def all_large(spark):
    with temporary_settings(spark, FORCE_LARGE_TABLE_CONF):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    plans, original_stage = [], Draft.stage

    def capture_plan_and_stage(draft, df):
        plans.append(get_physical_plan(df))
        return original_stage(draft, df)

    monkeypatch.setattr(Draft, "stage", capture_plan_and_stage)
    return plans


def test_cascading_delete_rewrites_tables_without_shuffle(
    store, all_large, written_plans
):
    assert execute(store, "DELETE FROM Worker WHERE worker_id = 1") == 1
    assert to_multiset(store.snapshot().bonus) == to_multiset(
        SMALL_COMPANY["bonus"][2:]
    )
    assert [bool(re.search(r"\bExchange", plan)) for plan in written_plans] == [
        False
    ] * 3


@pytest.mark.parametrize("max_words", [3, 1000])
@pytest.mark.parametrize(
    "wanted", [[], [None, *BOUNDARY_VALUES[::2], *range(100, 900, 7)]]
)
def test_large_key_set_splits_matched_and_unmatched_rows_exactly(
    spark, all_large, monkeypatch, max_words, wanted
):
    monkeypatch.setattr(membership, "MAX_WORDS", max_words)
    rows = [
        (key, "x")
        for key in [None, *BOUNDARY_VALUES, *range(100, 800), *[107, 108] * 20]
    ]
    df = materialize(create_local_dataframe(spark, rows, "id long, note string"))
    key_set = membership.build_key_set(
        create_local_dataframe(spark, zip(wanted), "id long"), df
    )
    matched = to_multiset(
        row for row in rows if row[0] is not None and row[0] in wanted
    )
    assert (to_multiset(key_set.listed(df)), to_multiset(key_set.unlisted(df))) == (
        matched,
        to_multiset(rows) - matched,
    )


@pytest.mark.parametrize(
    ("change", "affected"),
    [
        ("UPDATE Worker SET salary = 1 WHERE worker_id", 1),
        ("DELETE FROM Title WHERE worker_ref_id", 2),
    ],
)
def test_aggregate_subquery_in_predicate_is_evaluated_once(
    spark, store, change, affected
):
    rows_read = spark.sparkContext.accumulator(0)
    spark.udf.register(
        "counted", F.udf(lambda amount: rows_read.add(1) or amount, "long")
    )
    paid_cte = "WITH paid AS (SELECT worker_ref_id FROM Bonus GROUP BY 1 HAVING sum(counted(bonus_amount)) > ?)"
    assert execute(store, f"{paid_cte} {change} IN (TABLE paid)", [50]) == affected
    assert rows_read.value == len(SMALL_COMPANY["bonus"])
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize(
    "assignment", ["salary = salary * 1.039", "department = nullif(department, 'Lab')"]
)
def test_large_update_rejects_invalid_value_before_writing(
    spark, store, written_plans, assignment
):
    statement = f"UPDATE Worker SET {assignment} WHERE worker_id < 4"
    with pytest.raises(IntegrityError) as post_write_error:
        execute(store, statement)
    written_plans.clear()
    with temporary_settings(spark, FORCE_LARGE_TABLE_CONF), pytest.raises(
        IntegrityError
    ) as pre_write_error:
        execute(store, statement)
    assert pre_write_error.value.faults == post_write_error.value.faults
    assert not written_plans


def test_large_update_rejects_duplicate_worker_id(store, company_dir, all_large):
    add_parquet_file(company_dir, "worker", SMALL_COMPANY["worker"][:1])
    with pytest.raises(IntegrityError, match="repeated worker id"):
        execute(store, "UPDATE Worker SET salary = 1")


@pytest.mark.parametrize("again", [None, -(2**63), -1, 63, 2**63 - 1])
def test_duplicate_keys_are_detected_at_bitmap_word_boundaries(spark, again):
    assert has_duplicate_keys(
        create_local_dataframe(spark, zip([*BOUNDARY_VALUES, None, again]), "id long"),
        "id",
    ) == (again is not None)

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from payloom.plans.analysis import queries as analysis
from payloom.plans.changes.statements import execute
from payloom.plans.reports import queries as reports
from payloom.runtime.scratch import materialize, scratch_scope, get_shared_folder
from payloom.runtime.session import run_concurrently, temporary_settings
from payloom.sources.data_folder import open_tables, writable_copy
from payloom.sources.store import Store, StoreError
from tests.support import SMALL_COMPANY, FORCE_SPLIT_CONF, add_parquet_file, to_multiset


def test_failed_edit_publishes_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(KeyboardInterrupt), store.edit() as draft:
        draft.put("Numbers", draft.stage(spark.range(3)))
        raise KeyboardInterrupt
    assert list(tmp_path.glob("data/*/part-*"))
    assert not store.exists()


def test_rejected_edit_removes_only_its_staged_files(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.edit() as draft:
        draft.put("Numbers", draft.stage(spark.range(3)))
    published_paths = set(tmp_path.rglob("*"))
    with pytest.raises(StoreError), store.edit() as draft:
        draft.add("Numbers", draft.stage(spark.range(5)))
        draft.drop("Missing")
    assert set(tmp_path.rglob("*")) == published_paths


def test_snapshot_is_isolated_from_later_edits(store):
    old_snapshot = store.snapshot()
    with store.edit() as draft:
        draft.put("worker", draft.stage(draft.worker.limit(1)))
    assert (old_snapshot.worker.count(), store.snapshot().worker.count()) == (4, 1)
    assert store.snapshot().user_tables == ["Worker", "Bonus", "Title"]


def test_concurrent_edit_that_commits_second_is_rejected(store):
    with pytest.raises(StoreError, match="another job"), store.edit() as stale_draft:
        stale_draft.drop("Bonus")
        with store.edit() as concurrent_draft:
            concurrent_draft.drop("Title")
    assert store.snapshot().user_tables == ["Worker", "Bonus"]


def test_store_can_be_copied_to_another_location(spark, tmp_path):
    with Store(spark, str(tmp_path / "here")).edit() as draft:
        draft.put("Numbers", draft.stage(spark.range(3)))
    copy_dir = shutil.copytree(tmp_path / "here", tmp_path / "there")
    numbers_df = Store(spark, str(copy_dir)).snapshot().read("Numbers")
    assert numbers_df.count() == 3
    assert all("/there/" in path for path in numbers_df.inputFiles())


def test_compaction_makes_copy_independent_of_source(store):
    tables = store.compact()
    assert all(
        path.startswith(store.location)
        for files in tables.tables.values()
        for path in files.paths
    )
    assert to_multiset(store.snapshot().bonus) == to_multiset(SMALL_COMPANY["bonus"])


def test_locate_selects_only_files_with_matching_rows(store):
    located = (
        store.snapshot().files("Worker").locate(lambda df: df.filter("worker_id = 1"))
    )
    assert located.row_count == 1
    assert to_multiset(located.touched.read().select("worker_id")) == to_multiset(
        [(1,), (3,)]
    )
    assert to_multiset(located.untouched.read().select("worker_id")) == to_multiset(
        [(2,), (4,)]
    )


def test_writable_copy_skips_tables_missing_from_source(spark, tmp_path):
    add_parquet_file(tmp_path, "worker", SMALL_COMPANY["worker"])
    assert writable_copy(spark, str(tmp_path)).snapshot().user_tables == ["Worker"]


def test_register_views_drops_stale_views_from_another_store(spark, store, company_dir):
    with store.edit() as draft:
        draft.ensure("Extra", "id long")
    draft.register_views()
    assert spark.catalog.tableExists("Extra")
    open_tables(spark, company_dir).register_views()
    assert not spark.catalog.tableExists("Extra")


def test_intermediate_results_are_written_to_shared_folder(spark):
    assert all(
        Path(get_shared_folder(spark)).name in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_locate_lists_files_only_in_affected_folders(spark, store):
    with store.edit() as draft:
        old_files = draft.stage(spark.range(0, 4, 1, 2))
        new_files = draft.stage(spark.range(4, 8, 1, 2))
    located = (old_files + new_files).locate(lambda df: df.filter("id = 7"))
    assert located.untouched.paths[:-1] == old_files.paths
    assert to_multiset(located.untouched.read()) == to_multiset(spark.range(6))


def test_stage_split_routes_each_row_by_first_matching_condition(spark, store):
    id_col = F.col("id")
    with store.edit() as draft:
        splits = draft.stage_split(
            spark.range(5), low=id_col < 2, none=id_col < 0, rest=F.lit(True)
        )
    ids_by_split = {
        name: sorted(row.id for row in files.read().collect())
        for name, files in splits.items()
    }
    assert ids_by_split == {"low": [0, 1], "none": [], "rest": [2, 3, 4]}


def test_scratch_scope_removes_only_its_own_intermediate_results(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dfs = run_concurrently(
            spark, materialize, [spark.range(1), spark.range(2)]
        )
        files = [
            Path(path.removeprefix("file:"))
            for df in scoped_dfs
            for path in df.inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3


def test_bucketing_preserves_report_results(spark, awkward_dir, tmp_path, either_plan):
    store = writable_copy(spark, awkward_dir, str(tmp_path))
    store.compact(buckets=3)
    for report in (
        reports.earnings_leaderboard,
        reports.top_earners_by_department,
        analysis.bonus_ledger,
    ):
        assert to_multiset(report(spark, store.location)) == to_multiset(
            report(spark, awkward_dir)
        )
    assert not spark.catalog.listTables(pattern="payloom_*")


def test_bucketed_tables_support_delete_and_insert(store):
    store.compact(buckets=2)
    assert execute(store, "DELETE FROM Worker WHERE worker_id = 3") == 1
    assert execute(store, "INSERT INTO Bonus VALUES (2, 1, '')") == 1
    tables = store.snapshot()
    assert [tables.files(name).buckets for name in ("Worker", "Bonus", "Title")] == [
        0,
        0,
        2,
    ]
    assert sorted(row.worker_ref_id for row in tables.bonus.collect()) == [1, 1, 2, 9]


def test_table_with_skewed_key_is_not_bucketed(spark, awkward_dir, tmp_path):
    with temporary_settings(spark, FORCE_SPLIT_CONF):
        tables = writable_copy(spark, awkward_dir, str(tmp_path)).compact(buckets=8)
    assert (tables.files("Worker").buckets, tables.files("Bonus").buckets) == (8, 0)

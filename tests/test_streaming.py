"""Streaming results must match batch results regardless of micro-batch boundaries, input order or failures."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from payloom.catalogue import get_named_queries, get_equivalent_sql
from payloom.plans.changes.statements import execute
from payloom.runtime.session import temporary_settings
from payloom.schema import INPUT_SCHEMAS
from payloom.sources.data_folder import stream_input
from payloom.sources.store import FileSet, Store, StoreError
from payloom.streaming import awaiting_hires, queries, sink
from tests import awkward_data, brute_force
from tests.awkward_data import START
from tests.support import add_parquet_file, to_multiset, run_sql, write_inputs

STREAMING_QUERIES = sorted(
    name for name in get_named_queries() if name.startswith("stream_")
)


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    """Run each stream on three input batches; the second fails once before publishing and once just after."""
    inputs = awkward_data.generate_inputs(seed=2)
    original_publish = Store._publish
    pending_failures = {}

    def publish_with_injected_failure(store, draft):
        failure_point = pending_failures.pop(store.location, None)
        if failure_point != "before":
            original_publish(store, draft)
        if failure_point:
            raise OSError("power cut")

    def run_stream(name):
        data_dir = write_inputs(query_dirs[name] / "data", {"worker": inputs["worker"]})
        store = Store(spark, str(query_dirs[name] / "store"))
        for batch_index in range(3):
            for source in INPUT_SCHEMAS.keys() - {
                "worker",
                "sql_requests",
                "sql_changes",
            }:
                add_parquet_file(data_dir, source, inputs[source][batch_index::3])
            for failure_point in ("before", "after") if batch_index == 1 else ():
                pending_failures[store.location] = failure_point
                with pytest.raises(StreamingQueryException, match="power cut"):
                    get_named_queries()[name](spark, data_dir, store.location)
            result_df = get_named_queries()[name](spark, data_dir, store.location)
        return data_dir, store, result_df

    query_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAMING_QUERIES}
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMING_QUERIES)
    ) as pool:
        patch.setattr(Store, "_publish", publish_with_injected_failure)
        return {name: pool.submit(run_stream, name) for name in STREAMING_QUERIES}


@pytest.mark.parametrize(
    "name", [name for name in STREAMING_QUERIES if name in get_equivalent_sql()]
)
def test_interrupted_stream_processes_rows_exactly_once(interrupted_runs, name):
    data_dir, _, result_df = interrupted_runs[name].result()
    assert to_multiset(result_df) == to_multiset(
        run_sql(data_dir, get_equivalent_sql()[name])[1]
    )


def test_late_and_duplicate_changes_match_batch_replay(interrupted_runs):
    data_dir, store, payroll_df = interrupted_runs["stream_department_payroll"].result()
    _, expected_workers = brute_force.replay_changes(data_dir)
    assert to_multiset(store.snapshot().worker) == to_multiset(
        row[:6] for row in expected_workers
    )
    assert to_multiset(payroll_df) == to_multiset(
        brute_force.department_payroll(data_dir)
    )


def test_bonus_reversal_makes_worker_outside_batch_top_earner(
    spark, company_dir, tmp_path
):
    for amount, top_earner_id in ((50, 1), (-51, 2)):
        add_parquet_file(company_dir, "bonus", [(1, amount, "")])
        top_earners_df = queries.stream_top_earners(
            spark, company_dir, str(tmp_path / "store")
        )
        assert to_multiset(
            top_earners_df.select("department", "worker_id")
        ) == to_multiset([("Lab", 3), ("Ops", top_earner_id)])


def test_bonus_is_held_then_orphaned_then_released_by_late_arriving_hire(
    spark, company_dir, store
):
    def run_stream_and_locate_bonus():
        sources = (
            stream_input(spark, company_dir, name)
            for name in ("bonus_raw", "worker_raw")
        )
        awaiting_hires.start(*sources, store).awaitTermination()
        table_names = (
            awaiting_hires.HELD_TABLE,
            awaiting_hires.ORPHANS_TABLE,
            awaiting_hires.RELEASED_TABLE,
        )
        return [
            name for name in table_names for _ in store.snapshot().read(name).collect()
        ]

    def add_hire(worker_id, delay):
        add_parquet_file(
            company_dir,
            "worker_raw",
            [(worker_id, 1, START + delay, str(worker_id), *[None] * 5)],
        )

    add_parquet_file(company_dir, "bonus_raw", [(1, 1, START, "50", "10", "")])
    assert run_stream_and_locate_bonus() == [awaiting_hires.HELD_TABLE]
    add_hire(60, timedelta(days=7, seconds=1))
    assert run_stream_and_locate_bonus() == [awaiting_hires.ORPHANS_TABLE]
    add_hire(50, timedelta(days=7))
    assert run_stream_and_locate_bonus() == [awaiting_hires.RELEASED_TABLE]


def test_resuming_stream_without_checkpoint_raises(spark, company_dir, store):
    with store.edit() as draft:
        draft.progress["weekly_bonus"] = 4
    with pytest.raises(StoreError, match="is gone"):
        queries.stream_weekly_bonus(spark, company_dir, store.location)


@pytest.mark.parametrize(
    ("job", "partitions"),
    [
        (queries.stream_weekly_bonus, sink.SMALL_STATE_PARTITIONS),
        (queries.stream_top_earners, 20),
    ],
)
def test_only_bounded_state_uses_reduced_partition_count(
    spark, company_dir, tmp_path, job, partitions
):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        job(spark, company_dir, str(tmp_path / "store"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    assert len(list(tmp_path.glob("store/streams/*/state/0/[0-9]*"))) == partitions


@pytest.mark.parametrize(("fold_from", "patches_left"), [(0, 0), (1000, 1)])
def test_batch_patches_worker_table_without_rewrite(
    spark, company_dir, store, monkeypatch, fold_from, patches_left
):
    monkeypatch.setattr(sink, "BATCHES_PER_MERGE", 3)
    monkeypatch.setattr(sink, "FOLD_FROM_SHARE", fold_from)
    original_paths = store.snapshot().files("Worker").paths
    for batch_index, (operation, worker_id) in enumerate(
        [("update", 1), ("delete", 2), ("update", 1)]
    ):
        assert store.snapshot().files("Worker").paths == original_paths
        add_parquet_file(
            company_dir,
            "worker_changes",
            [
                (
                    batch_index,
                    START,
                    operation,
                    worker_id,
                    *[None] * 3,
                    batch_index,
                    None,
                    None,
                )
            ],
        )
        queries.stream_department_payroll(spark, company_dir, store.location)
        assert to_multiset(store.snapshot().worker) == to_multiset(
            row[:6] for row in brute_force.replay_changes(company_dir)[1]
        )
    assert len(store.snapshot().files("Worker").patches) == patches_left
    assert execute(store, "UPDATE Worker SET salary = salary + 1") == 3
    assert to_multiset(
        store.snapshot().worker.select("worker_id", "salary")
    ) == to_multiset([(1, 3), (3, 201), (4, 1)])


def test_batch_without_earlier_hire_does_not_read_released_table(
    spark, company_dir, store, monkeypatch
):
    def run_batch(batch_index):
        add_parquet_file(
            company_dir,
            "worker_raw",
            [(batch_index, 1, START + timedelta(batch_index), "50", *[None] * 5)],
        )
        add_parquet_file(
            company_dir,
            "bonus_raw",
            [(batch_index, 1, START + timedelta(batch_index), "50", "10", "")],
        )
        sources = (
            stream_input(spark, company_dir, name)
            for name in ("bonus_raw", "worker_raw")
        )
        awaiting_hires.start(*sources, store).awaitTermination()

    run_batch(0)
    paths_read, original_read = [], FileSet.read
    monkeypatch.setattr(
        FileSet,
        "read",
        lambda files: paths_read.extend(files.paths) or original_read(files),
    )
    run_batch(1)
    assert paths_read and not set(paths_read) & set(
        store.snapshot().files(awaiting_hires.RELEASED_TABLE).paths
    )
    assert to_multiset(awaiting_hires.result(store.snapshot())) == to_multiset(
        (batch_index, 50, "known", START) for batch_index in (0, 1)
    )


def test_small_batch_folders_are_compacted(spark, company_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "BATCHES_PER_MERGE", 3)
    store = Store(spark, str(tmp_path / "store"))
    for batch_index in range(4):
        add_parquet_file(
            company_dir,
            "bonus_raw",
            [(batch_index, 1, START, "2", str(batch_index), "")],
        )
        summary_df = queries.stream_load_bonuses(spark, company_dir, store.location)
    assert len(store.snapshot().files("Bonus").paths) == 2
    assert to_multiset(store.snapshot().bonus) == to_multiset(
        (2, amount, "") for amount in range(4)
    )
    assert to_multiset(summary_df) == to_multiset([(1, 4, 0, 0, 0, 6)])

import json

import pytest
from payloom.plans.loading import deliveries, queries
from payloom.plans.loading.quarantine import load_records
from payloom.schema import WORKER
from payloom.sources.data_folder import read_input
from payloom.sources.store import Store
from tests import brute_force
from tests.awkward_data import START
from tests.support import SMALL_COMPANY, add_parquet_file, to_multiset

WORKER_HEADER = "WORKER_ID,FIRST_NAME,LAST_NAME,SALARY,JOINING_DATE,DEPARTMENT\n"
EXPORT_FILES = {
    "worker/a.csv": WORKER_HEADER
    + '0," ""Eve"" ",,+070,soon,Ops\n,skipped\n8,Flo,Fox,30,,Ops,surplus\n',
    "bonus/a.csv": "BONUS_DATE,BONUS_AMOUNT,WORKER_REF_ID\n,25,8\n,25,008\n",
}


def test_interrupted_append_resumes_without_duplicating_deliveries(
    spark, awkward_dir, tmp_path, monkeypatch
):
    expected_outcomes, expected_tables = brute_force.append_load(awkward_dir)
    assert {outcome for _, outcome, *_ in expected_outcomes} == {
        "loaded",
        "malformed",
        "duplicate",
        "orphan",
    }
    store = Store(spark, str(tmp_path))
    original_publish = Store._publish

    def interrupt_second_pass(self, draft):
        if draft.version == 3:
            raise KeyboardInterrupt
        original_publish(self, draft)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "_publish", interrupt_second_pass)
        queries.append_load(spark, awkward_dir, str(tmp_path))
    assert (
        store.snapshot().read(deliveries.JOURNAL_TABLE).count()
        == deliveries.DELIVERIES_PER_PASS
    )

    for _ in range(2):
        assert to_multiset(
            queries.append_load(spark, awkward_dir, str(tmp_path))
        ) == to_multiset(expected_outcomes)
    for table, rows in expected_tables.items():
        assert to_multiset(store.snapshot().read(table.name)) == to_multiset(rows)


def test_rejected_records_are_quarantined_unchanged(spark, store, company_dir):
    fields_by_status = {
        "loaded": ("05", "9"),
        "duplicate": (" 5", "8"),
        "malformed": ("6", "1e3"),
        "skipped": ("", "7"),
    }
    records = {
        status: (record_id, 1, START, worker_id, '"a"', "b", salary, "c", "d")
        for record_id, (status, (worker_id, salary)) in enumerate(
            fields_by_status.items()
        )
    }
    existing_key_record = (9, 1, START, "1", "a", "b", "1", "c", "d")
    add_parquet_file(
        company_dir, "worker_raw", [*records.values(), existing_key_record]
    )
    with store.edit() as draft:
        assert (
            load_records(
                draft, WORKER, read_input(spark, company_dir, "worker_raw")
            ).loaded_rows
            == 1
        )

    rejected = [(*records[status], status) for status in ("duplicate", "malformed")]
    assert to_multiset(store.snapshot().read("WorkerQuarantine")) == to_multiset(
        [*rejected, (*existing_key_record, "duplicate")]
    )
    assert to_multiset(store.snapshot().worker) == to_multiset(
        [*SMALL_COMPANY["worker"], (5, "a", "b", 9, "c", "d")]
    )


def test_incremental_load_appends_only_new_records(spark, store, company_dir):
    for record_id in (2, 1):
        add_parquet_file(
            company_dir, "bonus_raw", [(record_id, 1, START, "2", "5", "")]
        )
        report_df = queries.load_bonuses(spark, company_dir, store.location)
        assert to_multiset(report_df) == to_multiset([(record_id, "loaded", 2, 5, "")])
    assert to_multiset(store.snapshot().bonus) == to_multiset(
        [*SMALL_COMPANY["bonus"], (2, 5, ""), (2, 5, "")]
    )


def test_quarantined_orphan_is_released_once_after_worker_is_loaded(
    spark, store, company_dir
):
    add_parquet_file(
        company_dir,
        "bonus_raw",
        [(1, 1, START, " 050", "5", ""), (2, 1, START, "60", "6", "")],
    )
    assert to_multiset(
        queries.lenient_load(spark, company_dir, store.location)
    ) == to_multiset([("Bonus", "orphan", 2)])

    add_parquet_file(
        company_dir, "worker_raw", [(1, 2, START, "50", "a", "b", "1", "c", "d")]
    )
    expected = [("Worker", "loaded", 1), ("Bonus", "released", 1)]
    assert to_multiset(
        queries.lenient_load(spark, company_dir, store.location)
    ) == to_multiset(expected)
    assert queries.lenient_load(spark, company_dir, store.location).isEmpty()
    assert to_multiset(store.snapshot().bonus) == to_multiset(
        [*SMALL_COMPANY["bonus"], (50, 5, "")]
    )
    assert to_multiset(store.snapshot().read("BonusQuarantine")) == to_multiset(
        [(2, 1, START, "60", "6", "", "orphan")]
    )


def build_worker_csv(ids, line_end="\n"):
    return (
        WORKER_HEADER
        + "".join(f'{worker_id},"A\nB",C,1,,Ops\n' for worker_id in ids)
        + ",keyless\n"
    ).replace("\n", line_end)

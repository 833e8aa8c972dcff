import pytest

from payloom.operators.integrity import IntegrityError
from payloom.plans.changes import queries
from payloom.plans.changes.new_ids import MAX_WORKER_ID, with_new_ids
from payloom.plans.changes.statements import execute
from payloom.runtime.session import create_local_dataframe
from payloom.sources.store import Store, StoreError
from tests import awkward_data, brute_force
from tests.awkward_data import START
from tests.support import (
    DEFAULT_TIMESTAMP,
    SMALL_COMPANY,
    add_parquet_file,
    to_multiset,
    read_input_rows,
    write_inputs,
)


def column(store, table_name, column_name):
    return sorted(
        row[column_name] for row in store.snapshot().read(table_name).collect()
    )


def test_insert_supports_values_parameters_and_select(store):
    assert (
        execute(
            store,
            "insert into WORKER values (5, 'E', ?, ?, '', 'Ops');",
            ["'); --", 50],
        )
        == 1
    )
    new_workers_cte = "WITH new AS (SELECT * FROM Worker WHERE worker_id > 3)"
    columns = "(bonus_date, worker_ref_id, BONUS_AMOUNT)"
    assert (
        execute(
            store,
            f"{new_workers_cte} INSERT INTO Bonus {columns} SELECT '', worker_id, 1 FROM new",
        )
        == 2
    )
    assert "'); --" in column(store, "Worker", "last_name")
    assert column(store, "Bonus", "worker_ref_id") == [1, 1, 3, 4, 5, 9]


def test_insert_assigns_sequential_ids_to_workers_with_null_id(store):
    values_sql = "(NULL, 'Z', '', 1, '', ''), (20, 'M', '', 1, '', ''), (NULL, 'A', '', 1, '', '')"
    assert execute(store, f"INSERT INTO Worker VALUES {values_sql}") == 3
    inserted_df = (
        store.snapshot().worker.filter("salary = 1").select("worker_id", "first_name")
    )
    assert to_multiset(inserted_df) == to_multiset([(20, "M"), (21, "Z"), (22, "A")])


@pytest.mark.parametrize(
    ("taken", "first"),
    [
        ([], 1),
        ([-7], -6),
        ([MAX_WORKER_ID - 3], MAX_WORKER_ID - 2),
        ([5, MAX_WORKER_ID - 7, MAX_WORKER_ID - 3, MAX_WORKER_ID], MAX_WORKER_ID - 6),
        ([MAX_WORKER_ID - 1], MAX_WORKER_ID - 4),
    ],
)
def test_new_ids_are_consecutive_and_unused_even_near_max_id(spark, taken, first):
    new_workers_df = create_local_dataframe(
        spark, [(None, position) for position in range(3)], "worker_id long, place long"
    )
    result_df = with_new_ids(
        new_workers_df,
        ["place"],
        create_local_dataframe(spark, zip(taken), "worker_id long"),
    )
    assert to_multiset(result_df) == to_multiset(
        (first + position, position) for position in range(3)
    )


def test_new_ids_have_no_gaps_in_large_batch(spark, either_plan):
    new_workers_df = create_local_dataframe(
        spark,
        [(None, -position) for position in range(500)],
        "worker_id long, place long",
    )
    assert to_multiset(with_new_ids(new_workers_df, ["place"])) == to_multiset(
        (500 - position, -position) for position in range(500)
    )


def test_update_assignments_use_pre_update_values(store):
    swap_sql = "UPDATE Worker w SET first_name = last_name, w.last_name = first_name"
    assert (
        execute(store, f"{swap_sql} WHERE w.salary = (SELECT min(salary) FROM Worker)")
        == 1
    )
    swapped_row = (4, "Dorn", "Di", 0, "", "Lab")
    assert to_multiset(store.snapshot().worker) == to_multiset(
        [*SMALL_COMPANY["worker"][:3], swapped_row]
    )


def test_update_evaluates_assignments_only_for_matching_rows(store):
    assert (
        execute(store, "UPDATE Worker SET salary = 1000 div salary WHERE salary <> 0")
        == 3
    )
    assert execute(store, "UPDATE Worker SET salary = salary + 1") == 4
    assert execute(store, "UPDATE Worker SET salary = 0 WHERE worker_id = 77") == 0
    assert column(store, "Worker", "salary") == [1, 6, 6, 11]


def test_update_rewrites_only_affected_files(store, company_dir):
    execute(store, "UPDATE Worker SET salary = 1 WHERE worker_id = 2")
    assert (
        sum(company_dir in path for path in store.snapshot().files("Worker").paths) == 1
    )
    assert to_multiset(read_input_rows(company_dir, "worker")) == to_multiset(
        SMALL_COMPANY["worker"]
    )


def test_worker_delete_cascades_and_counts_only_worker_rows(store):
    lead_subquery = "SELECT 1 FROM Title WHERE worker_ref_id = Worker.worker_id AND worker_title = 'Lead'"
    assert execute(store, f"DELETE FROM Worker WHERE EXISTS ({lead_subquery})") == 1
    assert column(store, "Worker", "worker_id") == [2, 3, 4]
    assert column(store, "Bonus", "worker_ref_id") == [3, 9]
    assert column(store, "Title", "worker_ref_id") == [2]


def test_delete_keeps_rows_where_predicate_is_null(store):
    assert (
        execute(
            store,
            "DELETE FROM Bonus WHERE try_cast(bonus_date AS DATE) < DATE '2021-01-01'",
        )
        == 3
    )
    assert column(store, "Bonus", "bonus_amount") == [-5]


def test_delete_count_is_accurate_with_nondeterministic_predicate(store):
    execute(store, "CREATE TABLE Numbers AS SELECT * FROM range(5000)")
    deleted_count = execute(store, "DELETE FROM Numbers WHERE rand() < 0.5")
    assert 0 < deleted_count == 5000 - store.snapshot().read("Numbers").count()


def test_unreferenced_worker_id_can_be_updated_despite_existing_orphans(store):
    assert execute(store, "UPDATE Worker SET worker_id = 40 WHERE worker_id = 4") == 1


@pytest.mark.parametrize(
    ("statement", "rule"),
    [
        (
            "INSERT INTO Worker SELECT * FROM Worker WHERE worker_id = 2",
            "repeated worker id",
        ),
        (
            "INSERT INTO Bonus (worker_ref_id, bonus_amount) VALUES (1, 5)",
            "missing or malformed value",
        ),
        (
            "INSERT INTO Title VALUES (2, 'Lead', ''), (77, 'Lead', '')",
            "unknown worker",
        ),
        (
            "UPDATE Worker SET department = NULL WHERE worker_id = 2",
            "missing or malformed value",
        ),
        ("UPDATE Worker SET worker_id = 1 WHERE worker_id = 4", "repeated worker id"),
        ("UPDATE Worker SET worker_id = 77 WHERE worker_id = 2", "unknown worker"),
        (
            "UPDATE Bonus SET worker_ref_id = 77 WHERE bonus_amount = 60",
            "unknown worker",
        ),
        ("INSERT INTO Bonus VALUES (2.9, 10, 'x')", "does not fit.*2.9"),
        ("INSERT INTO Bonus VALUES (2, '10.99', 'x')", "does not fit.*10.99"),
        ("INSERT INTO Worker VALUES (1e30, '', '', 1, '', '')", "does not fit"),
        ("UPDATE Worker SET salary = salary * 1.039", "does not fit"),
    ],
)
def test_constraint_violation_rejects_entire_statement(store, statement, rule):
    with pytest.raises(IntegrityError, match=rule):
        execute(store, statement)
    assert store.snapshot().version == 1


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 1",
        "DROP TABLE Worker",
        "DROP TABLE Missing",
        "DELETE FROM _Deliveries",
        "CREATE TABLE bonus (id INT)",
        "CREATE TABLE other.Grade (id INT)",
        "CREATE TABLE Grade (id INT, CHECK (id > 0))",
        "CREATE TABLE Grade (id INT, PRIMARY KEY (code))",
        "CREATE TABLE Grade (id INT REFERENCES Worker (salary))",
        "CREATE TABLE Grade (id INT REFERENCES Missing (id))",
        " \n",
        "DELETE FROM Bonus WHERE bonus_amount = ?",
        "UPDATE Worker SET nosuch.salary = 7",
        "UPDATE Worker SET salary = 7, SALARY = 8",
        "ALTER TABLE Title ADD COLUMN note STRING",
        "INSERT INTO Bonus VALUES (1, 2)",
        "INSERT OVERWRITE Bonus SELECT * FROM Bonus",
        "UPDATE Worker SET grade = 1",
    ],
)
def test_rejects_invalid_or_unsupported_statements(store, statement):
    with pytest.raises(StoreError):
        execute(store, statement)
    assert store.snapshot().version == 1


def test_user_table_lifecycle(spark, store):
    execute(store, "CREATE TABLE Grade (id INTEGER NOT NULL, `short.name` VARCHAR(9))")
    assert execute(store, "CREATE TABLE IF NOT EXISTS grade AS SELECT 1") == 0
    assert execute(store, "INSERT INTO Grade (id) VALUES (1)") == 1
    with pytest.raises(IntegrityError):
        execute(store, "INSERT INTO Grade VALUES (NULL, 'x')")
    execute(store, "ALTER TABLE Grade ADD COLUMN floor BIGINT")
    execute(store, "ALTER TABLE Grade RENAME TO PayGrade")
    assert execute(store, "UPDATE paygrade SET floor = id + 1") == 1
    assert to_multiset(spark.table("PayGrade")) == to_multiset([(1, None, 2)])
    for _ in range(2):
        execute(store, "DROP TABLE IF EXISTS PayGrade")
    assert store.snapshot().user_tables == ["Worker", "Bonus", "Title"]


def test_script_continues_after_failed_statement(spark, company_dir):
    script = ("DELETE FORM Worker", *queries.HOUSEKEEPING_STATEMENTS)
    results = queries.adhoc_change_statement(
        spark, company_dir, statements=script
    ).collect()
    assert [row.affected_rows for row in results] == [None, 0, 1, 1, 0]
    assert [bool(row.error_text) for row in results] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_renumbering_writes_only_accepted_ids(spark, company_dir, store):
    add_parquet_file(
        company_dir,
        "worker",
        [(worker_id, "a", "b", 1, DEFAULT_TIMESTAMP, "Ops") for worker_id in (5, 6, 7)],
    )
    expected_outcomes = {
        (4, 40): "renumbered",
        (1, 40): "referenced",
        (4, 5): "duplicate",
    }
    expected_outcomes |= dict.fromkeys([(5, 50), (6, 50), (7, 70), (7, 71)], "conflict")
    changes = [
        (change_id, START, "renumber", *ids, *[None] * 5)
        for change_id, ids in enumerate(expected_outcomes)
    ]
    add_parquet_file(company_dir, "worker_changes", changes + changes[:1])
    outcomes_df = queries.renumber_workers(spark, company_dir, store.location).drop(
        "change_id"
    )
    assert to_multiset(outcomes_df) == to_multiset(
        (*ids, outcome) for ids, outcome in expected_outcomes.items()
    )
    assert column(store, "Worker", "worker_id") == [1, 2, 3, 5, 6, 7, 40]


def test_change_log_replay_skips_already_applied_changes(spark, awkward_dir, tmp_path):
    queries.replay_changes(spark, awkward_dir, str(tmp_path))
    execute(Store(spark, str(tmp_path)), "UPDATE Worker SET salary = 5")
    expected = [
        (*row[:3], 5, *row[4:]) for row in brute_force.replay_changes(awkward_dir)[1]
    ]
    assert to_multiset(
        queries.replay_changes(spark, awkward_dir, str(tmp_path))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("job", "is_changed"),
    [
        (queries.insert_bonuses, "inserted"),
        (queries.upsert_workers, "action <> 'unchanged'"),
        (queries.assign_worker_ids, "true"),
    ],
)
def test_jobs_are_idempotent(spark, awkward_dir, tmp_path, job, is_changed):
    first_run_count, second_run_count = (
        job(spark, awkward_dir, str(tmp_path)).filter(is_changed).count()
        for _ in range(2)
    )
    assert first_run_count > 0 == second_run_count


def test_accepts_lossless_casts(store, either_plan):
    assert execute(store, "INSERT INTO Bonus VALUES (2.0, '007', 2020)") == 1
    assert execute(store, "UPDATE Worker SET salary = salary * 1.5") == 4
    assert (2, 7, "2020") in to_multiset(store.snapshot().bonus)
    assert column(store, "Worker", "salary") == [0, 150, 300, 300]


def test_parameter_count_must_match_placeholder_count(store):
    delete_sql = (
        "DELETE FROM Title WHERE worker_title <> 'why?' /* ? */ AND worker_ref_id = ?"
    )
    with pytest.raises(StoreError, match="2 values for 1"):
        execute(store, delete_sql, [1, 2])
    assert execute(store, delete_sql, [1]) == 2


def test_update_and_delete_support_ctes(spark, store):
    with_clause = "WITH Bonus AS (SELECT * FROM Bonus WHERE bonus_amount > ?), paid (id) AS (SELECT worker_ref_id FROM Bonus)"
    assert (
        execute(
            store,
            f"{with_clause} UPDATE Worker SET salary = ? WHERE worker_id IN (TABLE paid)",
            [0, 1],
        )
        == 1
    )
    assert (
        execute(
            store,
            f"{with_clause} DELETE FROM Title WHERE worker_ref_id NOT IN (TABLE paid)",
            [0],
        )
        == 1
    )
    assert column(store, "Worker", "salary") == [0, 1, 200, 200]
    assert spark.table("Bonus").count() == 4 and not spark.catalog.tableExists("paid")


def test_user_table_enforces_primary_and_foreign_keys_and_applies_defaults(store):
    columns = "id BIGINT REFERENCES worker (WORKER_ID), stage STRING DEFAULT 'open'"
    execute(store, f"CREATE TABLE Review ({columns}, PRIMARY KEY (id))")
    execute(
        store,
        "CREATE TABLE Note (id BIGINT, n INT, PRIMARY KEY (id, n), FOREIGN KEY (id) REFERENCES Review (id))",
    )
    assert execute(store, "INSERT INTO Review (id) VALUES (3), (4)") == 2
    assert execute(store, "INSERT INTO Note VALUES (4, 1), (4, 2)") == 2
    expected_errors = {
        "INSERT INTO Review (id) VALUES (4)": "repeated key",
        "INSERT INTO Review (stage) VALUES ('x')": "missing or malformed value",
        "INSERT INTO Review (id) VALUES (77)": "id is not in Worker",
        "UPDATE Note SET n = 1": "repeated key",
        "UPDATE Review SET id = 1 WHERE id = 4": "Note: id still names",
        "UPDATE Worker SET worker_id = 40 WHERE worker_id = 4": "Review: id still names",
        "DELETE FROM Worker WHERE worker_id = 3": "Review: id still names",
        "DELETE FROM Review": "Note: id still names",
        "DROP TABLE Review": "Note.id refers to",
    }
    for statement, error_pattern in expected_errors.items():
        with pytest.raises((IntegrityError, StoreError), match=error_pattern):
            execute(store, statement)
    assert to_multiset(store.snapshot().read("Review")) == to_multiset(
        [(3, "open"), (4, "open")]
    )
    execute(store, "CREATE TABLE Archive AS SELECT * FROM Review")
    assert execute(store, "DELETE FROM Review WHERE id = 3") == 1
    assert execute(store, "DELETE FROM Worker WHERE worker_id = 3") == 1


def test_apply_sql_changes_matches_sqlite(spark, sample_dir, tmp_path):
    expected_counts, expected_tables = brute_force.sql_changes(sample_dir)
    results = queries.apply_sql_changes(spark, sample_dir, str(tmp_path)).collect()
    assert {row.statement_no: row.affected_rows for row in results} == expected_counts
    assert all((row.affected_rows is None) == bool(row.error_text) for row in results)
    assert all(
        to_multiset(Store(spark, str(tmp_path)).snapshot().read(name))
        == to_multiset(expected_tables[name])
        for name in expected_tables
    )


def test_delete_bonuses_records_affected_row_count(spark, company_dir, tmp_path):
    for expected_count in (3, 0):
        queries.delete_bonuses(
            spark, company_dir, str(tmp_path / "store"), before="2021-01-01"
        )
        assert Store(spark, str(tmp_path / "store")).snapshot().affected_rows == {
            "Bonus": expected_count
        }


def test_incremental_replay_matches_full_replay(spark, tmp_path):
    inputs = awkward_data.generate_inputs(seed=4)
    data_dir = write_inputs(tmp_path / "data", inputs | {"worker_changes": []})
    for batch_index in range(3):
        add_parquet_file(
            data_dir, "worker_changes", inputs["worker_changes"][batch_index::3]
        )
        workers_df = queries.replay_changes(spark, data_dir, str(tmp_path / "parts"))
    assert to_multiset(workers_df) == to_multiset(
        brute_force.replay_changes(data_dir)[1]
    )
    queries.replay_changes(spark, data_dir, str(tmp_path / "whole"))
    incremental_snapshot, full_snapshot = (
        Store(spark, str(tmp_path / name)).snapshot() for name in ("parts", "whole")
    )
    assert (
        to_multiset(incremental_snapshot.bonus),
        to_multiset(incremental_snapshot.title),
    ) == (to_multiset(full_snapshot.bonus), to_multiset(full_snapshot.title))

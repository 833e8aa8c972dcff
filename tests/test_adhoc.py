import json

import pytest

from payloom.catalogue import get_equivalent_sql
from payloom.plans.adhoc import queries
from payloom.plans.adhoc.dump import dump_tables
from payloom.plans.adhoc.sql import query
from payloom.plans.changes.statements import execute
from payloom.runtime.session import temporary_settings
from tests.support import (
    SMALL_COMPANY,
    add_parquet_file,
    to_multiset,
    read_input_rows,
    read_json_lines,
    run_sql,
)

# (SQL text, bind parameters, expected status, expected row count). The malicious requests are synthetic test cases.
REQUESTS = [
    ("  select * from WORKER;\n", None, "ok", 4),
    ("SELECT '?' FROM worker /* ? */ WHERE salary BETWEEN ? AND ?", [1, 100], "ok", 1),
    ("SELECT * FROM worker WHERE salary = ?", [None], "ok", 0),
    (
        "SELECT * FROM bonus b JOIN title t ON b.worker_ref_id = t.worker_ref_id ORDER BY 2",
        [],
        "ok",
        4,
    ),
    ("SELECT make_interval(1, 2, 3), array(make_interval(4))", None, "ok", 1),
    ("SELECT * FROM q2", None, "ok", 2),
    (None, None, "empty", None),
    (" \n\t", [1], "empty", None),
    ("SELECT ?", [], "error", None),
    ("SELECT ?", [1, 2], "error", None),
    ("SELECT 1", [1], "error", None),
    ("SELECT 1; SELECT 2", None, "error", None),
    ("SELECT grade FROM worker", None, "error", None),
    ("SELECT raise_error(last_name) FROM worker", None, "error", None),
    ("INSERT INTO bonus VALUES (1, 1, '')", None, "error", None),
    (
        "WITH b AS (SELECT * FROM bonus) INSERT INTO bonus SELECT * FROM b",
        None,
        "error",
        None,
    ),
    ("EXECUTE IMMEDIATE 'DROP VIEW worker'", None, "error", None),
    ("DROP VIEW worker", None, "error", None),
]


def test_sql_requests_run_independently(spark, company_dir, tmp_path):
    add_parquet_file(
        company_dir,
        "sql_requests",
        [(request_id, *request[:2]) for request_id, request in enumerate(REQUESTS)],
    )
    results = sorted(
        queries.measured_sql_requests(
            spark, company_dir, str(tmp_path / "out")
        ).collect()
    )
    assert [(row.status, row.row_count) for row in results] == [
        request[2:] for request in REQUESTS
    ]
    assert all(bool(row.error_text) == (row.status != "ok") for row in results)
    assert to_multiset(read_input_rows(company_dir, "bonus")) == to_multiset(
        SMALL_COMPANY["bonus"]
    )

    joined_rows = [
        json.loads(line) for line in read_json_lines(tmp_path / "out/results/3")
    ]
    assert [(row["bonus_amount"], len(row)) for row in joined_rows] == [
        (40, 6),
        (40, 6),
        (60, 6),
        (60, 6),
    ]
    request_log = {
        entry["request_id"]: entry
        for entry in map(json.loads, read_json_lines(tmp_path / "out/log"))
    }
    assert request_log[0]["sql_text"] == "select * from WORKER;"
    assert request_log[0]["elapsed_ms"] > 0


def test_query_output_preserves_column_names(spark, company_dir, tmp_path):
    queries.adhoc_query(
        spark,
        company_dir,
        str(tmp_path / "out"),
        "SELECT max(last_name) AS Top FROM worker",
    )
    assert read_json_lines(tmp_path / "out") == ['{"Top":"Ås"}']


def test_query_binds_named_parameters(store):
    sql = "SELECT worker_id FROM Worker WHERE salary >= :floor AND department = :unit"
    assert to_multiset(
        query(store.snapshot(), sql, {"unit": "Lab", "floor": 1})
    ) == to_multiset([(3,)])


def test_export_fails_if_output_path_exists(spark, company_dir):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        queries.json_export(spark, company_dir, company_dir)


def test_json_export_round_trips_strings_and_nulls(spark, awkward_dir, either_plan):
    rows = queries.json_export(spark, awkward_dir).collect()
    _, expected = run_sql(
        awkward_dir,
        "SELECT worker_id, concat(first_name, ' ', last_name), worker_title "
        "FROM worker LEFT JOIN title ON worker_ref_id = worker_id",
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    for worker_id, name, title, line in rows:
        assert json.loads(line) == {
            "WORKER_ID": worker_id,
            "FULL_NAME": name,
            "WORKER_TITLE": title,
        }
        assert "\\u" not in line


def test_dump_includes_user_tables_and_excludes_internal_tables(store, tmp_path):
    execute(
        store, "CREATE TABLE NoOne AS SELECT last_name FROM Worker WHERE salary < 0"
    )
    with store.edit() as transaction:
        transaction.ensure("_Journal", "id long")
    summary_df = dump_tables(store.snapshot(), str(tmp_path / "out"))
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "Worker",
        "Bonus",
        "Title",
        "NoOne",
    }
    assert ("NoOne", "LAST_NAME", 0, 0) in to_multiset(summary_df)


def test_query_executes_once_and_preserves_row_order_and_types(
    spark, company_dir, tmp_path
):
    columns = (
        "reflect('java.util.UUID', 'randomUUID') AS token, id, map(id, now()) AS seen"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sql = f"SELECT {columns} FROM range(300) ORDER BY id DESC"
        rows = queries.adhoc_query(
            spark, company_dir, str(tmp_path / "out"), sql
        ).collect()
    assert [row.token for row in rows] == [
        json.loads(line)["token"] for line in read_json_lines(tmp_path / "out")
    ]
    assert [(row.id, *row.seen) for row in rows] == [
        (row_id, row_id) for row_id in reversed(range(300))
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_preset_results_match_equivalent_report_sql(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    presets = queries.preset_catalogue(spark, data_dir, str(tmp_path)).collect()
    exported_sql = [
        json.loads(line)["sql_text"] for line in read_json_lines(tmp_path / "catalogue")
    ]
    assert exported_sql == [row.sql_text for row in presets]
    assert (
        len({row.title for row in presets})
        == len({row.description for row in presets})
        == 6
    )
    for preset in presets:
        columns, rows = run_sql(data_dir, get_equivalent_sql()[preset.report])
        assert [
            tuple(json.loads(line).values())
            for line in read_json_lines(tmp_path / preset.preset_id)
        ] == rows
        assert (preset.column_names, preset.row_count) == (",".join(columns), len(rows))
        assert preset.value_total == pytest.approx(sum(row[-1] for row in rows))
        assert preset.text_chars == sum(
            len(value) for row in rows for value in row if isinstance(value, str)
        )

import json
import re
from pathlib import Path

import pytest

from payloom import cli
from payloom.runtime import session
from tests.support import write_files
from tests.test_loading import EXPORT_FILES


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a CLI runner that uses the test SparkSession and returns parsed output rows, or stderr on failure."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        exit_code = cli.main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return (
            captured.err
            if exit_code
            else [json.loads(line) for line in captured.out.splitlines()]
        )

    return run_command


def test_load_modify_and_report_end_to_end(run, tmp_path):
    store_dir = tmp_path / "store"
    export_dir = write_files(tmp_path / "export", EXPORT_FILES)
    assert {row["file_name"] for row in run("audit_export", export_dir)} == set(
        EXPORT_FILES
    )
    assert [
        row["worker_ref_id"]
        for row in run("scan_export", export_dir, "--table", "bonus")
    ] == ["8", "008"]
    assert run("init", store_dir, export_dir) == [
        {"worker_rows": 2, "bonus_rows": 2, "title_rows": 0}
    ]
    delete_sql = "DELETE FROM Worker WHERE salary < ? AND last_name = ?"
    assert run("sql", store_dir, delete_sql, "--params", 50, "Fox") == [
        {"affected_rows": 1}
    ]
    assert run("last_change", store_dir) == [
        {"table_name": "Worker", "affected_rows": 1}
    ]
    assert run("init", store_dir, export_dir) == [
        {"worker_rows": 1, "bonus_rows": 0, "title_rows": 0}
    ]
    assert run("sql", store_dir, "SELECT first_name FROM worker") == [
        {"first_name": "Eve"}
    ]
    assert run("company_kpis", store_dir) == [
        {"total_workers": 1, "avg_salary": 70.0, "total_bonus": 0}
    ]
    assert [row["change"] for row in run("diff_export", store_dir, export_dir)] == [
        "added"
    ]
    assert [row["table_name"] for row in run("compact", store_dir)] == [
        "Worker",
        "Bonus",
        "Title",
    ]
    assert len(run("dump", store_dir, tmp_path / "dump")) == 3


def test_cli_options_map_to_query_parameters(run, company_dir):
    rows = run(
        "directory_search",
        company_dir,
        "--last-name",
        "_O%",
        "--outside-department",
        "ops",
    )
    assert sorted(row["worker_id"] for row in rows) == [3, 4]


def test_list_tables_includes_columns(run, company_dir):
    columns_by_table = {
        row["table_name"]: row["columns"] for row in run("list_tables", company_dir)
    }
    assert list(columns_by_table) == ["Worker", "Bonus", "Title"]
    assert columns_by_table["Bonus"].startswith("worker_ref_id BIGINT NOT NULL")


def test_list_presets_returns_all_presets(run):
    assert [row["preset_id"] for row in run("list_presets")] == [
        "Q1",
        "Q2",
        "Q3",
        "Q4",
        "Q5",
        "Q6",
    ]


def test_runs_single_preset_by_id(run, company_dir):
    top_department = {"report": "Q4", "department": "Ops", "item": "", "value": 100}
    assert run("run_presets", company_dir, "--ids", "Q4") == [top_department]


def test_sql_can_query_presets(run, company_dir):
    assert run("sql", company_dir, "SELECT count(*) AS leaders FROM Q5") == [
        {"leaders": 3}
    ]


def test_failed_commands_print_error_messages(run, company_dir, tmp_path):
    orphan_export_dir = write_files(
        tmp_path / "export", {"bonus/a.csv": EXPORT_FILES["bonus/a.csv"]}
    )
    assert "Bonus: unknown worker" in run("init", tmp_path / "store", orphan_export_dir)
    assert "only a store can be changed" in run("sql", company_dir, "DELETE FROM Bonus")
    assert "PARSE_SYNTAX_ERROR" in run("sql", company_dir, "SELEKT 1")


def test_backup_and_restore_preserves_changes(run, tmp_path):
    store_dir = tmp_path / "store"
    run("init", store_dir, write_files(tmp_path / "export", EXPORT_FILES))
    run("sql", store_dir, "UPDATE Worker SET salary = 1")
    run("backup", store_dir, tmp_path / "backup")
    assert all(
        row["succeeded"] for row in run("load_export", store_dir, tmp_path / "backup")
    )
    assert run("company_kpis", store_dir) == [
        {"total_workers": 2, "avg_salary": 1.0, "total_bonus": 50}
    ]


def test_first_readme_python_example_runs(spark, tmp_path, monkeypatch, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    write_files(tmp_path / "export", EXPORT_FILES)
    monkeypatch.setattr(session, "build_session", lambda: spark)
    exec(re.sub('"(store|export)"', rf'"{tmp_path}/\1"', example), {})
    assert "Flo Fox" in capsys.readouterr().out

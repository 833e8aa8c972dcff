import json

import pytest

from payloom.operators import groups
from payloom.plans.reports import presets, queries
from payloom.runtime.session import temporary_settings
from payloom.sources.data_folder import open_tables
from tests.support import (
    FORCE_SPLIT_CONF,
    add_parquet_file,
    to_multiset,
    read_json_lines,
)


def values(output_dir):
    return [list(json.loads(line).values()) for line in read_json_lines(output_dir)]


def test_presets_are_written_in_full_and_in_order(spark, company_dir, tmp_path):
    queries.run_presets(spark, company_dir, str(tmp_path / "out"))
    assert values(tmp_path / "out" / "catalogue") == list(
        map(list, presets.build_catalogue(spark).collect())
    )
    assert {
        preset_id: values(tmp_path / "out" / preset_id) for preset_id in presets.PRESETS
    } == {
        "Q1": [["Ops", 150.0], ["Lab", 100.0]],
        "Q2": [["Lab", 2], ["Ops", 2]],
        "Q3": [[200, "Bo Bell, Cy Cole", 2]],
        "Q4": [["Ops", 100]],
        "Q5": [
            ["Lab", 3, "Cy Cole", 200, -5, 195],
            ["Ops", 1, "Ada Ås", 100, 100, 200],
            ["Ops", 2, "Bo Bell", 200, 0, 200],
        ],
        "Q6": [["Lab", "Executive", 200], ["Ops", "Clerk", 200], ["Ops", "Lead", 200]],
    }


def test_single_preset_runs_by_id(spark, company_dir, tmp_path):
    tables = open_tables(spark, company_dir)
    assert to_multiset(
        presets.write_presets(tables, str(tmp_path / "out"), ["Q4"])
    ) == to_multiset([("Q4", "Ops", "", 100)])
    with pytest.raises(ValueError, match="Q7"):
        presets.write_presets(tables, str(tmp_path / "out"), ["Q7"])


def test_skewed_salary_returns_full_name_list_or_raises_above_size_limit(
    spark, company_dir, monkeypatch
):
    worker_ids = range(100, 400)
    add_parquet_file(
        company_dir,
        "worker",
        [
            (worker_id, "Nº", str(worker_id), 50, "", "")
            for worker_id in reversed(worker_ids)
        ],
    )
    expected = [
        (200, "Bo Bell, Cy Cole", 2),
        (50, ", ".join(f"Nº {worker_id}" for worker_id in worker_ids), 300),
    ]
    with temporary_settings(spark, FORCE_SPLIT_CONF):
        assert queries.shared_salaries(spark, company_dir).collect() == expected
        monkeypatch.setattr(groups, "MAX_VALUE_BYTES", 500)
        with pytest.raises(
            groups.ListTooLong, match="'salary': 50.*shared_salary_members"
        ):
            queries.shared_salaries(spark, company_dir)


def test_top_bonus_department_breaks_ties_by_name_ascending(spark, company_dir):
    add_parquet_file(company_dir, "bonus", [(4, 105, "")])
    assert to_multiset(queries.top_bonus_department(spark, company_dir)) == to_multiset(
        [("Lab", 100)]
    )


def test_dashboard_writes_all_four_panels(spark, company_dir, tmp_path):
    queries.dashboard_summary(spark, company_dir, str(tmp_path / "out"))
    assert {
        panel_dir.name: values(panel_dir) for panel_dir in (tmp_path / "out").iterdir()
    } == {
        "company_kpis": [[4, 125.0, 102]],
        "department_summary": [["Lab", 2, 100.0, 200], ["Ops", 2, 150.0, 300]],
        "department_bonus": [["Ops", 100, 1, 50.0], ["Lab", -5, 1, -2.5]],
        "earnings_leaderboard": [
            [1, "Ada Ås", "Ops", "Lead", 100, 200, 300],
            [2, "Bo Bell", "Ops", "Clerk", 200, 0, 200],
            [3, "Cy Cole", "Lab", "Executive", 200, -5, 195],
            [4, "Di Dorn", "Lab", "Executive", 0, 0, 0],
        ],
    }


def test_employee_directory_writes_non_ascii_text_unescaped(
    spark, company_dir, tmp_path
):
    queries.employee_directory(spark, company_dir, str(tmp_path / "out"))
    assert read_json_lines(tmp_path / "out")[0].startswith(
        '{"WORKER_ID":1,"FULL_NAME":"Ada Ås"'
    )

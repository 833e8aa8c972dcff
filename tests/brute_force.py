"""Row-by-row reference implementations for verifying the Spark jobs that cannot be expressed in SQL."""

import csv
import re
import sqlite3
from collections import Counter, defaultdict
from contextlib import closing
from decimal import ROUND_HALF_UP, Decimal

from payloom.schema import BONUS, PAY_TABLES, TITLE, WORKER
from tests.support import read_input_rows


def parse_record(table, fields):
    """Parse a record's text fields into a row, or return None if the record is malformed."""
    if None in fields:
        return None
    row = []
    for name, field in zip(table.columns, fields, strict=True):
        value = field.strip(' "')
        if name in table.integer_columns:
            if not re.fullmatch("[+-]?[0-9]+", value) or int(value) not in range(
                -(2**63), 2**63
            ):
                return None
            value = int(value)
        row.append(value)
    return tuple(row)


def append_load(data_dir):
    """Return the load result of each delivery and the final rows of each table."""
    tables = {table: read_input_rows(data_dir, table.folder) for table in PAY_TABLES}
    deliveries = defaultdict(lambda: defaultdict(list))
    for table in PAY_TABLES:
        for _, delivery_no, _, *fields in read_input_rows(data_dir, table.raw_name):
            deliveries[delivery_no][table] += (
                [parse_record(table, fields)] if fields[0] else []
            )

    load_results = []
    for delivery_no, rows in sorted(deliveries.items()):
        outcome = "malformed"
        if all(None not in rows[table] for table in PAY_TABLES):
            id_counts = Counter(row[0] for row in tables[WORKER] + rows[WORKER])
            has_orphans = any(
                row[0] not in id_counts for row in rows[BONUS] + rows[TITLE]
            )
            outcome = (
                "duplicate"
                if id_counts.total() > len(id_counts)
                else "orphan" if has_orphans else "loaded"
            )
        added = {
            table: rows[table] if outcome == "loaded" else [] for table in PAY_TABLES
        }
        tables = {table: tables[table] + added[table] for table in PAY_TABLES}
        load_results.append((delivery_no, outcome, *map(len, added.values())))
    return load_results, tables


def lenient_load(data_dir):
    known_ids = {row[0] for row in read_input_rows(data_dir, "worker")}
    status_counts = Counter()
    for table in PAY_TABLES:
        for _, _, _, *fields in sorted(read_input_rows(data_dir, table.raw_name)):
            row = parse_record(table, fields)
            if not row:
                status = "malformed" if fields[0] else "skipped"
            elif table is WORKER:
                status = "duplicate" if row[0] in known_ids else "loaded"
                known_ids.add(row[0])
            else:
                status = "loaded" if row[0] in known_ids else "orphan"
            status_counts[table.name, status] += 1
    return [(*key, count) for key, count in status_counts.items()]


def replay_changes(data_dir):
    """Return the outcome of each change and the final workers with their bonus and title counts."""
    workers = {
        worker_id: values for worker_id, *values in read_input_rows(data_dir, "worker")
    }
    bonus_counts, title_counts = (
        Counter(row[0] for row in read_input_rows(data_dir, name) if row[0] in workers)
        for name in ("bonus", "title")
    )
    outcomes = []
    change_log = sorted(
        set(read_input_rows(data_dir, "worker_changes")),
        key=lambda change: (change[1], change[0]),
    )
    for change_id, _, kind, worker_id, _, *values in change_log:
        outcome, cascade_count = "applied", 0
        if kind not in ("insert", "update", "delete"):
            outcome = "ignored"
        elif kind == "insert" and None in (worker_id, *values):
            outcome = "missing_value"
        elif kind == "insert" and worker_id in workers:
            outcome = "duplicate"
        elif kind == "insert":
            workers[worker_id] = values
        elif worker_id not in workers:
            outcome = "no_match"
        elif kind == "update":
            pairs = zip(workers[worker_id], values, strict=True)
            workers[worker_id] = [old if new is None else new for old, new in pairs]
        else:
            del workers[worker_id]
            cascade_count = bonus_counts.pop(worker_id, 0) + title_counts.pop(
                worker_id, 0
            )
        outcomes.append(
            (
                change_id,
                outcome,
                {"applied": 1, "no_match": 0}.get(outcome),
                cascade_count,
            )
        )
    return outcomes, [
        (key, *values, bonus_counts[key], title_counts[key])
        for key, values in workers.items()
    ]


def department_payroll(data_dir):
    _, workers = replay_changes(data_dir)
    salaries_by_department = defaultdict(list)
    for worker in workers:
        salaries_by_department[worker[5]].append(worker[3])
    for department, salaries in salaries_by_department.items():
        mean = (Decimal(sum(salaries)) / len(salaries)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        yield department, len(salaries), sum(salaries), float(mean)


def payroll_bridge(data_dir):
    before, after = (
        {row[0]: (row[5], row[3]) for row in rows}
        for rows in (read_input_rows(data_dir, "worker"), replay_changes(data_dir)[1])
    )
    totals_by_department = defaultdict(Counter)
    for key, (department, salary) in before.items():
        totals_by_department[department].update(
            opening=salary, leavers=0 if key in after else -salary
        )
    for key, (department, salary) in after.items():
        totals_by_department[department].update(
            closing=salary, hires=0 if key in before else salary
        )
    for key in before.keys() & after.keys():
        (old_department, old_salary), (new_department, new_salary) = (
            before[key],
            after[key],
        )
        totals_by_department[new_department].update(pay_changes=new_salary - old_salary)
        if old_department != new_department:
            totals_by_department[old_department].update(transfers_out=-old_salary)
            totals_by_department[new_department].update(transfers_in=old_salary)
    components = (
        "opening",
        "hires",
        "leavers",
        "transfers_in",
        "transfers_out",
        "pay_changes",
    )
    for department, totals in totals_by_department.items():
        assert sum(totals[component] for component in components) == totals["closing"]
        yield department, *(totals[component] for component in components), totals[
            "closing"
        ]


def read_csv_files(data_dir, table):
    """Return the parsed header and records of each of the table's CSV files, keyed by file name."""
    files = defaultdict(list)
    for name, _, line in sorted(read_input_rows(data_dir, "csv_lines")):
        if name.startswith(f"{table.folder}/"):
            text = line if files[name] else line.removeprefix("\N{BYTE ORDER MARK}")
            files[name].append(next(csv.reader([text])))
    return {
        name: (lines[0], [fields for fields in lines[1:] if fields])
        for name, lines in files.items()
    }


def map_fields_to_columns(table, header, fields):
    by_name = dict(zip(header, fields + [None] * len(header), strict=False))
    return [by_name.get(name.upper()) for name in table.columns]


def read_csv_records(data_dir, table):
    files = read_csv_files(data_dir, table)
    return [
        (name, *map_fields_to_columns(table, header, fields))
        for name, (header, rows) in files.items()
        for fields in rows
    ]


def csv_file_audit(data_dir):
    for table in PAY_TABLES:
        expected_columns = [name.upper() for name in table.columns]
        for name, (header, records) in read_csv_files(data_dir, table).items():
            yield (
                name,
                ",".join(column for column in expected_columns if column not in header),
                sum(column not in expected_columns for column in header),
                len(records),
                sum(
                    not map_fields_to_columns(table, header, fields)[0]
                    for fields in records
                ),
                sum(len(fields) < len(header) for fields in records),
                sum(len(fields) > len(header) for fields in records),
            )


def reload_diff(data_dir):
    stored = {row[0]: row for row in read_input_rows(data_dir, "worker")}
    exported = defaultdict(list)
    for _, *fields in read_csv_records(data_dir, WORKER):
        if row := parse_record(WORKER, fields):
            exported[row[0]].append(row)
    for key in stored.keys() | exported.keys():
        stored_row = stored.get(key)
        exported_rows = exported[key]
        if len(exported_rows) > 1:
            yield key, "repeated", "", stored_row and stored_row[3], None
        elif not stored_row:
            yield key, "added", "", None, exported_rows[0][3]
        elif not exported_rows:
            yield key, "removed", "", stored_row[3], None
        elif stored_row != exported_rows[0]:
            fields = zip(WORKER.columns, stored_row, exported_rows[0], strict=True)
            changed_columns = [
                name for name, before, after in fields if before != after
            ]
            yield key, "changed", ",".join(changed_columns), stored_row[
                3
            ], exported_rows[0][3]


def sql_changes(data_dir):
    """Apply the changes to SQLite STRICT tables; return each one's row count (None on error) and the final tables."""
    rows_affected = {}
    with closing(sqlite3.connect(":memory:", isolation_level=None)) as conn:
        for table in PAY_TABLES:
            constraint = (
                "PRIMARY KEY"
                if table is WORKER
                else "REFERENCES Worker ON DELETE CASCADE"
            )
            types = {
                name: "INT" if name in table.integer_columns else "TEXT"
                for name in table.value_columns
            }
            columns = ", ".join(
                f"{name} {sql_type} NOT NULL" for name, sql_type in types.items()
            )
            conn.execute(
                f"CREATE TABLE {table.name} ({table.key} INTEGER NOT NULL {constraint}, {columns}) STRICT"
            )
            conn.execute(
                f"CREATE INDEX {table.folder}_ids ON {table.name} ({table.key})"
            )
            placeholders = ", ".join("?" * len(table.columns))
            conn.executemany(
                f"INSERT INTO {table.name} VALUES ({placeholders})",
                read_input_rows(data_dir, table.folder),
            )
        conn.execute("PRAGMA foreign_keys = ON")
        for change_no, sql, params in sorted(read_input_rows(data_dir, "sql_changes")):
            try:
                rows_affected[change_no] = _execute_and_count_changes(
                    conn, (sql or "").strip(), params or ()
                )
            except sqlite3.Error:
                rows_affected[change_no] = None
        table_names = [table.name for table in PAY_TABLES]
        return rows_affected, {
            name: conn.execute(f"SELECT * FROM {name}").fetchall()
            for name in table_names
        }


def _execute_and_count_changes(conn, sql, params):
    conn.execute(sql or "nothing", params)
    if ctas_match := re.match(r"CREATE TABLE (\w+) AS", sql):
        return conn.execute(f"SELECT count(*) FROM {ctas_match[1]}").fetchone()[0]
    return (
        0
        if sql.startswith(("CREATE", "DROP"))
        else conn.execute("SELECT changes()").fetchone()[0]
    )

"""Schemas for the three pay tables and their input datasets.

Dates are stored as raw strings so that ingestion is lossless;
``payloom.functions.dates`` parses them when a job needs a timestamp.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
TEXT = StringType()
TIME = TimestampNTZType()

DEFAULT_TITLE = "Executive"

# Ingestion metadata added to every raw record.
ARRIVAL_COLUMNS = {"record_id": INTEGER, "delivery_no": INTEGER, "received_at": TIME}


def _nullable_struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _non_nullable_struct(**columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, nullable=False)
            for name, data_type in columns.items()
        ]
    )


@dataclass(frozen=True)
class Table:
    """A table definition. Pay tables have the worker ID first, and ``amount`` names the monetary column."""

    name: str
    schema: StructType
    amount: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def value_columns(self) -> list[str]:
        return self.columns[1:]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    @property
    def integer_columns(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == INTEGER]

    @property
    def text_columns(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == TEXT]

    @property
    def folder(self) -> str:
        """The table's name in a data folder or a CSV export."""
        return self.name.lower()

    @property
    def raw_name(self) -> str:
        """The name of the input dataset containing the table's raw, unvalidated records."""
        return f"{self.folder}_raw"

    @property
    def raw_schema(self) -> StructType:
        return _nullable_struct(**ARRIVAL_COLUMNS, **dict.fromkeys(self.columns, TEXT))


_WORKER_VALUE_COLUMNS = dict(
    first_name=TEXT, last_name=TEXT, salary=INTEGER, joining_date=TEXT, department=TEXT
)

WORKER = Table(
    "Worker",
    _non_nullable_struct(worker_id=INTEGER, **_WORKER_VALUE_COLUMNS),
    amount="salary",
)
BONUS = Table(
    "Bonus",
    _non_nullable_struct(worker_ref_id=INTEGER, bonus_amount=INTEGER, bonus_date=TEXT),
    amount="bonus_amount",
)
TITLE = Table(
    "Title",
    _non_nullable_struct(worker_ref_id=INTEGER, worker_title=TEXT, affected_from=TEXT),
)

CHILD_TABLES = (BONUS, TITLE)
PAY_TABLES = (WORKER, *CHILD_TABLES)

INPUT_SCHEMAS = {
    **{table.folder: table.schema for table in PAY_TABLES},
    **{table.raw_name: table.raw_schema for table in PAY_TABLES},
    "csv_lines": _nullable_struct(file_name=TEXT, line_no=INTEGER, line=TEXT),
    "sql_requests": _nullable_struct(
        request_id=INTEGER, sql_text=TEXT, params=ArrayType(INTEGER)
    ),
    "sql_changes": _nullable_struct(
        statement_no=INTEGER, sql_text=TEXT, params=ArrayType(INTEGER)
    ),
    "worker_changes": _nullable_struct(
        change_id=INTEGER,
        changed_at=TIME,
        kind=TEXT,
        worker_id=INTEGER,
        new_worker_id=INTEGER,
        **_WORKER_VALUE_COLUMNS,
    ),
}


def find_pay_table(name: str) -> Table | None:
    """Look up a pay table by case-insensitive name, returning None if there is no match."""
    return next((table for table in PAY_TABLES if table.folder == name.lower()), None)

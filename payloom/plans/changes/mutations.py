"""Insert, update and delete operations on a draft of the store.

New rows are validated before they are added to a table. A change that violates a constraint raises
``IntegrityError`` and leaves the draft unchanged. Values are never rounded or truncated to fit a column.
Only the files that contain affected rows are rewritten.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NullType,
    StructField,
    StructType,
)

from payloom.functions.evaluation import named
from payloom.operators.integrity import (
    Checks,
    Violation,
    IntegrityError,
    enforce_checks,
    has_duplicate_keys,
)
from payloom.operators.membership import build_key_set
from payloom.operators.sizes import fits_in_one_task, materialize_for_stats
from payloom.plans.changes.new_ids import with_new_ids
from payloom.plans.changes.user_rules import (
    DEFAULT_SQL_METADATA_KEY,
    build_constraint_checks,
    get_primary_key_columns,
    build_dangling_reference_checks,
)
from payloom.plans.quality.rules import ids_unique, values_required, workers_exist
from payloom.plans.reports.earnings import find_worker_references
from payloom.runtime.scratch import materialize
from payloom.runtime.session import run_concurrently
from payloom.schema import CHILD_TABLES, PAY_TABLES, TEXT, WORKER, Table, find_pay_table
from payloom.sources.store import Draft, FileSet, StoreError

logger = logging.getLogger(__name__)

_MATCHED_COLUMN = "_matched"


@dataclass(frozen=True)
class MutationResult:
    """The affected row count and resulting table of an insert or update."""

    affected_rows: int
    _marked_rows: DataFrame

    def table(self, flag_column: str) -> DataFrame:
        """Return the resulting table with a boolean ``flag_column`` that is true for the affected rows."""
        return self._marked_rows.withColumnRenamed(_MATCHED_COLUMN, flag_column)


def insert(draft: Draft, table_name: str, df: DataFrame) -> MutationResult:
    """Insert rows into a table. Columns are matched by name; omitted columns get their default or null.

    Workers without an id are assigned the next available ids, in row order.
    """
    existing_files = draft.files(table_name)
    defaults = {
        field.name: F.expr(field.metadata.get(DEFAULT_SQL_METADATA_KEY, "NULL"))
        for field in existing_files.schema
    }
    values = defaults | _resolve_column_names(
        existing_files.schema, {column: named(column) for column in df.columns}
    )
    assigned = _apply_assignments(
        existing_files.schema, df.withColumn(_MATCHED_COLUMN, F.lit(True)), values
    )
    staged_files, affected_rows = _stage_assigned(draft, table_name, assigned)
    checks = {}
    if find_pay_table(table_name) is WORKER:
        staged_files = _assign_missing_ids(draft, staged_files)
        checks = ids_unique(staged_files.read(), existing_files.read())
    enforce_checks(
        _build_row_checks(
            draft,
            table_name,
            staged_files.read(),
            (existing_files + staged_files).read(),
        )
        | checks
    )
    return _apply_mutation(
        draft, table_name, existing_files, staged_files, affected_rows
    )


def update(
    draft: Draft,
    table_name: str,
    condition: Column,
    assignments: dict[str, Column],
    alias: str | None = None,
    try_first: bool = False,
) -> MutationResult:
    """Update the rows where the condition is true. The condition and all values are evaluated on the old row.

    With ``try_first``, a NOT NULL violation or lossy cast fails before large files are rewritten. This evaluates
    the condition and the values one extra time, so they must be deterministic and should be cheap.
    """
    files = draft.files(table_name)
    values = _resolve_column_names(files.schema, assignments)
    _, touched_files, untouched_files = files.locate(
        _make_row_filter(alias or table_name, condition)
    )
    flagged_df = _flag_matched_rows(
        touched_files.read(), alias or table_name, condition
    )

    def validate_update(rewritten_df: DataFrame, after_df: DataFrame) -> None:
        checks = _build_row_checks(draft, table_name, rewritten_df, after_df)
        if values.keys() & get_primary_key_columns(table_name, files.schema):
            checks |= build_dangling_reference_checks(
                draft, table_name, touched_files.read(), after_df
            )
        if find_pay_table(table_name) is WORKER and WORKER.key in values:
            checks |= _build_renumbering_checks(
                draft, touched_files.read(), rewritten_df, untouched_files.read()
            )
        elif find_pay_table(table_name) is WORKER and (
            fits_in_one_task(rewritten_df)
            or has_duplicate_keys(rewritten_df, WORKER.key)
        ):
            checks |= ids_unique(rewritten_df)
        enforce_checks(checks)

    assigned = _apply_assignments(files.schema, flagged_df, values, keep_others=True)
    if (
        try_first
        and not fits_in_one_task(flagged_df)
        and _violates_not_null(table_name, files.schema, assigned, list(values))
    ):
        preview_df = assigned.rows.select(*assigned.stored)
        validate_update(
            preview_df,
            untouched_files.read().unionByName(preview_df.drop(_MATCHED_COLUMN)),
        )
    staged_files, affected_rows = _stage_assigned(draft, table_name, assigned)
    validate_update(staged_files.read(), (untouched_files + staged_files).read())
    return _apply_mutation(
        draft, table_name, untouched_files, staged_files, affected_rows
    )


def delete(
    draft: Draft, table_name: str, condition: Column, alias: str | None = None
) -> int:
    """Delete the rows where the condition is true (not false or null) and return their count.

    Deleting workers cascades to their bonuses and titles; cascaded rows are not counted.
    """
    if find_pay_table(table_name) is WORKER:
        return _cascade_delete(
            draft, draft.worker.alias(alias or table_name).filter(condition)
        )
    deleted_count, touched_files, untouched_files = draft.files(table_name).locate(
        _make_row_filter(alias or table_name, condition)
    )
    if deleted_count:
        observation = Observation()
        flagged_df = _flag_matched_rows(
            touched_files.read(), alias or table_name, condition
        ).observe(observation, F.count_if(_MATCHED_COLUMN).alias("rows"))
        remaining_files = untouched_files + draft.stage(
            flagged_df.filter(~F.col(_MATCHED_COLUMN)).drop(_MATCHED_COLUMN)
        )
        enforce_checks(
            build_dangling_reference_checks(
                draft, table_name, touched_files.read(), remaining_files.read()
            )
        )
        draft.put(table_name, remaining_files)
        deleted_count = observation.get["rows"]
    return _record_affected_rows(draft, table_name, deleted_count)


def delete_workers(draft: Draft, ids_df: DataFrame) -> int:
    """Delete the stored workers in ``ids_df.worker_id`` with their bonuses and titles; return the worker count."""
    distinct_ids_df = ids_df.select("worker_id").distinct()
    return _cascade_delete(
        draft, draft.worker.join(distinct_ids_df, "worker_id", "left_semi")
    )


def _cascade_delete(draft: Draft, workers_df: DataFrame) -> int:
    ids_df = materialize(workers_df.select("worker_id"))
    enforce_checks(
        build_dangling_reference_checks(draft, WORKER.name, ids_df, ids_df.limit(0))
    )
    return _record_affected_rows(
        draft, WORKER.name, delete_worker_rows(draft, PAY_TABLES, ids_df)[WORKER]
    )


def replace_workers(draft: Draft, worker_files: FileSet) -> None:
    """Overwrite the Worker table with staged files. Fails if this would orphan a foreign key in a user table."""
    enforce_checks(
        build_dangling_reference_checks(
            draft, WORKER.name, draft.worker, worker_files.read()
        )
    )
    draft.put(WORKER.name, worker_files.with_schema(WORKER.schema))


def delete_worker_rows(
    draft: Draft, tables: tuple[Table, ...], ids_df: DataFrame
) -> dict[Table, int]:
    """Delete the rows for the given distinct worker ids from each table, skipping tables that do not exist."""
    existing_tables = [table for table in tables if table.name in draft]
    deleted_counts = run_concurrently(
        draft.spark,
        lambda table: delete_by_keys(draft, table.name, ids_df.toDF(table.key)),
        existing_tables,
    )
    return dict(zip(existing_tables, deleted_counts, strict=True))


def delete_by_keys(draft: Draft, table_name: str, keys_df: DataFrame) -> int:
    """Delete the rows that match a DataFrame of distinct keys and return their count. Does not cascade."""
    files = draft.files(table_name)
    key_set = build_key_set(keys_df, files.read())
    deleted_count, touched_files, untouched_files = files.locate(key_set.listed)
    if deleted_count:
        draft.put(
            table_name,
            untouched_files + draft.stage(key_set.unlisted(touched_files.read())),
        )
    return deleted_count


class _AssignmentResult(NamedTuple):
    """Flagged rows with their uncast values, the output columns, and each row's first value with a lossy cast."""

    rows: DataFrame
    stored: list[Column]
    misfit: Column

    def misfit_figures(self) -> tuple[Column, Column]:
        return F.count(self.misfit).alias("misfits"), F.min(self.misfit).alias(
            "example"
        )


def _apply_assignments(
    schema: StructType,
    flagged_df: DataFrame,
    values: dict[str, Column],
    keep_others: bool = False,
) -> _AssignmentResult:
    """Assign the values to the rows flagged as matched."""
    is_matched = F.col(_MATCHED_COLUMN)
    temp_names = {column: f"_given_{index}" for index, column in enumerate(values)}
    assigned_df = flagged_df.withColumns(
        {
            temp_names[column]: F.when(is_matched, value)
            for column, value in values.items()
        }
    )
    lossy_values = (
        _lossy_cast_value(
            schema[column], F.col(temp_name), assigned_df.schema[temp_name].dataType
        )
        for column, temp_name in temp_names.items()
    )

    def build_output_column(field: StructField) -> Column:
        if field.name not in temp_names:
            return named(field.name)
        value = F.col(temp_names[field.name]).try_cast(field.dataType)
        return (
            F.when(is_matched, value).otherwise(named(field.name))
            if keep_others
            else value
        ).alias(field.name)

    return _AssignmentResult(
        assigned_df,
        [*map(build_output_column, schema), is_matched],
        F.coalesce(*lossy_values),
    )


def _violates_not_null(
    table_name: str, schema: StructType, assigned: _AssignmentResult, columns: list[str]
) -> bool:
    """Return whether a non-nullable column is assigned a null. Raises ``IntegrityError`` on a lossy cast."""
    output_columns = dict(zip(schema.names, assigned.stored[:-1], strict=True))
    null_conditions = (
        output_columns[column].isNull()
        for column in columns
        if not schema[column].nullable
    )
    null_count = F.count_if(
        F.col(_MATCHED_COLUMN) & reduce(or_, null_conditions, F.lit(False))
    ).alias("missing")
    (metrics,) = assigned.rows.agg(null_count, *assigned.misfit_figures()).collect()
    _raise_on_lossy_casts(table_name, metrics.asDict())
    return metrics.missing > 0


def _stage_assigned(
    draft: Draft, table_name: str, assigned: _AssignmentResult
) -> tuple[FileSet, int]:
    """Stage the output columns and count the matched rows in the same pass.

    Raises ``IntegrityError`` if a value cannot be cast to its column's type without loss.
    """
    observation = Observation()
    observed_df = assigned.rows.observe(
        observation,
        F.count_if(_MATCHED_COLUMN).alias("rows"),
        *assigned.misfit_figures(),
    )
    files = draft.stage(observed_df.select(*assigned.stored))
    _raise_on_lossy_casts(table_name, observation.get)
    return files, observation.get["rows"]


def _raise_on_lossy_casts(table_name: str, metrics: dict) -> None:
    if metrics["misfits"]:
        raise IntegrityError(
            [
                Violation(
                    table_name,
                    "value does not fit its column",
                    metrics["misfits"],
                    metrics["example"],
                )
            ]
        )


def _lossy_cast_value(
    field: StructField, value: Column, source_type: DataType
) -> Column:
    """Return the value as JSON if casting it to the field's type would fail or change it, otherwise null.

    Strings may use any format that Spark can parse, and floating-point columns are inherently approximate.
    """
    cast_value = value.try_cast(field.dataType)
    is_lossy = value.isNotNull() & cast_value.isNull()
    if source_type not in (field.dataType, TEXT, NullType()) and field.dataType not in (
        TEXT,
        FloatType(),
        DoubleType(),
    ):
        is_lossy |= ~cast_value.try_cast(source_type).eqNullSafe(value)
    return F.when(is_lossy, F.to_json(F.struct(value.alias(field.name))))


def _assign_missing_ids(draft: Draft, staged_files: FileSet) -> FileSet:
    """Return the staged worker files, restaged with generated ids if any id is null."""
    workers_df = staged_files.read()
    if workers_df.filter(F.col(WORKER.key).isNull()).isEmpty():
        return staged_files
    order_columns = {
        "_file": F.col("_metadata.file_name"),
        "_row": F.col("_metadata.row_index"),
    }
    return draft.stage(
        with_new_ids(
            workers_df.withColumns(order_columns), list(order_columns), draft.worker
        ).drop(*order_columns)
    )


def _record_affected_rows(draft: Draft, table_name: str, affected_rows: int) -> int:
    """Record the affected row count so that it is committed with the change."""
    table_name = draft.resolve(table_name)
    draft.affected_rows[table_name] = (
        draft.affected_rows.get(table_name, 0) + affected_rows
    )
    logger.info("Changed %s: affected_rows=%d", table_name, affected_rows)
    return affected_rows


def _apply_mutation(
    draft: Draft,
    table_name: str,
    untouched_files: FileSet,
    staged_files: FileSet,
    affected_rows: int,
) -> MutationResult:
    draft.put(table_name, untouched_files + staged_files)
    flagged_df = (
        untouched_files.read()
        .withColumn(_MATCHED_COLUMN, F.lit(False))
        .unionByName(staged_files.read())
    )
    return MutationResult(
        _record_affected_rows(draft, table_name, affected_rows), flagged_df
    )


def _make_row_filter(alias: str, condition: Column) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.alias(alias).filter(condition)


def _flag_matched_rows(df: DataFrame, alias: str, condition: Column) -> DataFrame:
    return df.alias(alias).withColumn(
        _MATCHED_COLUMN, F.coalesce(condition, F.lit(False))
    )


def _resolve_column_names(
    schema: StructType, values: dict[str, Column]
) -> dict[str, Column]:
    """Re-key the values by the schema's column names, matching case-insensitively."""
    canonical_names = {name.lower(): name for name in schema.names}
    if unknown_columns := [
        name for name in values if name.lower() not in canonical_names
    ]:
        raise StoreError(f"no such column: {', '.join(unknown_columns)}")
    return {canonical_names[name.lower()]: value for name, value in values.items()}


def _build_row_checks(
    draft: Draft, table_name: str, flagged_df: DataFrame, after_df: DataFrame
) -> Checks:
    """Build the constraint checks for the affected rows. Existing violations in other rows are ignored."""
    table = find_pay_table(table_name) or Table(
        table_name, draft.files(table_name).schema
    )
    affected_df = flagged_df.filter(F.col(_MATCHED_COLUMN)).drop(_MATCHED_COLUMN)
    checks = values_required(table, affected_df)
    if table in CHILD_TABLES:
        checks |= workers_exist(table, affected_df, draft.worker)
    elif table is not WORKER:
        checks |= build_constraint_checks(draft, table_name, affected_df, after_df)
    return checks


def _build_renumbering_checks(
    draft: Draft, before_df: DataFrame, after_df: DataFrame, untouched_df: DataFrame
) -> Checks:
    """Build checks that new ids are unique and, since id changes do not cascade, orphan no bonus or title."""
    checks = ids_unique(after_df, untouched_df)
    removed_ids_df = materialize_for_stats(
        before_df.select(WORKER.key).join(after_df, WORKER.key, "left_anti")
    )
    for table in CHILD_TABLES:
        if table.name in draft:
            checks |= workers_exist(
                table,
                find_worker_references(draft.read(table.name), removed_ids_df),
                after_df,
            )
    return checks

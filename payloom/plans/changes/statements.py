"""Execution of SQL statements that modify the store.

Spark can parse ``UPDATE`` and ``DELETE`` but cannot run them on Parquet. Each statement is therefore parsed
by Spark, and its conditions, values and queries are passed unchanged to the functions in ``mutations``.
This is the only module that handles Spark's parsed plans.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import CharType, DataType, StructField, StructType, VarcharType

from payloom.plans.changes import mutations, user_rules
from payloom.runtime.session import temporary_settings
from payloom.schema import TEXT, WORKER, find_pay_table
from payloom.sources.store import Draft, Store, StoreError

_KEY = "PrimaryKeyConstraint"
_REFERENCE = "ForeignKeyConstraint"
# Without this, a join to a cached subquery writes one file per shuffle partition, regardless of row count.
_COALESCE_CACHED_PARTITIONS_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def execute(store: Store, sql_text: str, params: Sequence = ()) -> int:
    """Run one statement atomically and return the affected row count. ``params`` bind to its ``?`` placeholders.

    Supports ``INSERT``, ``UPDATE``, ``DELETE``, ``CREATE TABLE``, ``DROP TABLE``, and ``ALTER TABLE``
    with ``ADD COLUMN`` or ``RENAME TO``. The first three may follow a ``WITH`` clause. A new table may have
    NOT NULL columns, defaults, a primary key and foreign keys. The pay tables cannot be dropped or altered.
    """
    statement = _Statement.parse(store.spark, sql_text, params)
    if statement.kind not in _HANDLERS:
        raise StoreError(f"not a supported change: {statement.kind}")
    with store.edit() as draft:
        draft.register_views()
        with statement.named_subqueries():
            affected_rows = _HANDLERS[statement.kind](draft, statement)
    draft.register_views()
    return affected_rows


def is_change_statement(
    spark: SparkSession, sql_text: str, params: Sequence = ()
) -> bool:
    """Return whether the SQL is a type of statement that ``execute`` supports."""
    return _Statement.parse(spark, sql_text, params).kind in _HANDLERS


@dataclass(frozen=True)
class _Statement:
    """A statement's parsed logical plan and its optional ``WITH`` clause."""

    spark: SparkSession
    plan: JavaObject
    with_clause: JavaObject | None = None

    @classmethod
    def parse(
        cls, spark: SparkSession, sql_text: str, params: Sequence
    ) -> "_Statement":
        session, jvm = spark._jsparkSession, spark._jvm
        if not sql_text.strip():
            raise StoreError("the statement is empty")
        if (placeholder_count := _count_placeholders(spark, sql_text)) != len(params):
            raise StoreError(f"{len(params)} values for {placeholder_count} ? marks")
        literals = jvm.PythonUtils.toSeq(
            [session.expression(F.lit(value)._jc) for value in params]
        )
        param_context = (
            jvm.org.apache.spark.sql.catalyst.parser.PositionalParameterContext(
                literals
            )
        )
        plan = (
            session.sessionState()
            .sqlParser()
            .parsePlanWithParameters(sql_text, param_context)
        )
        if plan.nodeName() == "UnresolvedWith":
            return cls(spark, plan.child(), plan)
        return cls(spark, plan)

    @property
    def kind(self) -> str:
        return self.plan.nodeName()

    def column(self, expression: JavaObject) -> Column:
        return Column(
            self.spark._jvm.org.apache.spark.sql.classic.ExpressionUtils.column(
                expression
            )
        )

    def query(self) -> DataFrame:
        return self._rows(self.plan.query())

    @contextmanager
    def named_subqueries(self) -> Iterator[None]:
        """Register each CTE of the ``WITH`` clause as a temporary view for the duration of the block."""
        cte_relations = (
            _seq_to_list(self.with_clause.cteRelations()) if self.with_clause else []
        )
        parser = self.spark._jsparkSession.sessionState().sqlParser()
        catalog = self.spark.catalog
        views = {}
        for name in (relation._1() for relation in cte_relations):
            body = self.spark._jvm.PythonUtils.toSeq(
                [parser.parsePlan(f"TABLE `{name}`")]
            )
            views[name] = self._rows(self.with_clause.withNewChildren(body))
        with ExitStack() as cleanup:
            for name, cte_df in views.items():
                if (
                    self.spark._jsparkSession.sessionState()
                    .catalog()
                    .getRawTempView(name)
                    .isDefined()
                ):
                    cleanup.callback(
                        self.spark.table(f"`{name}`").createTempView, f"`{name}`"
                    )
                catalog.dropTempView(name)
                cte_df.createTempView(f"`{name}`")
                cleanup.callback(catalog.dropTempView, name)
            yield

    @contextmanager
    def kept_summaries(self, filter_plan: JavaObject | None) -> Iterator[None]:
        """Cache a filter's deterministic, uncorrelated aggregate subqueries for the duration of the block.

        A mutation evaluates its condition twice: to find the affected files and to rewrite them.
        """
        patterns = self.spark._jvm.org.apache.spark.sql.catalyst.trees.TreePattern
        with ExitStack() as cleanup:
            for plan in _seq_to_list(filter_plan.subqueries()) if filter_plan else []:
                is_aggregate = any(
                    map(
                        plan.containsPattern,
                        [patterns.AGGREGATE(), patterns.DISTINCT_LIKE()],
                    )
                )
                if (
                    is_aggregate
                    and plan.deterministic()
                    and not plan.containsPattern(patterns.OUTER_REFERENCE())
                ):
                    subquery_df = self._rows(plan)
                    if subquery_df.storageLevel == StorageLevel.NONE:
                        with temporary_settings(
                            self.spark, _COALESCE_CACHED_PARTITIONS_SETTINGS
                        ):
                            cleanup.callback(
                                subquery_df.persist(StorageLevel.DISK_ONLY).unpersist
                            )
            yield

    def _rows(self, query_plan: JavaObject) -> DataFrame:
        jdf = self.spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            self.spark._jsparkSession, query_plan
        )
        return DataFrame(jdf, self.spark)

    def target(self) -> tuple[str, str | None]:
        """Return the target table's name and its alias, if any."""
        table = self.plan.table()
        if table.nodeName() == "SubqueryAlias":
            return _parse_table_name(table.child().multipartIdentifier()), table.alias()
        return _parse_table_name(table.multipartIdentifier()), None


def _count_placeholders(spark: SparkSession, sql_text: str) -> int:
    """Count the ``?`` placeholders outside quotes and comments. Spark's parser would ignore extra parameters."""
    lexer_class = spark._jvm.org.apache.spark.sql.catalyst.parser.SqlBaseLexer
    char_stream = spark._jvm.org.antlr.v4.runtime.CharStreams.fromString(
        sql_text.upper()
    )
    tokens = spark._jvm.org.antlr.v4.runtime.CommonTokenStream(lexer_class(char_stream))
    tokens.fill()
    return len(tokens.getTokens(0, tokens.size() - 1, lexer_class.QUESTION) or ())


def _seq_to_list(sequence: JavaObject) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


def _parse_table_name(name_parts: JavaObject) -> str:
    table_name = ".".join(_seq_to_list(name_parts))
    if not re.fullmatch(r"[^\W_]\w*", table_name):
        raise StoreError(
            f"a table name is a single word that does not start with an underscore: {table_name}"
        )
    return table_name


def _require_user_table(table_name: str) -> str:
    if find_pay_table(table_name):
        raise StoreError(f"the definition of {table_name} is fixed")
    return table_name


def _require_unreferenced_table(
    draft: Draft, table_name: str, but_by_itself: bool = False
) -> str:
    for child_table, column in user_rules.find_referencing_columns(draft, table_name):
        if not (but_by_itself and child_table == draft.resolve(table_name)):
            raise StoreError(f"{child_table}.{column} refers to {table_name}")
    return table_name


def _check_name_available(
    draft: Draft, table_name: str, exist_ok: bool = False
) -> bool:
    if table_name in draft and not exist_ok:
        raise StoreError(f"table {table_name} already exists")
    return table_name not in draft


def _build_struct_field(column_name: str, definition: JavaObject) -> StructField:
    data_type = DataType.fromDDL(definition.dataType().sql())
    is_char_type = isinstance(data_type, CharType | VarcharType)
    return StructField(
        column_name, TEXT if is_char_type else data_type, definition.nullable()
    )


def _reject_unsupported(is_used: bool, feature: str) -> None:
    if is_used:
        raise StoreError(f"not supported: {feature}")


def _reject_duplicate_columns(columns: list[str]) -> None:
    _reject_unsupported(
        len({name.lower() for name in columns}) < len(columns), "naming a column twice"
    )


def _insert(draft: Draft, statement: _Statement) -> int:
    plan = statement.plan
    source_df = statement.query()
    _reject_unsupported(
        plan.overwrite() or plan.partitionSpec().nonEmpty(), "OVERWRITE and PARTITION"
    )
    table_name, _ = statement.target()
    specified_columns = (
        source_df.columns if plan.byName() else _seq_to_list(plan.userSpecifiedCols())
    )
    columns = specified_columns or draft.files(table_name).schema.names
    _reject_duplicate_columns(columns)
    if len(columns) != len(source_df.columns):
        raise StoreError(f"{len(source_df.columns)} values for {len(columns)} columns")
    return mutations.insert(draft, table_name, source_df.toDF(*columns)).affected_rows


def _update(draft: Draft, statement: _Statement) -> int:
    table_name, alias = statement.target()
    where_clause = statement.plan.condition()
    condition = (
        statement.column(where_clause.get())
        if where_clause.isDefined()
        else F.lit(True)
    )
    set_clauses = [
        (_seq_to_list(assignment.key().nameParts()), assignment.value())
        for assignment in _seq_to_list(statement.plan.assignments())
    ]
    for (*qualifier, column), _ in set_clauses:
        if [part.lower() for part in qualifier] not in (
            [],
            [(alias or table_name).lower()],
        ):
            raise StoreError(f"no such column: {'.'.join([*qualifier, column])}")
    _reject_duplicate_columns([name_parts[-1] for name_parts, _ in set_clauses])
    assignments = {
        name_parts[-1]: statement.column(value) for name_parts, value in set_clauses
    }
    filter_plan = _resolve_plan(draft, statement, condition)
    values_plan = _resolve_plan(draft, statement, condition, *assignments.values())
    can_prevalidate = (
        values_plan is not None
        and values_plan.deterministic()
        and values_plan.subqueriesAll().isEmpty()
    )
    with statement.kept_summaries(filter_plan):
        return mutations.update(
            draft, table_name, condition, assignments, alias, try_first=can_prevalidate
        ).affected_rows


def _delete(draft: Draft, statement: _Statement) -> int:
    table_name, alias = statement.target()
    condition = statement.column(statement.plan.condition())
    # Deleting workers evaluates the condition only once, to get their ids, so no caching is needed.
    filter_plan = (
        None
        if find_pay_table(table_name) is WORKER
        else _resolve_plan(draft, statement, condition)
    )
    with statement.kept_summaries(filter_plan):
        return mutations.delete(draft, table_name, condition, alias)


def _resolve_plan(
    draft: Draft, statement: _Statement, condition: Column, *values: Column
) -> JavaObject | None:
    """Return the analyzed plan for the target's matching rows, projected to ``values`` if given.

    Returns None if analysis fails, leaving the mutation to report the error.
    """
    table_name, alias = statement.target()
    try:
        matched_df = draft.read(table_name).alias(alias or table_name).filter(condition)
        return (
            (matched_df.select(*values) if values else matched_df)
            ._jdf.queryExecution()
            .analyzed()
        )
    except AnalysisException:
        return None


def _create_table_as_select(draft: Draft, statement: _Statement) -> int:
    table_name = _parse_table_name(statement.plan.name().nameParts())
    if not _check_name_available(draft, table_name, statement.plan.ignoreIfExists()):
        return 0
    files = draft.stage(statement.query())
    draft.put(
        _require_user_table(table_name),
        files.with_schema(user_rules.strip_constraints(files.schema)),
    )
    return draft.read(table_name).count()


def _create_table(draft: Draft, statement: _Statement) -> int:
    plan = statement.plan
    table_name = _parse_table_name(plan.name().nameParts())
    columns = _seq_to_list(plan.columns())
    fields = {
        column.name().lower(): _parse_column_definition(column) for column in columns
    }
    _reject_unsupported(not columns, "a table without columns")
    _reject_duplicate_columns([column.name() for column in columns])
    # Add the primary key first, since a foreign key may be self-referencing.
    for constraint in sorted(
        _seq_to_list(plan.tableSpec().constraints()),
        key=lambda node: node.nodeName() != _KEY,
    ):
        _add_constraint(draft, table_name, fields, constraint)
    if _check_name_available(draft, table_name, plan.ignoreIfExists()):
        draft.ensure(_require_user_table(table_name), StructType(list(fields.values())))
    return 0


def _parse_column_definition(column: JavaObject) -> StructField:
    _reject_unsupported(
        column.generationExpression().isDefined()
        or column.identityColumnSpec().isDefined(),
        "generated values",
    )
    field = _build_struct_field(column.name(), column)
    if column.defaultValue().isDefined():
        field.metadata[user_rules.DEFAULT_SQL_METADATA_KEY] = (
            column.defaultValue().get().originalSQL()
        )
    return field


def _add_constraint(
    draft: Draft,
    table_name: str,
    fields: dict[str, StructField],
    constraint: JavaObject,
) -> None:
    """Record a primary key or foreign key constraint in the metadata of the fields it covers."""
    constraint_type = constraint.nodeName()
    _reject_unsupported(
        constraint_type not in (_KEY, _REFERENCE),
        "constraints other than NOT NULL, PRIMARY KEY and REFERENCES",
    )
    column_names = _seq_to_list(
        constraint.columns() if constraint_type == _KEY else constraint.childColumns()
    )
    if unknown_columns := [
        column for column in column_names if column.lower() not in fields
    ]:
        raise StoreError(f"no such column: {', '.join(unknown_columns)}")
    constrained_fields = [fields[column.lower()] for column in column_names]
    if constraint_type == _KEY:
        for field in constrained_fields:
            field.nullable, field.metadata[user_rules.PRIMARY_KEY_METADATA_KEY] = (
                False,
                True,
            )
        return
    parent_table = _parse_table_name(constraint.parentTableId())
    is_self_reference = parent_table.lower() == table_name.lower()
    parent_key = user_rules.get_primary_key_columns(
        parent_table,
        (
            StructType(list(fields.values()))
            if is_self_reference
            else draft.files(parent_table).schema
        ),
    )
    referenced_columns = _seq_to_list(constraint.parentColumns())
    references_primary_key = (
        len(constrained_fields) == len(parent_key) == len(referenced_columns) == 1
        and referenced_columns[0].lower() == parent_key[0].lower()
    )
    _reject_unsupported(
        not references_primary_key, "references to anything but a key of one column"
    )
    constrained_fields[0].metadata[user_rules.REFERENCES_METADATA_KEY] = (
        table_name if is_self_reference else draft.resolve(parent_table)
    )


def _drop_table(draft: Draft, statement: _Statement) -> int:
    table_name = _require_user_table(
        _parse_table_name(statement.plan.child().nameParts())
    )
    if table_name in draft or not statement.plan.ifExists():
        draft.drop(_require_unreferenced_table(draft, table_name, but_by_itself=True))
    return 0


def _add_columns(draft: Draft, statement: _Statement) -> int:
    table_name, _ = statement.target()
    files = draft.files(_require_user_table(table_name))
    columns = _seq_to_list(statement.plan.columnsToAdd())
    for column in columns:
        _reject_unsupported(
            column.default().isDefined() or not column.nullable(),
            "new columns that need a value",
        )
    schema = StructType(
        [
            *files.schema,
            *(_build_struct_field(column.colName(), column) for column in columns),
        ]
    )
    _reject_duplicate_columns(schema.names)
    draft.put(table_name, files.with_schema(schema))
    return 0


def _rename_table(draft: Draft, statement: _Statement) -> int:
    old_name = _require_user_table(
        _parse_table_name(statement.plan.child().multipartIdentifier())
    )
    new_name = _require_user_table(_parse_table_name(statement.plan.newName()))
    if _check_name_available(draft, new_name):
        draft.put(new_name, draft.files(_require_unreferenced_table(draft, old_name)))
        draft.drop(old_name)
    return 0


_HANDLERS = {
    "InsertIntoStatement": _insert,
    "UpdateTable": _update,
    "DeleteFromTable": _delete,
    "CreateTableAsSelect": _create_table_as_select,
    "CreateTable": _create_table,
    "DropTable": _drop_table,
    "AddColumns": _add_columns,
    "RenameTable": _rename_table,
}

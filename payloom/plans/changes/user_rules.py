"""Primary keys, foreign keys and defaults declared in ``CREATE TABLE``, and the checks that enforce them.

They are stored in the table's column metadata. A foreign key references a table with a single-column primary
key and restricts deletes of the referenced rows: unlike with bonuses and titles, deletes do not cascade.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from payloom.functions.evaluation import named
from payloom.operators.integrity import Checks, find_duplicate_keys, find_orphan_keys
from payloom.operators.sizes import prefilter_lookup
from payloom.schema import WORKER, find_pay_table
from payloom.sources.store import Snapshot

PRIMARY_KEY_METADATA_KEY = "payloom.key"
REFERENCES_METADATA_KEY = "payloom.references"
DEFAULT_SQL_METADATA_KEY = "payloom.default"


def get_primary_key_columns(table_name: str, schema: StructType) -> list[str]:
    """Return the table's primary key columns, or an empty list if it has no primary key."""
    return (
        [WORKER.key]
        if find_pay_table(table_name) is WORKER
        else [f.name for f in schema if f.metadata.get(PRIMARY_KEY_METADATA_KEY)]
    )


def find_referencing_columns(
    snapshot: Snapshot, parent_table: str
) -> Iterator[tuple[str, str]]:
    """Yield the table and column of each foreign key that references ``parent_table``."""
    for table_name, files in list(snapshot.tables.items()):
        yield from (
            (table_name, f.name)
            for f in files.schema
            if f.metadata.get(REFERENCES_METADATA_KEY) == snapshot.resolve(parent_table)
        )


def strip_constraints(schema: StructType) -> StructType:
    """Keep only column names and types, so a table created from a query does not inherit source constraints."""
    return StructType([StructField(field.name, field.dataType) for field in schema])


def build_constraint_checks(
    snapshot: Snapshot, table_name: str, affected_df: DataFrame, after_df: DataFrame
) -> Checks:
    """Build primary and foreign key checks for ``affected_df``. ``after_df`` is the user table after the change."""
    schema = snapshot.files(table_name).schema
    checks = {}
    if key_columns := get_primary_key_columns(table_name, schema):
        matching_keys_df = prefilter_lookup(after_df, affected_df, key_columns).select(
            F.struct(*map(named, key_columns)).alias("key")
        )
        checks[table_name, "repeated key"] = find_duplicate_keys(
            matching_keys_df, "key"
        )
    for field in schema:
        if parent_table := field.metadata.get(REFERENCES_METADATA_KEY):
            (parent_key,) = get_primary_key_columns(
                parent_table, snapshot.files(parent_table).schema
            )
            parent_keys_df = _select_as_key(
                (
                    after_df
                    if parent_table == snapshot.resolve(table_name)
                    else snapshot.read(parent_table)
                ),
                parent_key,
            )
            orphan_keys_df = find_orphan_keys(
                _select_as_key(affected_df, field.name), "key", parent_keys_df, "key"
            )
            checks[table_name, f"{field.name} is not in {parent_table}"] = (
                orphan_keys_df
            )
    return checks


def build_dangling_reference_checks(
    snapshot: Snapshot, table_name: str, before_df: DataFrame, after_df: DataFrame
) -> Checks:
    """Build checks that no foreign key references a key present in ``before_df`` but missing from ``after_df``."""
    checks = {}
    for child_table, column in find_referencing_columns(snapshot, table_name):
        (primary_key,) = get_primary_key_columns(
            table_name, snapshot.files(table_name).schema
        )
        foreign_keys_df = _select_as_key(
            (
                after_df
                if child_table == snapshot.resolve(table_name)
                else snapshot.read(child_table)
            ),
            column,
        ).distinct()
        affected_keys_df = foreign_keys_df.join(
            _select_as_key(before_df, primary_key), "key", "left_semi"
        )
        orphan_keys_df = find_orphan_keys(
            affected_keys_df, "key", _select_as_key(after_df, primary_key), "key"
        )
        checks[child_table, f"{column} still names a row of {table_name}"] = (
            orphan_keys_df
        )
    return checks


def _select_as_key(df: DataFrame, column: str) -> DataFrame:
    return df.select(named(column).alias("key"))

"""Cleaning rules shared by all loads for parsing raw text records into typed rows."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.evaluation import evaluate_once, filter_not_null
from payloom.functions.text import strict_integer, trimmed
from payloom.schema import Table


@cache
def has_key(table: Table) -> Column:
    """Return a predicate that the untrimmed worker id is neither null nor empty. Loads skip records that fail it."""
    return F.col(table.key).isNotNull() & (F.col(table.key) != "")


def clean_records(
    records: DataFrame, table: Table, *passthrough_cols: Column | str
) -> DataFrame:
    """Select ``passthrough_cols`` followed by the table's columns, trimmed and cast to their types.

    Missing fields and invalid integers become null, so a record is malformed if and only if its cleaned
    row contains a null.
    """
    integers = F.struct(
        *(strict_integer(name).alias(name) for name in table.integer_columns)
    )
    cleaned_cols = (
        (
            F.col("_integers")[name] if name in table.integer_columns else trimmed(name)
        ).alias(name)
        for name in table.columns
    )
    return records.withColumn("_integers", evaluate_once(integers)).select(
        *passthrough_cols, *cleaned_cols
    )


def get_well_formed_records(
    records: DataFrame, table: Table, *passthrough_cols: Column | str
) -> DataFrame:
    """Clean the records and drop the malformed ones."""
    complete = records.dropna(subset=table.columns)
    return clean_records(complete, table, *passthrough_cols).dropna(
        subset=table.integer_columns
    )


def extract_worker_ids(
    records: DataFrame, table: Table, *passthrough_cols: Column | str
) -> DataFrame:
    """Return the ``worker_id`` of each record whose id is a valid integer, regardless of its other fields."""
    return filter_not_null(
        records.select(*passthrough_cols, strict_integer(table.key).alias("worker_id")),
        "worker_id",
    )

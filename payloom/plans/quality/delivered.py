"""Audits of incoming records against primary key, not-null and foreign key constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.text import strict_integer, trimmed
from payloom.operators.sizes import prefilter_lookup
from payloom.operators.unions import union_by_name
from payloom.plans.loading.cleaning import extract_worker_ids, has_key
from payloom.schema import BONUS, CHILD_TABLES, TITLE, WORKER, Table


def duplicate_worker_ids(worker: DataFrame, records: DataFrame) -> DataFrame:
    """Return the ids that would be duplicated if all incoming worker records were appended to ``worker``."""
    incoming = extract_worker_ids(records, WORKER, "record_id")
    occurrences = union_by_name(
        [
            prefilter_lookup(worker.select("worker_id"), incoming, ["worker_id"]),
            incoming,
        ]
    )
    per_id = occurrences.groupBy("worker_id").agg(
        (F.count("*") > F.count("record_id")).alias("is_stored"),
        F.count("record_id").alias("raw_records"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
    )
    return per_id.filter(F.col("raw_records") + F.col("is_stored").cast("long") > 1)


def missing_values(records: dict[Table, DataFrame]) -> DataFrame:
    """Count nulls, empty values and invalid integers per column, over the incoming records that have a key."""
    profiles = union_by_name(
        df.filter(has_key(table))
        .agg(
            F.array(*(_field_profile(table, name) for name in table.columns)).alias(
                "fields"
            )
        )
        .select(F.inline("fields"))
        for table, df in records.items()
    )
    return profiles.withColumn(
        "violations", F.col("null_values") + F.col("bad_integers")
    )


def _field_profile(table: Table, col_name: str) -> Column:
    parsed = (
        strict_integer(col_name)
        if col_name in table.integer_columns
        else F.col(col_name)
    )
    return F.struct(
        F.lit(table.raw_name).alias("table_name"),
        F.lit(col_name).alias("column_name"),
        F.count("*").alias("records"),
        (F.count("*") - F.count(col_name)).alias("null_values"),
        F.count_if(trimmed(col_name) == "").alias("empty_values"),
        (F.count(col_name) - F.count(parsed)).alias("bad_integers"),
    )


def orphan_records(
    worker: DataFrame,
    bonus: DataFrame,
    title: DataFrame,
    records: dict[Table, DataFrame],
) -> DataFrame:
    """Count existing and incoming rows that match no existing or incoming worker, by table and worker id."""
    references = {
        BONUS.folder: bonus.select("worker_ref_id"),
        TITLE.folder: title.select("worker_ref_id"),
    }
    for table in CHILD_TABLES:
        references[table.raw_name] = extract_worker_ids(records[table], table).toDF(
            "worker_ref_id"
        )
    known_ids = (
        worker.select("worker_id")
        .union(extract_worker_ids(records[WORKER], WORKER))
        .toDF("worker_ref_id")
    )
    tagged_references = (
        ids.withColumn("table_name", F.lit(name)) for name, ids in references.items()
    )
    # A single aggregation over all ids avoids four anti-joins.
    per_id = (
        union_by_name([known_ids, *tagged_references])
        .groupBy("worker_ref_id")
        .agg(
            F.bool_or(F.col("table_name").isNull()).alias("is_known"),
            *(
                F.count_if(F.col("table_name") == name).alias(name)
                for name in references
            ),
        )
    )
    unknown_ids = per_id.filter("NOT is_known")
    orphans = unknown_ids.unpivot(
        "worker_ref_id", list(references), "table_name", "orphan_rows"
    )
    return orphans.filter(F.col("orphan_rows") > 0).select(
        "table_name", "worker_ref_id", "orphan_rows"
    )

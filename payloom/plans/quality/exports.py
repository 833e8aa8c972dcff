"""Audits of a CSV export, run before it overwrites the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.csv_text import field_value, header_position
from payloom.operators.unions import union_by_name
from payloom.plans.loading.cleaning import get_well_formed_records
from payloom.schema import PAY_TABLES, WORKER
from payloom.sources.csv_export import (
    is_table_file,
    get_data_lines,
    extract_file_headers,
    with_fields,
)


def csv_file_audit(lines: DataFrame) -> DataFrame:
    """Report missing and unknown header columns per file, and count records a load would skip or truncate."""
    expected_columns = F.coalesce(
        *(
            F.when(
                is_table_file(table), F.lit([name.upper() for name in table.columns])
            )
            for table in PAY_TABLES
        )
    )
    table_lines = lines.filter(expected_columns.isNotNull())
    headers = extract_file_headers(table_lines).withColumn("expected", expected_columns)
    header_errors = headers.select(
        "file_name",
        F.array_join(F.array_except("expected", "names"), ",").alias("missing_columns"),
        F.size(
            F.filter("names", lambda name: ~F.array_contains("expected", name))
        ).alias("unknown_columns"),
    )
    key_position = header_position(F.col("names"), F.col("expected")[0]).alias(
        "key_position"
    )
    layouts = headers.select(
        "file_name", "header_no", key_position, F.size("names").alias("width")
    )
    key = F.coalesce(field_value(F.get("fields", "key_position")), F.lit(""))
    records_by_file = with_fields(get_data_lines(table_lines, layouts)).groupBy(
        "file_name"
    )
    record_counts = records_by_file.agg(
        F.count("*").alias("records"),
        F.count_if(key == "").alias("keyless_records"),
        F.count_if(F.size("fields") < F.col("width")).alias("short_records"),
        F.count_if(F.size("fields") > F.col("width")).alias("long_records"),
    )
    return header_errors.join(record_counts, "file_name", "left").fillna(0)


def reload_diff(worker: DataFrame, records: DataFrame) -> DataFrame:
    """Return the workers that the export's well-formed records would add, remove, change or duplicate."""
    exported = get_well_formed_records(records, WORKER).select(
        "worker_id", F.struct(*WORKER.value_columns).alias("new")
    )
    stored = worker.select("worker_id", F.struct(*WORKER.value_columns).alias("old"))
    comparison = (
        union_by_name([stored, exported])
        .groupBy("worker_id")
        .agg(
            F.first("old", ignorenulls=True).alias("old"),
            F.first("new", ignorenulls=True).alias("new"),
            F.count("new").alias("copies"),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(F.col("copies") > 1, "repeated")
        .when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(old[name] != new[name], name) for name in WORKER.value_columns)
    )
    return comparison.filter(change_type.isNotNull()).select(
        "worker_id",
        change_type.alias("change"),
        F.when(change_type == "changed", changed_columns)
        .otherwise("")
        .alias("changed_columns"),
        old["salary"].alias("old_salary"),
        F.when(F.col("copies") == 1, new["salary"]).alias("new_salary"),
    )

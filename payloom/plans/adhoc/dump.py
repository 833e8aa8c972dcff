"""JSON export of all user tables in a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.money import sum_or_zero
from payloom.functions.text import text_length
from payloom.operators.unions import union_by_name
from payloom.runtime.session import run_concurrently
from payloom.sources.json_lines import export_json
from payloom.sources.store import Snapshot


def dump_tables(snapshot: Snapshot, output_dir: str) -> DataFrame:
    """Write each user table in full as JSON to ``output_dir/<table>``.

    Returns control totals per table, computed by reading the export back: column names, row count and
    total text length in code points.
    """

    def dump_table(table_name: str) -> DataFrame:
        exported = export_json(snapshot.read(table_name), f"{output_dir}/{table_name}")
        return exported.agg(
            F.lit(table_name).alias("table_name"),
            F.lit(",".join(exported.columns).upper()).alias("column_names"),
            F.count("*").alias("row_count"),
            sum_or_zero(text_length(exported)).alias("text_chars"),
        )

    return union_by_name(
        run_concurrently(snapshot.spark, dump_table, snapshot.user_tables)
    )

"""Pass input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.evaluation import named

DOCUMENT_KEYS = ["id_hash", "text_hash"]
PASSTHROUGH_PREFIX = "row:"


def wrap_columns(df: DataFrame, *working_columns: Column | str) -> DataFrame:
    """Prefix all input columns to avoid name collisions, and append the working columns."""
    return df.select(
        *(named(name).alias(PASSTHROUGH_PREFIX + name) for name in df.columns),
        *working_columns
    )


def passthrough_column(name: str) -> Column:
    """Reference an original input column in a wrapped DataFrame."""
    return named(PASSTHROUGH_PREFIX + name)


def unwrap_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the original columns and add ``results``, replacing any column of the same name."""
    names = [
        name.removeprefix(PASSTHROUGH_PREFIX)
        for name in df.columns
        if name.startswith(PASSTHROUGH_PREFIX)
    ]
    columns = {name.lower(): passthrough_column(name).alias(name) for name in names}
    return df.select(
        *(columns | {name: expr.alias(name) for name, expr in results.items()}).values()
    )


def document_keys() -> list[Column]:
    """Build the ``DOCUMENT_KEYS`` join keys, which distinguish documents even if ``doc_id`` is null or duplicated."""
    return [
        F.xxhash64(F.col("doc_id").cast("long")).alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def coalesce_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)

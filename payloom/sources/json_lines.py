"""Write results as UTF-8 JSON Lines: one object per row, nulls preserved, non-ASCII text unescaped."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from payloom.runtime.filesystem import literal_glob

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_json(df: DataFrame, folder: str) -> None:
    """Write JSON Lines to a folder that must not already exist. Sort order is preserved across part files."""
    _prepare_for_json(df).write.options(**_JSON_OPTIONS).json(folder)


def write_counted_json(df: DataFrame, folder: str) -> int:
    """Write the DataFrame with ``write_json`` and return the number of rows written."""
    observation = Observation()
    write_json(df.observe(observation, F.count("*").alias("rows")), folder)
    return observation.get["rows"]


def export_json(df: DataFrame, folder: str) -> DataFrame:
    """Write JSON with uppercase field names and read it back with the original column names."""
    return write_and_read_json(
        df.toDF(*(name.upper() for name in df.columns)), folder
    ).toDF(*df.columns)


def write_and_read_json(
    df: DataFrame, folder: str, keep_order: bool = False
) -> DataFrame:
    """Write JSON and read it back to avoid recomputing the DataFrame. ``keep_order`` requires an extra sort."""
    write_json(df, folder)
    json_df = _prepare_for_json(df)
    reader = df.sparkSession.read.schema(json_df.schema).options(
        mode="FAILFAST", **_JSON_OPTIONS
    )
    result_df = reader.json(literal_glob(folder))
    if keep_order:
        partition_id = F.split("_metadata.file_name", "-")[1].cast("long")
        split_key = partition_id, "_metadata.file_name", "_metadata.file_block_start"
        sort_key = F.struct(*split_key, F.monotonically_increasing_id())
        result_df = (
            result_df.select(F.struct("*"), sort_key)
            .toDF("row", "place")
            .orderBy("place")
            .select("row.*")
        )
    return _cast_columns(
        result_df, [field.dataType for field in df.schema.toNullable()]
    ).toDF(*df.columns)


def as_json_text(df: DataFrame) -> DataFrame:
    """Serialize each row to a ``row_json`` string column, in the same format as ``write_json``."""
    return _prepare_for_json(df).select(
        F.to_json(F.struct("*"), _JSON_OPTIONS).alias("row_json")
    )


def _prepare_for_json(df: DataFrame) -> DataFrame:
    return _deduplicate_column_names(
        _cast_columns(
            df, [_to_json_compatible_type(field.dataType) for field in df.schema]
        )
    )


def _to_json_compatible_type(data_type: DataType) -> DataType:
    """Recursively replace types JSON cannot represent (calendar intervals, non-string map keys) with strings."""
    match data_type:
        case CalendarIntervalType():
            return StringType()
        case ArrayType():
            return ArrayType(_to_json_compatible_type(data_type.elementType))
        case MapType():
            return MapType(StringType(), _to_json_compatible_type(data_type.valueType))
        case StructType():
            return StructType(
                [
                    StructField(field.name, _to_json_compatible_type(field.dataType))
                    for field in data_type
                ]
            )
    return data_type


def _cast_columns(df: DataFrame, types: list[DataType]) -> DataFrame:
    if types == [field.dataType for field in df.schema]:
        return df
    renamed_df = df.toDF(*(f"column_{i}" for i in range(len(types))))
    return renamed_df.select(
        [renamed_df[i].cast(data_type) for i, data_type in enumerate(types)]
    ).toDF(*df.columns)


def _deduplicate_column_names(df: DataFrame) -> DataFrame:
    """Add numeric suffixes to duplicate column names (e.g. after a join) so JSON keys don't collide."""
    names: dict[str, str] = {}
    for column in df.columns:
        name, suffix = column, 1
        while name.lower() in names:
            suffix += 1
            name = f"{column}_{suffix}"
        names[name.lower()] = name
    return df.toDF(*names.values())

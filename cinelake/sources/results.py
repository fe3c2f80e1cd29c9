"""Write query results with arbitrary column names and data types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from cinelake.operators.compare import rename_by_position


def write_and_count(df: DataFrame, file_format: str, path: str | None = None) -> int:
    """Write `df` and return its row count in a single pass. If given, `path` must not exist."""
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write.format(
        file_format
    )
    writer.mode("error" if path else "append").save(path)
    return observation.get["rows"]


def make_storable(df: DataFrame) -> DataFrame:
    """Suffix duplicate or empty column names with `_` and cast unsupported types to string."""
    unique_names: list[str] = []
    for name in df.columns:
        while name.lower() in map(str.lower, unique_names) or not name:
            name += "_"
        unique_names.append(name)
    renamed_df = rename_by_position(df)
    columns = [
        F.col(f.name).cast(_storable_type(f.dataType)) for f in renamed_df.schema
    ]
    return renamed_df.select(columns).toDF(*unique_names)


def _storable_type(data_type: DataType) -> DataType:
    match data_type:
        case NullType() | CalendarIntervalType() | StructType(names=[]):
            return StringType()
        case ArrayType(elementType=element_type):
            return ArrayType(_storable_type(element_type))
        case MapType(keyType=key_type, valueType=value_type):
            return MapType(_storable_type(key_type), _storable_type(value_type))
        case StructType(fields=fields):
            return StructType(
                [StructField(f.name, _storable_type(f.dataType)) for f in fields]
            )
    return data_type

"""Schemas, path resolution and readers for the lake's tables.

Every job takes a `lake`: a directory containing `NAME.parquet` for each table, a path template such
as `s3a://films/silver/{table}`, or a mapping from table names to Parquet locations or DataFrames.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinelake.sources.storage import join_path

Lake = str | os.PathLike | Mapping[str, str | DataFrame]

FILM_TABLES = (
    "movies",
    "actors",
    "directors",
    "movies_genres",
    "movies_directors",
    "cast_roles",
    "directors_genres",
)

SCHEMAS = {
    "movies": "id bigint, name string, year int, rank float",
    "actors": "id bigint, first_name string, last_name string, gender string",
    "directors": "id bigint, first_name string, last_name string",
    "movies_genres": "movie_id bigint, genre string",
    "movies_directors": "director_id bigint, movie_id bigint",
    "cast_roles": "actor_id bigint, movie_id bigint, role string",
    "directors_genres": "director_id bigint, genre string, prob double",
    "suite_cases": "case_no bigint, id string, question string, gold_sql string",
    "draft_cases": "case_no bigint, id string, question string, gold_sql string",
    "suite_attempts": "attempt_id bigint, case_no bigint, reply string",
    "run_log": (
        "line_id bigint, run_id bigint, logged_at timestamp_ntz, case_index int, id string, "
        "question string, gold_sql string, pred_sql string, is_success boolean, "
        "is_correct boolean, status string, time_seconds double, answer string, "
        "pred_preview string, gold_preview string, had_initial_error boolean, retry_count int"
    ),
    "stage_events": (
        "event_id bigint, trace_id bigint, stage_no int, ended_at timestamp_ntz, "
        "received_at timestamp_ntz, message string"
    ),
    "lake_objects": "object_name string, store string, size_bytes bigint, listed_at timestamp_ntz",
}


def resolve_table(lake: Lake, table: str) -> str | DataFrame:
    """Return a table's path, or the DataFrame that the caller supplied for it."""
    if not isinstance(lake, Mapping):
        path = os.fspath(lake)
        template = path if "{table}" in path else join_path(path, "{table}.parquet")
        return template.replace("{table}", table)
    if table not in lake:
        raise ValueError(f"No location was given for the table {table}")
    return lake[table]


def film_locations(lake: Lake) -> dict[str, str | DataFrame]:
    """Return the path or DataFrame for each of the seven film tables, keyed by table name."""
    return {table: resolve_table(lake, table) for table in FILM_TABLES}


def load(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """Load a table with exactly its declared columns and types.

    A lake directory is read with the declared schema, which avoids a schema inference job. Tables
    supplied in a mapping may have extra columns or different type widths, so they are projected
    and cast to the declared schema.
    """
    source = resolve_table(lake, table)
    if not isinstance(lake, Mapping):
        return spark.read.schema(SCHEMAS[table]).parquet(source)
    source_df = (
        source
        if isinstance(source, DataFrame)
        else spark.read.parquet(os.fspath(source))
    )
    schema = StructType.fromDDL(SCHEMAS[table])
    return source_df.select(
        [F.col(field.name).cast(field.dataType) for field in schema]
    )


def create_small_frame(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of metadata records. Missing fields are null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)

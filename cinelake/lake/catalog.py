"""Register Parquet tables by name and describe their schemas for SQL authors."""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cinelake.concurrency import parallel_map
from cinelake.functions.text import full_name
from cinelake.sources.object_store import ObjectStore
from cinelake.sources.tables import create_small_frame

Tables = Mapping[str, str | os.PathLike | DataFrame]
ColumnNotes = Mapping[tuple[str, str], str]

# Column semantics that a SQL author cannot infer from the name and type.
COLUMN_NOTES = {("actors", "gender"): "'M' means male and 'F' means female."}

# The question service expects this table alias, and a `full_name` column on the people tables.
TABLE_ALIASES = {"cast_roles": "roles"}
PEOPLE_TABLES = ("actors", "directors")

DESCRIPTION_SCHEMA = (
    "table_name string, ordinal int, column_name string, data_type string, readable boolean, "
    "note string, error string"
)


def read_tables(
    spark: SparkSession, tables: Tables, *, store: ObjectStore | None = None
) -> dict[str, DataFrame]:
    """Return a DataFrame for each table name, inferring schemas from the Parquet files."""
    dfs = parallel_map(
        spark, lambda source: _open(spark, source, store), tables.values()
    )
    return dict(zip(tables, dfs))


def read_tables_with_aliases(
    spark: SparkSession, tables: Tables, *, store: ObjectStore | None = None
) -> dict[str, DataFrame]:
    """Read the tables, adding the `roles` alias for `cast_roles` and a `full_name` for people."""
    dfs = read_tables(spark, tables, store=store)
    people_dfs = {
        name: with_full_name(dfs[name]) for name in PEOPLE_TABLES if name in dfs
    }
    alias_dfs = {
        alias: dfs[name] for name, alias in TABLE_ALIASES.items() if name in dfs
    }
    return alias_dfs | dfs | people_dfs


def with_full_name(people_df: DataFrame) -> DataFrame:
    return people_df.withColumn("full_name", full_name("first_name", "last_name"))


def register_tables(
    spark: SparkSession, tables: Tables, *, store: ObjectStore | None = None
) -> dict[str, DataFrame]:
    """Register each table as a temp view, inferring its schema from the Parquet files.

    Registration is idempotent. If any table is unreadable, this raises and registers none.
    """
    dfs = read_tables(spark, tables, store=store)
    for name, df in dfs.items():
        df.createOrReplaceTempView("`" + name.replace("`", "``") + "`")
    return dfs


def describe_catalog(
    spark: SparkSession,
    tables: Tables,
    *,
    store: ObjectStore | None = None,
    notes: ColumnNotes = COLUMN_NOTES,
) -> DataFrame:
    """Register the readable tables and list their columns without scanning any rows.

    An unreadable table yields one row with ordinal 0 and the error, and does not stop the others.
    """

    def describe_table(name: str) -> list[dict]:
        try:
            df = register_tables(spark, {name: tables[name]}, store=store)[name]
        except (PySparkException, Py4JJavaError) as exc:
            error = summarize_error(exc)
            return [
                {"table_name": name, "ordinal": 0, "readable": False, "error": error}
            ]
        return [
            {
                "table_name": name,
                "ordinal": ordinal,
                "column_name": column,
                "data_type": data_type,
                "readable": True,
                "note": notes.get((name, column)),
            }
            for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
        ]

    rows = itertools.chain.from_iterable(parallel_map(spark, describe_table, tables))
    return create_small_frame(spark, rows, DESCRIPTION_SCHEMA)


def format_schema(
    tables: Mapping[str, DataFrame], notes: ColumnNotes = COLUMN_NOTES
) -> str:
    """Format table schemas and column notes as compact text for a prompt."""
    lines = [
        f"{name}({', '.join(' '.join(column) for column in df.dtypes)})"
        for name, df in tables.items()
    ]
    hints = [
        f"{name}.{column}: {note}"
        for (name, column), note in notes.items()
        if name in tables
    ]
    return "\n".join(lines + hints)


def summarize_error(exc: Exception) -> str:
    """Return the first line of a Spark error, omitting the query plan and stack trace."""
    is_java = isinstance(exc, Py4JJavaError)
    message = exc.java_exception.toString() if is_java else str(exc)
    return message.strip().partition("\n")[0] or type(exc).__name__


def _open(
    spark: SparkSession,
    source: str | os.PathLike | DataFrame,
    store: ObjectStore | None,
) -> DataFrame:
    if not isinstance(source, DataFrame):
        options = store.hadoop_options() if store else {}
        return spark.read.options(**options).parquet(os.fspath(source))
    if source.sparkSession is spark:
        return source
    # A global temp view is the only way to share a DataFrame with another session.
    view_name = f"handover_{uuid.uuid4().hex}"
    source.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)

"""Uniqueness and referential integrity checks for the film tables' unenforced keys."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.tables import Lake, load

# The (table, column) pairs for each entity: its primary key first, then its foreign keys.
ID_COLUMNS = (
    (
        ("movies", "id"),
        ("movies_genres", "movie_id"),
        ("movies_directors", "movie_id"),
        ("cast_roles", "movie_id"),
    ),
    (("actors", "id"), ("cast_roles", "actor_id")),
    (
        ("directors", "id"),
        ("movies_directors", "director_id"),
        ("directors_genres", "director_id"),
    ),
)


def link_integrity_audit(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count rows, nulls, distinct ids, duplicate ids and orphan rows for each id column."""
    audit_dfs = [_audit_ids(spark, lake, key_columns) for key_columns in ID_COLUMNS]
    return functools.reduce(DataFrame.union, audit_dfs)


def _audit_ids(
    spark: SparkSession, lake: Lake, key_columns: tuple[tuple[str, str], ...]
) -> DataFrame:
    """Audit one entity's key columns without a join, by unioning them and counting rows per id."""
    id_dfs = [
        load(spark, lake, table).select(
            F.col(column).alias("id"), F.lit(i).alias("source")
        )
        for i, (table, column) in enumerate(key_columns)
    ]
    id_counts_df = (
        functools.reduce(DataFrame.union, id_dfs)
        .groupBy("id")
        .agg(
            *[
                F.count_if(F.col("source") == i).alias(f"rows_{i}")
                for i in range(len(key_columns))
            ]
        )
    )
    metrics = [
        _build_audit_metrics(
            table, column, F.col(f"rows_{i}"), defined=F.col("rows_0") > 0
        )
        for i, (table, column) in enumerate(key_columns)
    ]
    return id_counts_df.agg(F.array(*metrics).alias("findings")).select(
        F.inline("findings")
    )


def _build_audit_metrics(
    table: str, column: str, row_count: Column, defined: Column
) -> Column:
    has_id = F.col("id").isNotNull()

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, row_count)), F.lit(0))

    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        count_rows_where(F.lit(True)).alias("row_count"),
        count_rows_where(~has_id).alias("null_rows"),
        F.count_if(has_id & (row_count > 0)).alias("distinct_ids"),
        F.count_if(has_id & (row_count > 1)).alias("repeated_ids"),
        count_rows_where(has_id & ~defined).alias("orphan_rows"),
    )

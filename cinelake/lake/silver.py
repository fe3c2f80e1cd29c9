"""Build the lake's silver layer from the raw film tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.concurrency import parallel_map
from cinelake.lake.catalog import (
    PEOPLE_TABLES,
    TABLE_ALIASES,
    read_tables,
    register_tables,
    with_full_name,
)
from cinelake.operators.joins import skew_join
from cinelake.sources.storage import join_path
from cinelake.sources.stored_tables import SnapshotTable
from cinelake.sources.tables import Lake, film_locations, create_small_frame
from cinelake.sources.workspace import materialize, work_folder

# Maps each foreign key column to the table whose `id` it references.
ENTITY_TABLE_BY_KEY = {
    "movie_id": "movies",
    "actor_id": "actors",
    "director_id": "directors",
}

SUMMARY_SCHEMA = (
    "table_name string, raw_rows bigint, repeats bigint, null_ids bigint, conflicts bigint, "
    "orphans bigint, published_rows bigint, column_names array<string>"
)


def silver_layer_build(
    spark: SparkSession, lake: Lake, *, target: str | os.PathLike | None = None
) -> DataFrame:
    """Deduplicate, validate and publish the film tables, returning data quality counts for each.

    Distinct valid rows are written to `target/silver/TABLE`. Invalid rows are written to
    `target/quarantine/TABLE` with a `reason`: "null_id", "conflict" (another row with the same ID
    was kept) or "orphan" (the referenced movie or person does not exist). People tables gain a
    `full_name`, `cast_roles` becomes `roles`, and published tables are registered as temp views.
    A rerun overwrites the tables in both folders. `target` defaults to a new work folder.
    """
    target = target or work_folder(spark, "cleaned-lake")
    raw_dfs = read_tables(spark, film_locations(lake))

    def write_table(layer: str, name: str, df: DataFrame) -> DataFrame:
        history_path = join_path(target, "_history", layer, name)
        table = SnapshotTable(spark, join_path(target, layer, name), history_path)
        table.replace(df)
        return table.read()

    def build_table(table: str) -> dict:
        name = TABLE_ALIASES.get(table, table)
        is_entity = table in ENTITY_TABLE_BY_KEY.values()
        checked_df = materialize(
            _validate_entities(raw_dfs[table])
            if is_entity
            else _validate_links(raw_dfs[table], raw_dfs)
        )
        valid_df = checked_df.filter(F.col("reason").isNull()).select("row.*")
        write_table(
            "quarantine",
            name,
            checked_df.dropna(subset="reason").select("row.*", "reason"),
        )
        published_df = write_table(
            "silver",
            name,
            with_full_name(valid_df) if table in PEOPLE_TABLES else valid_df,
        )
        register_tables(spark, {name: published_df})

        reason_counts = (
            checked_df.groupBy("reason").agg(F.count("*"), F.sum("count")).collect()
        )
        distinct_counts = {
            reason: distinct_count for reason, distinct_count, _ in reason_counts
        }
        raw_rows = sum(raw_count for _, _, raw_count in reason_counts)
        return {
            "table_name": name,
            "raw_rows": raw_rows,
            "repeats": raw_rows - sum(distinct_counts.values()),
            **{
                f"{reason}s": distinct_counts.get(reason, 0)
                for reason in ("null_id", "conflict", "orphan")
            },
            "published_rows": published_df.count(),
            "column_names": published_df.columns,
        }

    return create_small_frame(
        spark, parallel_map(spark, build_table, raw_dfs), SUMMARY_SCHEMA
    )


def _validate_entities(df: DataFrame) -> DataFrame:
    """Check primary keys and return each distinct `row` with its `count` and rejection `reason`.

    When rows share an ID, the greatest by struct ordering is valid and the others are conflicts.
    """
    distinct_df = materialize(df.groupBy(_row_struct(df)).count())
    keyed_df = distinct_df.withColumn("id", F.col("row.id"))
    max_row_df = keyed_df.groupBy("id").agg(F.max("row").alias("greatest"))
    reason = F.when(F.col("id").isNull(), "null_id").when(
        F.col("row") != F.col("greatest"), "conflict"
    )
    return skew_join(keyed_df, max_row_df, "id", "left").select(
        "row", reason.alias("reason"), "count"
    )


def _validate_links(df: DataFrame, raw_dfs: dict[str, DataFrame]) -> DataFrame:
    """Check foreign keys and return each distinct `row` with its `count` and rejection `reason`.

    Orphan keys are computed first. There are few of them, so joining them back rarely requires
    shuffling the wide rows.
    """
    foreign_keys = [key for key in ENTITY_TABLE_BY_KEY if key in df.columns]
    flagged_df = df.select(_row_struct(df), *foreign_keys)
    for key in foreign_keys:
        parent_keys_df = (
            raw_dfs[ENTITY_TABLE_BY_KEY[key]].select(F.col("id").alias(key)).distinct()
        )
        orphan_keys_df = (
            df.select(key).distinct().join(parent_keys_df, key, "left_anti")
        )
        orphan_flags_df = materialize(
            orphan_keys_df.withColumn(f"lost_{key}", F.lit("orphan"))
        )
        flagged_df = skew_join(flagged_df, orphan_flags_df, key, "left")
    null_checks = [F.when(F.col(key).isNull(), "null_id") for key in foreign_keys]
    reason = F.coalesce(*null_checks, *(f"lost_{key}" for key in foreign_keys))
    return flagged_df.groupBy("row", reason.alias("reason")).count()


def _row_struct(df: DataFrame) -> Column:
    return F.struct(*df.columns).alias("row")

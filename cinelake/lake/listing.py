"""Jobs that process the lake's file listings, which can have as many rows as a large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.joins import skew_join
from cinelake.sources.tables import Lake, load
from cinelake.sources.workspace import materialize

# The layer of the lake that holds cleaned tables.
CLEANED_LAYER = "silver"
PARQUET_SUFFIX = ".parquet"

COPY_ACTIONS = ("copy_missing", "copy_changed")


def is_parquet(path: Column) -> Column:
    return F.lower(path).endswith(PARQUET_SUFFIX)


def table_name(rel_path: Column) -> Column:
    """Return a Parquet file's table name: its top-level folder, or its stem if at the root."""
    stem = F.left(rel_path, F.length(rel_path) - len(PARQUET_SUFFIX))
    return F.when(
        rel_path.contains("/"), F.substring_index(rel_path, "/", 1)
    ).otherwise(stem)


def lake_manifest(
    spark: SparkSession, lake: Lake, *, layer: str = CLEANED_LAYER
) -> DataFrame:
    """List a layer's Parquet objects, each with its table name and latest size.

    `name_clash` flags files that share a base name and would overwrite each other if the layer
    were copied into one flat folder.
    """
    rel_path = F.col("rel_path")
    files_df = materialize(
        _get_listing_entries(load(spark, lake, "lake_objects"), layer)
        .filter("in_source")
        .groupBy(rel_path)
        .agg(_latest_size(F.col("in_source")).alias("size_bytes"))
        .withColumn("base_name", F.substring_index(rel_path, "/", -1))
    )
    collisions_df = files_df.groupBy("base_name").agg(
        (F.count("*") > 1).alias("name_clash")
    )
    return skew_join(files_df, collisions_df, "base_name").select(
        rel_path, table_name(rel_path).alias("table_name"), "size_bytes", "name_clash"
    )


def lake_sync_plan(
    spark: SparkSession, lake: Lake, *, layer: str = CLEANED_LAYER
) -> DataFrame:
    """Build an incremental sync plan from the stored file listing. See `plan_sync`."""
    return plan_sync(_get_listing_entries(load(spark, lake, "lake_objects"), layer))


def sync_backlog(
    spark: SparkSession, lake: Lake, *, layer: str = CLEANED_LAYER
) -> DataFrame:
    """Return file and byte counts for each table in the layer, both total and pending sync."""
    needs_copy = F.col("action").isin(*COPY_ACTIONS)
    size = F.col("source_bytes")
    return (
        lake_sync_plan(spark, lake, layer=layer)
        .filter(size.isNotNull())
        .groupBy(table_name(F.col("rel_path")).alias("table_name"))
        .agg(
            F.count("*").alias("files"),
            F.sum(size).alias("bytes"),
            F.count_if(needs_copy).alias("files_due"),
            F.sum(F.when(needs_copy, size).otherwise(0)).alias("bytes_due"),
        )
    )


def plan_sync(listing_df: DataFrame) -> DataFrame:
    """Determine each file's `action` from rows of `rel_path, in_source, size_bytes, listed_at`.

    A file is copied if it is missing from the mirror ("copy_missing") or its size differs
    ("copy_changed"), and is otherwise skipped. Files that exist only in the mirror are kept.
    Source and mirror sizes are computed in a single aggregation.
    """
    in_source = F.col("in_source")
    source = F.col("source_bytes")
    mirror = F.col("mirror_bytes")
    action = (
        F.when(source.isNull(), "keep")
        .when(mirror.isNull(), "copy_missing")
        .when(source != mirror, "copy_changed")
        .otherwise("skip")
    )
    sizes_df = listing_df.groupBy("rel_path").agg(
        _latest_size(in_source).alias("source_bytes"),
        _latest_size(~in_source).alias("mirror_bytes"),
    )
    return sizes_df.withColumn("action", action)


def _get_listing_entries(objects_df: DataFrame, layer: str) -> DataFrame:
    """Return the layer's Parquet objects and all mirror files, with comparable relative paths."""
    name = F.col("object_name")
    store = F.col("store")
    prefix = f"{layer}/"
    in_bucket = store == "bucket"
    in_layer = in_bucket & name.startswith(prefix) & is_parquet(name)
    rel_path = F.when(in_bucket, F.substr(name, F.lit(len(prefix) + 1))).otherwise(name)
    return objects_df.filter(in_layer | (store == "mirror")).select(
        rel_path.alias("rel_path"),
        in_bucket.alias("in_source"),
        "size_bytes",
        "listed_at",
    )


def _latest_size(condition: Column) -> Column:
    """Return the size of the latest entry matching `condition`, breaking ties by largest size."""
    return F.max(F.when(condition, F.struct("listed_at", "size_bytes")))["size_bytes"]

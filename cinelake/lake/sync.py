"""Incremental sync of a lake layer to a mirror. File listing and copying run on the executors.

Source and mirror may be on any file system that PyArrow supports: a shared mount, S3, GCS or HDFS.
"""

from __future__ import annotations

import itertools
import logging
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.lake.file_tasks import Folder
from cinelake.lake.listing import CLEANED_LAYER, COPY_ACTIONS, is_parquet, plan_sync
from cinelake.plans.size import shuffle_partitions
from cinelake.sources.object_store import ObjectStore
from cinelake.sources.storage import join_path
from cinelake.sources.tables import create_small_frame
from cinelake.sources.workspace import materialize, materialize_and_count

log = logging.getLogger(__name__)

Batches = Iterator[pa.RecordBatch]

MAX_FOLDERS_PER_TASK = 32

# Maximum number of entries per record batch emitted by a listing task.
LISTING_BATCH = 10_000


def sync_lake(
    spark: SparkSession,
    source: str | os.PathLike,
    mirror: str | os.PathLike,
    *,
    layer: str = CLEANED_LAYER,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Copy the layer's Parquet files that are missing from the mirror or differ in size.

    Relative paths are preserved and nothing is deleted. Returns the copied files with both sizes
    and the reason for copying. An interrupted sync can be rerun to copy only the remaining files.
    """
    source_dir, mirror_dir = _resolve_folders(source, mirror, layer, store)
    mirror_dir.make()

    def copy_files(batches: Batches) -> Batches:
        for batch in batches:
            for rel_path in batch["rel_path"].to_pylist():
                mirror_dir.copy_from(source_dir, rel_path)
            yield batch

    listing_df = (
        list_files(spark, source_dir, mirror_dir)
        .filter(is_parquet(F.col("rel_path")))
        .withColumns({"in_source": F.col("root") == 0, "listed_at": F.lit(0)})
    )
    pending_df = plan_sync(listing_df).filter(F.col("action").isin(*COPY_ACTIONS))
    copied_df, count = materialize_and_count(
        _repartition_files(pending_df).mapInArrow(copy_files, pending_df.schema)
    )
    log.info("Copied %d files from %s to %s", count, source_dir.uri, mirror_dir.uri)
    return copied_df


def audit_mirror(
    spark: SparkSession,
    source: str | os.PathLike,
    mirror: str | os.PathLike,
    *,
    layer: str = CLEANED_LAYER,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Check whether each Parquet file in the layer is byte-for-byte `identical` in the mirror.

    A sync only compares file sizes. This detects corruption that leaves the size unchanged.
    """
    source_dir, mirror_dir = _resolve_folders(source, mirror, layer, store)

    def compare_files(batches: Batches) -> Batches:
        for batch in batches:
            identical = [
                mirror_dir.has_same_bytes(source_dir, path)
                for path in batch["rel_path"].to_pylist()
            ]
            yield batch.append_column("identical", pa.array(identical, pa.bool_()))

    files_df = (
        list_files(spark, source_dir)
        .filter(is_parquet(F.col("rel_path")))
        .select("rel_path")
    )
    return materialize(
        _repartition_files(files_df).mapInArrow(
            compare_files, "rel_path string, identical boolean"
        )
    )


def list_files(
    spark: SparkSession, *roots: Folder, reach: int = MAX_FOLDERS_PER_TASK
) -> DataFrame:
    """Recursively list files, returning `root` (an index into `roots`), `rel_path` and `size_bytes`.

    A task walks up to `reach` folders of a tree; the rest are redistributed in the next pass.
    Spark's built-in listing would collect all paths in one process and skip empty and hidden files.
    """
    schema = "root int, rel_path string, size_bytes bigint"

    def list_folders(batches: Batches) -> Batches:
        for batch in batches:
            for folder in batch.to_pylist():
                entries = roots[folder["root"]].walk(folder["rel_path"], reach)
                rows = (
                    folder | {"rel_path": path, "size_bytes": size}
                    for path, size in entries
                )
                for batch_rows in itertools.batched(rows, LISTING_BATCH):
                    yield pa.RecordBatch.from_pylist(list(batch_rows), batch.schema)

    is_folder = F.col("size_bytes").isNull()
    files_df = create_small_frame(spark, [], schema)
    folders_df = create_small_frame(
        spark, [{"root": i, "rel_path": ""} for i in range(len(roots))], schema
    )
    folder_count = len(roots)
    while folder_count:
        num_partitions = min(folder_count, shuffle_partitions(folders_df))
        listing_df = folders_df.repartition(
            num_partitions, "root", "rel_path"
        ).mapInArrow(list_folders, schema)
        entries_df, folder_count = materialize_and_count(listing_df, where=is_folder)
        files_df = files_df.union(entries_df.filter(~is_folder))
        folders_df = entries_df.filter(is_folder)
    return files_df


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition by path so Spark does not coalesce these small but I/O-heavy partitions."""
    return files_df.repartition(shuffle_partitions(files_df), "rel_path")


def _resolve_folders(
    source: str | os.PathLike,
    mirror: str | os.PathLike,
    layer: str,
    store: ObjectStore | None,
) -> tuple[Folder, Folder]:
    options = store and store.arrow_options()
    source_dir = Folder.at(join_path(source, layer), options)
    mirror_dir = Folder.at(mirror, options)
    if not source_dir.exists():
        raise FileNotFoundError(f"The lake has no layer at {source_dir.uri}")
    return source_dir, mirror_dir

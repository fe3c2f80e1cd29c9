"""Parquet output tables: full-overwrite snapshot tables and keyed tables that support upserts."""

from __future__ import annotations

import json
import os
import posixpath
import time
from collections import deque
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.operators.ranking import latest_per_key
from cinelake.sources.storage import Location, join_path
from cinelake.sources.tables import create_small_frame
from cinelake.sources.versions import VersionHistory

# Files below this size are compacted by the next upsert so that small files do not accumulate.
SMALL_FILE_BYTES = 8 * 1024 * 1024

# Number of key ranges computed per batch for file pruning.
BATCH_RANGES = 32

# How long superseded files are retained for readers of older versions.
GRACE_SECONDS = 6 * 3600


class SnapshotTable:
    """A table that is overwritten on each run and readable as plain Parquet at a stable `path`.

    Each version is fully staged under `history` before it is swapped with the previous one, so a
    failed run leaves the table unchanged and `_SUCCESS` is missing only during the swap.
    Nothing is deleted: old versions are archived under `history` (by default a subdirectory that
    readers ignore), and files in `path` that the table did not write are left untouched.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        history: str | os.PathLike | None = None,
    ):
        self.spark = spark
        self.path = os.fspath(path)
        self._home = Location(spark, path)
        self._history = Location(spark, history or join_path(path, "_history"))
        self._versions = VersionHistory(spark, self._history.path)

    def exists(self) -> bool:
        return self._versions.number() > 0

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        previous = self._settled_version()
        dir_name = self._versions.new_folder_name()
        staging_dir = self._history / dir_name
        df.write.partitionBy(*partition_by).parquet(staging_dir.path)
        sorted_entries = sorted(
            staging_dir.entries(), key=lambda name: name == "_SUCCESS"
        )
        version = {
            "folder": dir_name,
            "entries": sorted_entries,
            "schema": df.schema.jsonValue(),
        }
        self._versions.publish(
            version | {"replaces": previous and previous | {"replaces": None}}
        )
        self._settled_version()

    def read(self) -> DataFrame:
        version = self._settled_version()
        if version is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        schema = StructType.fromJson(version["schema"])
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def _settled_version(self) -> dict | None:
        """Complete any pending swap and return the current version's commit record."""
        version = self._versions.current()
        pending_entries = version and (self._history / version["folder"]).entries()
        if not pending_entries:
            return version
        self._home.make_folder()
        if previous := version["replaces"]:
            archive_dir = self._history / previous["folder"]
            archive_dir.make_folder()
            archived_entries = archive_dir.entries()
            for name in reversed(previous["entries"]):
                if name not in archived_entries and (self._home / name).exists():
                    (self._home / name).move_to(archive_dir / name)
        for name in filter(pending_entries.__contains__, version["entries"]):
            (self._history / version["folder"] / name).move_to(self._home / name)
        return version


class KeyedTable:
    """A table with one row per non-null key, maintained by upserts.

    On a key conflict, the row with the greatest `latest_by` is kept; ties go to the incoming row.
    Files are range-partitioned by key, and their min/max keys are recorded for file pruning. An
    upsert scans only files that overlap the batch's key ranges and rewrites those with a matching
    key, so its cost scales with the batch size rather than the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        schema: str,
        keys: Sequence[str],
        latest_by: Sequence[str] = (),
        small_file_bytes: int = SMALL_FILE_BYTES,
        grace_seconds: float = GRACE_SECONDS,
    ):
        self.spark = spark
        self.path = os.fspath(path)
        self.schema = schema
        self.keys = list(keys)
        self.latest_by = list(latest_by)
        self.small_file_bytes = small_file_bytes
        self.grace_seconds = grace_seconds
        self._versions = VersionHistory(spark, path)
        self._own_files: set[str] = set()
        self._superseded: deque[tuple[float, str]] = deque()

    def files(self) -> dict[str, int]:
        """Return the relative paths and sizes of the current version's data files."""
        return (self._versions.current() or {"files": {}})["files"]

    def read(self) -> DataFrame:
        """Read the current version. The result is empty before the first upsert."""
        return self._read(self.files())

    def upsert(self, batch_df: DataFrame) -> None:
        """Insert rows with new keys and update rows with existing keys. Idempotent."""
        columns = StructType.fromDDL(self.schema).names
        incoming_df = latest_per_key(
            batch_df.select(columns), self.keys, self.latest_by
        ).persist()
        try:
            version = self._versions.current() or {}
            files, ranges = version.get("files", {}), version.get("key_ranges", {})
            retained = self._files_to_keep(files, ranges, incoming_df)
            existing_df = self._read(files.keys() - retained.keys())
            union_df = incoming_df.withColumn("_incoming", F.lit(True)).unionByName(
                existing_df.withColumn("_incoming", F.lit(False))
            )
            merged_df = latest_per_key(
                union_df.repartitionByRange(*self.keys),
                self.keys,
                [*self.latest_by, "_incoming"],
            )
            new_files = self._write(merged_df.select(columns))
            ranges = {f: ranges[f] for f in retained} | self._file_ranges(
                self._large(new_files)
            )
            self._versions.publish(
                {"files": retained | new_files, "key_ranges": ranges}
            )
        finally:
            incoming_df.unpersist()
        self._retire(files.keys() - retained.keys())

    def expired_files(self) -> list[str]:
        """List data files from any run that have been unreferenced for the whole grace period.

        A run deletes only its own files, so the directory's owner should remove these periodically.
        """
        oldest_retained_version = self._versions.number_at(
            time.time() - self.grace_seconds
        )
        referenced_files = (self._versions.record(oldest_retained_version) or {}).get(
            "files", {}
        )
        table_dir = Location(self.spark, self.path)
        return [
            join_path(self.path, dir_name, file)
            for dir_name in sorted(table_dir.entries())
            if 0 < VersionHistory.number_of_folder(dir_name) <= oldest_retained_version
            for file in (table_dir / dir_name).entries()
            if file.endswith(".parquet")
            and f"{dir_name}/{file}" not in referenced_files
        ]

    def _files_to_keep(
        self, files: dict[str, int], ranges: dict[str, list], incoming_df: DataFrame
    ) -> dict[str, int]:
        large_files = {
            file: size for file, size in self._large(files).items() if file in ranges
        }
        if not large_files:
            return {}
        keys_df = incoming_df.select(self.keys)
        partitioned_keys_df = keys_df.repartitionByRange(BATCH_RANGES, *self.keys)
        batch_ranges = self._key_ranges(
            partitioned_keys_df, F.spark_partition_id()
        ).values()
        candidate_files = [
            file
            for file in large_files
            if any(
                ranges[file][0] <= high and low <= ranges[file][1]
                for low, high in batch_ranges
            )
        ]
        if not candidate_files:
            return large_files
        target_df = self._read(candidate_files).select(
            *self.keys, "_metadata.file_name"
        )
        matched_df = (
            target_df.join(keys_df, self.keys, "left_semi")
            .select("file_name")
            .distinct()
        )
        matched_names = {row.file_name for row in matched_df.collect()}
        return {
            f: large_files[f]
            for f in large_files
            if posixpath.basename(f) not in matched_names
        }

    def _large(self, files: dict[str, int]) -> dict[str, int]:
        return {
            file: size for file, size in files.items() if size >= self.small_file_bytes
        }

    def _file_ranges(self, files: Collection[str]) -> dict[str, list]:
        paths_by_name = {posixpath.basename(file): file for file in files}
        ranges = (
            self._key_ranges(self._read(files), F.col("_metadata.file_name"))
            if files
            else {}
        )
        return {paths_by_name[name]: bounds for name, bounds in ranges.items()}

    def _key_ranges(self, df: DataFrame, group: Column) -> dict[object, list]:
        """Return each group's min and max key in a JSON-serializable, order-preserving form."""
        grouped = df.select(
            group.alias("part"), F.struct(*self.keys).alias("key")
        ).groupBy("part")
        ranges = grouped.agg(F.min("key"), F.max("key")).collect()
        return {
            group_id: json.loads(json.dumps(bounds, default=_to_sortable_string))
            for group_id, *bounds in ranges
        }

    def _read(self, files: Collection[str]) -> DataFrame:
        if not files:
            return create_small_frame(self.spark, [], self.schema)
        paths = [join_path(self.path, file) for file in sorted(files)]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame) -> dict[str, int]:
        dir_name = self._versions.new_folder_name()
        version_dir = Location(self.spark, join_path(self.path, dir_name))
        df.write.parquet(version_dir.path)
        entries = version_dir.entries().items()
        new_files = {
            f"{dir_name}/{f}": size for f, size in entries if f.endswith(".parquet")
        }
        self._own_files.update(new_files)
        return new_files

    def _retire(self, files: set[str]) -> None:
        """Queue superseded files this instance wrote, and delete those past the grace period."""
        now = time.monotonic()
        self._superseded.extend((now, file) for file in files & self._own_files)
        self._own_files -= files
        while self._superseded and now - self._superseded[0][0] >= self.grace_seconds:
            _, file = self._superseded.popleft()
            Location(self.spark, join_path(self.path, file)).delete()


def _to_sortable_string(value: object) -> str:
    if not isinstance(value, date):
        raise TypeError(
            f"A key must be made of numbers, texts, dates and times, not {value!r}"
        )
    return value.isoformat()

"""UTF-8 JSON Lines logs that leave non-ASCII text unescaped and preserve null fields."""

from __future__ import annotations

import json
import os
import threading
import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cinelake.sources.storage import Location, join_path
from cinelake.sources.tables import create_small_frame
from cinelake.sources.versions import VersionHistory

# Spark's default pattern only has millisecond precision.
TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class JsonLog:
    """A directory of JSON Lines files that can be appended to or reset.

    Object stores cannot append to a file, so each append writes new files and leaves existing ones
    unchanged. A reset points the log at a new subdirectory; old records are no longer read.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike, schema: str):
        self.spark = spark
        self.path = os.fspath(path)
        self.schema = schema
        self._versions = VersionHistory(spark, path)
        self._opening = threading.Lock()
        self._opened: Location | None = None

    def start_afresh(self) -> None:
        """Reset the log by committing a new, empty version."""
        self._publish(self._versions.new_folder_name())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the log with `df`. The old version stays current until the write completes."""
        dir_name = self._versions.new_folder_name()
        _write_lines(df, join_path(self.path, dir_name))
        self._publish(dir_name)

    def append(self, df: DataFrame) -> None:
        _write_lines(df, self._open_folder().path)

    def append_line(self, record: Mapping) -> None:
        """Write one record immediately, without running a Spark job. Thread-safe."""
        line = json.dumps(record, ensure_ascii=False, default=datetime.isoformat)
        self._open_folder().add_text_file(f"line-{uuid.uuid4().hex}.json", line + "\n")

    def read(self) -> DataFrame:
        """Read the current records. Missing fields are null; malformed lines raise an error."""
        log_dir = self._current_folder()
        if log_dir is None or not log_dir.exists():
            return create_small_frame(self.spark, [], self.schema)
        return self.spark.read.json(log_dir.path, schema=self.schema, mode="FAILFAST")

    def _current_folder(self) -> Location | None:
        version = self._versions.current()
        return version and Location(self.spark, join_path(self.path, version["folder"]))

    def _publish(self, dir_name: str) -> None:
        self._versions.publish({"folder": dir_name})
        self._opened = Location(self.spark, join_path(self.path, dir_name))

    def _open_folder(self) -> Location:
        with self._opening:
            self._opened = self._opened or self._current_folder()
            if self._opened is None:
                self.start_afresh()
            return self._opened


def _write_lines(df: DataFrame, path: str) -> None:
    writer = df.write.mode("append").option("timestampNTZFormat", TIMESTAMP_PATTERN)
    writer.json(path, encoding="UTF-8", ignoreNullFields=False)

"""Lightweight file operations on any file system that Spark is configured to access."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def join_path(base_path: str | os.PathLike, *parts: str) -> str:
    """Join path segments with slashes, preserving URI schemes such as `s3a://`."""
    return "/".join([os.fspath(base_path).rstrip("/"), *parts])


class Location:
    """A file or directory on a Hadoop file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path)
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, join_path(self.path, name))

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def entries(self) -> dict[str, int]:
        """Return the size of each direct child by name; empty if the directory does not exist."""
        if not self.exists():
            return {}
        statuses = self._files.listStatus(self._handle)
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def add_text_file(self, name: str, text: str) -> None:
        """Atomically create a file in this directory, so readers never see a partial write."""
        temp_file = self / f".{uuid.uuid4().hex}.draft"
        target = self / name
        if target.exists():
            raise FileExistsError(target.path)
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_file.move_to(target)

    def move_to(self, target: Location) -> None:
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def delete(self, recursive: bool = False) -> None:
        self._files.delete(self._handle, recursive)

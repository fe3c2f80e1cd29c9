"""Working directories and intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import atexit
import contextlib
import functools
import tempfile
import threading
import uuid
from collections.abc import Iterator

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession

from cinelake.session import is_local
from cinelake.sources.storage import Location, join_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each shared directory to this process's unique scratch subdirectory.
_scratch_roots: dict[str, Location] = {}
_scratch_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_folder().name


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="cinelake-", ignore_cleanup_errors=True)


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return join_path(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result. It is deleted when this process exits."""
    shared_dir = shared_folder(spark)
    with _scratch_lock:
        if shared_dir not in _scratch_roots:
            _scratch_roots[shared_dir] = Location(spark, work_folder(spark, "scratch"))
    return join_path(_scratch_roots[shared_dir].path, uuid.uuid4().hex)


@atexit.register
def _remove_own_scratch() -> None:
    for root in _scratch_roots.values():
        # If the JVM has already exited, leave cleanup to the shared directory's retention policy.
        with contextlib.suppress(Py4JError, OSError):
            root.delete(recursive=True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared directory and read it back, computing it only once.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size
    statistics.
    """
    spark = df.sparkSession
    path = scratch_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Return the materialized `df` and its row count, counting only `where` matches if given."""
    result_df = materialize(df)
    return result_df, (result_df if where is None else result_df.filter(where)).count()


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query finishes instead of waiting for garbage collection.

    Use this for materialized steps, whose shuffle output is never read again.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP, previous_value)


class AppendOnlyTable:
    """An intermediate table for iterative appends. All batches are read in a single scan."""

    def __init__(self, spark: SparkSession, schema: str):
        self._reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        self._folder = Location(spark, scratch_folder(spark))
        self._folder.make_folder()

    def add(self, df: DataFrame) -> DataFrame:
        """Append a batch and return a DataFrame that reads only that batch."""
        path = join_path(self._folder.path, uuid.uuid4().hex)
        df.write.parquet(path)
        return self._reader.parquet(path)

    def read(self) -> DataFrame:
        """Read all batches appended so far."""
        return self._reader.parquet(self._folder.path)

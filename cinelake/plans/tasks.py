"""Partition settings that scale the task count, rather than the task size, with the input.

Spark sizes tasks by compressed bytes. Narrow rows expand to about forty times their Parquet size
in an aggregation's hash table, so a default 128 MB split needs gigabytes of memory or spills. With
a fixed number of shuffle partitions, the same happens to each one once the input is large enough.
"""

from __future__ import annotations

import contextlib
import threading
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans.size import source_bytes

MB = 2**20
SPLIT_BYTES = 8 * MB
MAX_PARTITIONS = 50_000

BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
    "spark.sql.files.openCostInBytes": 1 * MB,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * MB,
}
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Per session: the number of active `small_tasks` contexts, and the original settings to restore.
_open_blocks: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}
_lock = threading.Lock()


def task_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return settings for small input splits, with one shuffle partition per split.

    Session settings that are already finer-grained are preserved.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    sizes = {
        name: min(limit, parse_bytes(spark.conf.get(name)))
        for name, limit in BYTE_LIMITS.items()
    }
    num_splits = min(input_bytes // SPLIT_BYTES, MAX_PARTITIONS)
    sizes[SHUFFLE_PARTITIONS_KEY] = max(
        num_splits, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    )
    return {name: str(size) for name, size in sizes.items()}


@contextlib.contextmanager
def small_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily apply the `task_settings` for these inputs.

    The settings affect the inputs' entire session until its last `small_tasks` context exits.
    """
    spark = inputs[0].sparkSession
    input_bytes = sum(map(source_bytes, inputs))
    with _lock:
        settings = task_settings(spark, input_bytes)
        if not _open_blocks[spark]:
            _original_settings[spark] = {
                name: spark.conf.get(name, None) for name in settings
            }
        _apply_settings(spark, settings)
        _open_blocks[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _open_blocks[spark] -= 1
            if not _open_blocks[spark]:
                del _open_blocks[spark]
                _apply_settings(spark, _original_settings.pop(spark))


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

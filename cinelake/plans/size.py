"""Size checks that read the statistics Spark uses for join planning, without triggering a job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether the frame is estimated to be within `spark.sql.autoBroadcastJoinThreshold`."""
    plan = frame._jdf.queryExecution()
    threshold = plan.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    return threshold >= 0 and plan.optimizedPlan().stats().sizeInBytes() <= threshold


def fits_one_split(frame: DataFrame) -> bool:
    """Whether the frame is estimated to be within `spark.sql.files.maxPartitionBytes`."""
    plan = frame._jdf.queryExecution()
    max_partition_bytes = (
        plan.sparkSession().sessionState().conf().filesMaxPartitionBytes()
    )
    return plan.optimizedPlan().stats().sizeInBytes() <= max_partition_bytes


def source_bytes(frame: DataFrame) -> int:
    """Return the total size of the DataFrame's source tables, excluding any of unknown size."""
    plan = frame._jdf.queryExecution()
    default_size = plan.sparkSession().sessionState().conf().defaultSizeInBytes()
    sources = plan.optimizedPlan().collectLeaves()
    sizes = (
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    return sum(size for size in sizes if size < default_size)


def shuffle_partitions(frame: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))

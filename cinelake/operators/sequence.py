"""Distributed alternatives to `row_number` and `lag` for sequences too large for one task.

A window function processes each window partition in a single task. These operators use a
range-partitioned sort instead, which splits a large group across as many partitions as needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.joins import skew_join
from cinelake.sources.workspace import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as `output_col`. `order_by` must define a total order.

    Each sorted partition numbers its own rows, and per-partition row counts give the offsets. The
    sorted data is materialized because sorting again would produce different partition boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    offset = F.lit(offsets).cast("array<bigint>")[F.col("_slice")]
    return sorted_df.withColumn(output_col, F.col("_serial") + offset).drop(
        "_slice", "_serial"
    )


def number_rows_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group as `output_col`. Null keys form a group too."""
    numbered = number_rows(df, [*group_by, *order_by], output_col).withColumn(
        "_group", F.struct(*group_by)
    )
    group_starts = numbered.groupBy("_group").agg(F.min(output_col).alias("_start"))
    return (
        skew_join(numbered, group_starts, "_group")
        .withColumn(output_col, F.col(output_col) - F.col("_start") + 1)
        .select(*df.columns, output_col)
    )


def consecutive_pairs(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the preceding row as the struct `previous`, dropping the first row of each group.

    Adjacent rows are self-joined on their row numbers, which are unique, so the join has no skew.
    Filters on either row are pushed down below the join.
    """
    numbered = number_rows(df, [*group_by, *order_by], "_number")
    group_key = F.struct(*group_by).alias("_group")
    lagged = numbered.select(
        (F.col("_number") + 1).alias("_number"),
        group_key,
        F.struct(*df.columns).alias("previous"),
    )
    pairs = numbered.select("*", group_key).join(lagged, ["_number", "_group"])
    return pairs.select(*df.columns, "previous")

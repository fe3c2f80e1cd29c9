"""Ranking, top-N selection and deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Sort by `measure` descending, then by the tie-breakers ascending. Nulls come last."""
    return [F.desc_nulls_last(measure), *asc_order(*tie_breakers)]


def asc_order(*columns: str) -> list[Column]:
    """Sort by the columns ascending. Nulls come last."""
    return [F.asc_nulls_last(column) for column in columns]


def with_rank(small_df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort all rows and prepend a 1-based row number column, `place`.

    This runs in a single task, so use it only for summaries that do not grow with the input, such
    as one row per year or genre. Use `sequence.number_rows` for anything larger.
    """
    rank = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return small_df.select(rank, "*").sortWithinPartitions("place")


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows with their rank in `place`. Each task emits only its own top rows."""
    return with_rank(df.orderBy(*order_by).limit(n), order_by)


def top_row(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Return the first row in the given order, or an empty DataFrame if the input is empty."""
    return df.orderBy(*order_by).limit(1)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], latest_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `latest_by` per key, breaking ties on the other columns.

    This uses an aggregation, so hot keys are partially aggregated in each task before the shuffle.
    """
    other_columns = [
        column for column in df.columns if column not in (*keys, *latest_by)
    ]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*latest_by, *other_columns)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(df.columns)

"""Health check for a copy of the lake, with automatic table discovery."""

from __future__ import annotations

import functools
import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cinelake.concurrency import parallel_map
from cinelake.lake.catalog import register_tables
from cinelake.lake.listing import PARQUET_SUFFIX
from cinelake.operators.ranking import desc_order
from cinelake.sources.storage import Location, join_path

log = logging.getLogger(__name__)

SAMPLE_ROWS = 5


@dataclass(frozen=True)
class LakeVerificationResult:
    """The result of `verify_lake`.

    `summary` holds each table's name, row count, column names and number of sample rows.
    """

    summary: DataFrame
    samples: dict[str, list[Row]]
    newest_movies: list[Row]


def discover_tables(spark: SparkSession, folder: str | os.PathLike) -> dict[str, str]:
    """Map table names to paths for top-level `NAME.parquet` files and folders, ignoring case."""
    location = Location(spark, folder)
    if not location.exists():
        raise FileNotFoundError(f"The folder {location.path} does not exist")
    table_paths = {
        entry[: -len(PARQUET_SUFFIX)]: join_path(folder, entry)
        for entry in sorted(location.entries())
        if entry.lower().endswith(PARQUET_SUFFIX) and not entry.startswith((".", "_"))
    }
    if not table_paths:
        raise FileNotFoundError(f"The folder {location.path} holds no Parquet table")
    return table_paths


def verify_lake(
    spark: SparkSession, folder: str | os.PathLike, *, sample_rows: int = SAMPLE_ROWS
) -> LakeVerificationResult:
    """Discover a folder's tables, register them by name, count their rows and log samples."""
    tables = register_tables(spark, discover_tables(spark, folder))
    previews = parallel_map(spark, lambda df: df.take(sample_rows), tables.values())
    samples = dict(zip(tables, previews))
    for name, rows in samples.items():
        _log_rows(f"Sample of {name}", rows)

    newest_movies = []
    if "movies" in tables:
        titles_df = tables["movies"].select("name", "year")
        newest_movies = titles_df.orderBy(*desc_order("year", "name")).take(sample_rows)
        _log_rows("Newest movies", newest_movies)

    summary_dfs = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(df.columns).alias("column_names"),
            F.lit(len(samples[name])).alias("preview_rows"),
        )
        for name, df in tables.items()
    ]
    return LakeVerificationResult(
        functools.reduce(DataFrame.union, summary_dfs), samples, newest_movies
    )


def _log_rows(title: str, rows: list[Row]) -> None:
    log.info("%s:%s", title, "".join(f"\n  {row.asDict()}" for row in rows))

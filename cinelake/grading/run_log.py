"""JSON exports, latest verdicts and previews for the log of graded cases."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.text import one_line, truncate
from cinelake.sources.json_log import JsonLog
from cinelake.sources.storage import join_path
from cinelake.sources.stored_tables import KeyedTable
from cinelake.sources.tables import SCHEMAS, Lake, load
from cinelake.sources.workspace import work_folder

# Combined schema of the plain and retry layouts.
LOG_SCHEMA = SCHEMAS["run_log"] + ", repaired_correct boolean"
PLAIN_ONLY_COLUMNS = ("case_index", "status")
RETRY_ONLY_COLUMNS = ("is_success", "had_initial_error", "retry_count")

EXPORT_REPORT_COLUMNS = (
    "line_id",
    "layout",
    "case_index",
    "id",
    "question",
    "pred_sql",
    "is_success",
    "is_correct",
    "status",
    "time_seconds",
    "retry_count",
    "repaired_correct",
)


class LogArchive:
    """Graded cases stored as JSON Lines, in the two layouts that benchmark runs produce.

    "plain" records have a case index and a status; each export overwrites that log. "retry"
    records track whether the SQL ran and was repaired; each export appends to that log.
    """

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        self.plain = JsonLog(spark, join_path(folder, "plain"), LOG_SCHEMA)
        self.retry = JsonLog(spark, join_path(folder, "retry"), LOG_SCHEMA)

    def export(self, run_log_df: DataFrame) -> None:
        """Write each graded `run_log` record to the log for its layout."""
        graded_df = run_log_df.dropna(subset="is_correct")
        is_plain = F.col("status").isNotNull()
        is_repaired = (F.col("had_initial_error") & F.col("is_correct")).eqNullSafe(
            True
        )
        self.plain.replace(graded_df.filter(is_plain).drop(*RETRY_ONLY_COLUMNS))
        self.retry.append(
            graded_df.filter(~is_plain)
            .drop(*PLAIN_ONLY_COLUMNS)
            .withColumn("repaired_correct", is_repaired)
        )

    def read(self) -> DataFrame:
        """Return the union of both logs, with a `layout` column identifying the source."""
        plain_df = self.plain.read().withColumn("layout", F.lit("plain"))
        return plain_df.union(self.retry.read().withColumn("layout", F.lit("retry")))


def run_log_export(
    spark: SparkSession, lake: Lake, *, folder: str | None = None
) -> DataFrame:
    """Export the graded cases as JSON Lines, then read back and return the report columns.

    If `folder` is omitted, the logs start empty in a new work folder.
    """
    archive = LogArchive(spark, folder or work_folder(spark, "run-logs"))
    archive.export(load(spark, lake, "run_log"))
    return archive.read().select(*EXPORT_REPORT_COLUMNS)


class LatestVerdictTable:
    """A persisted table of the latest verdict for each run and case ID.

    The most recently logged record is kept regardless of arrival order, so merges are idempotent
    and do not depend on how batches are split or ordered.
    """

    SCHEMA = (
        "run_id bigint, id string, line_id bigint, logged_at timestamp_ntz, is_correct boolean, "
        "time_seconds double"
    )

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._table = KeyedTable(
            spark,
            path,
            self.SCHEMA,
            keys=["run_id", "id"],
            latest_by=["logged_at", "line_id"],
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of `run_log` records, ignoring those without an ID or a verdict."""
        self._table.upsert(batch_df.dropna(subset=["id", "is_correct"]))

    def read(self) -> DataFrame:
        return self._table.read()


def log_previews(
    spark: SparkSession, lake: Lake, *, title_width: int = 70, answer_width: int = 500
) -> DataFrame:
    """Return each log record's truncated question and answer, and its SQL on a single line."""
    return load(spark, lake, "run_log").select(
        "line_id",
        truncate("question", title_width, "...").alias("title"),
        truncate("answer", answer_width).alias("answer_preview"),
        one_line("pred_sql").alias("sql_line"),
    )

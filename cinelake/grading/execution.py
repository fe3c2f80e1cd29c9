"""Execute SQL statements to completion, persist their results, and compare result sets."""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cinelake.concurrency import submit_each
from cinelake.functions.sql_text import strip_fences
from cinelake.lake.catalog import summarize_error, read_tables_with_aliases
from cinelake.operators.compare import rename_by_position, have_same_rows
from cinelake.plans.read_only import MAX_RESULT_ROWS, QueryOutcome, ReadOnlySql
from cinelake.sources.json_log import JsonLog
from cinelake.sources.results import make_storable, write_and_count
from cinelake.sources.storage import Location
from cinelake.sources.tables import Lake, film_locations, load
from cinelake.sources.workspace import scratch_folder, work_folder

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20
PREVIEW_CHARACTERS = 500

# Enough rows to fill PREVIEW_CHARACTERS even if every row has the minimum length.
ROWS_FOR_FULL_PREVIEW = PREVIEW_CHARACTERS // len("{}, ")

# Once the cache holds this many results, further cases keep theirs only while being graded.
MAX_CACHED_RESULTS = 1000

OUTCOME_SCHEMA = (
    "attempt_id bigint, status string, column_count int, row_count bigint, error string"
)

ALL_CREDITS_SQL = (
    "SELECT r.movie_id, a.full_name AS actor, r.role, d.full_name AS director FROM roles r "
    "JOIN actors a ON a.id = r.actor_id JOIN movies_directors k ON k.movie_id = r.movie_id "
    "JOIN directors d ON d.id = k.director_id"
)


@dataclass(frozen=True)
class ExecutionResult(QueryOutcome):
    """A query outcome with its full persisted `result`. `rows` holds the first rows as strings."""

    result: DataFrame | None = None

    @property
    def preview(self) -> str:
        """The first rows, or the error message, formatted as a single truncated line."""
        formatted = (
            ", ".join("null" if cell is None else cell for cell in row)
            for row in self.rows
        )
        rows = ", ".join(f"{{{cells}}}" for cells in formatted)
        return (f"[{rows}]" if self.ran else f"SQL ERROR: {self.error}")[
            :PREVIEW_CHARACTERS
        ]

    def matches(self, other: ExecutionResult) -> bool:
        """Return whether both succeeded with the same rows. A count mismatch avoids the shuffle."""
        if not (self.ran and other.ran) or self.row_count != other.row_count:
            return False
        try:
            return self.row_count == 0 or have_same_rows(self.result, other.result)
        except AnalysisException as exc:
            log.warning(
                "Results of this type cannot be compared: %s", summarize_error(exc)
            )
            return False


def export_select(
    gate: ReadOnlySql,
    sql: str,
    folder: str | os.PathLike,
    preview_rows: int = PREVIEW_ROWS,
) -> ExecutionResult:
    """Execute a cleaned statement once and write its full result as Parquet to a new folder.

    Duplicate column names get an underscore added. Types that Parquet does not support, such as
    an untyped NULL or a mixed interval, are stored as strings.
    """
    target = Location(gate.session, folder)
    if target.exists():
        raise FileExistsError(f"The folder {target.path} exists already")

    def write_result(result_df: DataFrame) -> ExecutionResult:
        storable_df = make_storable(result_df)
        count = write_and_count(storable_df, "parquet", target.path)
        reader = gate.session.read.schema(storable_df.schema)
        stored_df, rows = reader.parquet(target.path), []
        # Reading files in name order preserves row order; scanning the whole folder does not.
        for file in sorted(
            name for name in target.entries() if name.endswith(".parquet")
        ):
            if len(rows) == min(preview_rows, count):
                break
            cells_df = stringify_cells(
                reader.parquet((target / file).path), PREVIEW_CHARACTERS
            )
            rows += [
                tuple(row.cells) for row in cells_df.take(preview_rows - len(rows))
            ]
        status = "ok" if count else "empty"
        return ExecutionResult(
            status, result_df.columns, rows, count > len(rows), count, result=stored_df
        )

    return ExecutionResult(**vars(gate.attempt(sql, write_result)))


@contextmanager
def executed(
    gate: ReadOnlySql, sql: str, preview_rows: int = 0
) -> Iterator[ExecutionResult]:
    """Run `export_select` into a scratch folder that is deleted when the context exits."""
    folder = Location(gate.session, scratch_folder(gate.session))
    try:
        yield export_select(gate, sql, folder.path, preview_rows)
    finally:
        folder.delete(recursive=True)


class ResultCache(ExitStack):
    """A context-scoped cache of results and comparisons. Tables must not change while it is open.

    Only successful statements are cached. Replies and gold SQL are cached separately because the
    same query text may be nondeterministic.
    """

    def __init__(self, gate: ReadOnlySql):
        super().__init__()
        self._gate = gate
        self._golds: dict[str, ExecutionResult] = {}
        self._replies: dict[str, ExecutionResult] = {}
        self._matches: dict[tuple[DataFrame | None, DataFrame | None], bool] = {}

    def takes(self, gold_sql: str) -> bool:
        """Return whether this gold SQL is already cached or the cache has spare capacity."""
        return (
            gold_sql in self._golds
            or len(self._golds) + len(self._replies) < MAX_CACHED_RESULTS
        )

    def gold(self, sql: str) -> ExecutionResult:
        return self._run(sql, self._golds)

    def reply(self, sql: str) -> ExecutionResult:
        return self._run(sql, self._replies)

    def matches(self, reply: ExecutionResult, gold: ExecutionResult) -> bool:
        if (cache_key := (reply.result, gold.result)) not in self._matches:
            self._matches[cache_key] = reply.matches(gold)
        return self._matches[cache_key]

    def _run(self, sql: str, cache: dict[str, ExecutionResult]) -> ExecutionResult:
        if sql in cache:
            return cache[sql]
        execution = self.enter_context(executed(self._gate, sql, ROWS_FOR_FULL_PREVIEW))
        return cache.setdefault(sql, execution) if execution.ran else execution


def stringify_cells(df: DataFrame, max_length: int | None = None) -> DataFrame:
    """Return each row as a string array `cells`, optionally truncating values to `max_length`."""
    df = rename_by_position(df)
    string_cols = [F.col(name).cast("string") for name in df.columns]
    cells = (
        [col.substr(1, max_length) for col in string_cols]
        if max_length
        else string_cols
    )
    return df.select(F.array(*cells).alias("cells"))


def guarded_select(
    spark: SparkSession,
    lake: Lake,
    *,
    cap: int = MAX_RESULT_ROWS,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Execute each recorded reply read-only against the film tables and return its outcome.

    Rejected and failed statements are also reported as rows. Each statement runs to completion;
    `cap` only limits the reported `row_count`. For a single reply, use `ReadOnlySql.fetch_reply`.
    """
    gate = ReadOnlySql(spark, film_locations(lake), timeout_seconds=timeout_seconds)
    outcome_log = JsonLog(spark, scratch_folder(spark), OUTCOME_SCHEMA)

    def run_attempt(attempt: Row) -> None:
        outcome = gate.run_to_end(attempt.sql)
        outcome_log.append_line(
            {
                "attempt_id": attempt.attempt_id,
                "status": outcome.status,
                "column_count": len(outcome.columns) if outcome.ran else None,
                "row_count": min(outcome.row_count, cap) if outcome.ran else None,
                "error": outcome.error,
            }
        )

    attempts_df = load(spark, lake, "suite_attempts")
    submit_each(
        attempts_df.select("attempt_id", strip_fences("reply").alias("sql")),
        run_attempt,
    )
    return outcome_log.read()


def select_result_export(
    spark: SparkSession,
    lake: Lake,
    *,
    sql: str = ALL_CREDITS_SQL,
    folder: str | None = None,
) -> DataFrame:
    """Export and return the full result of a SELECT, which may use `roles` and `full_name`.

    By default, exports every role with its actor and the movie's directors to a new work folder.
    """
    gate = ReadOnlySql(spark, read_tables_with_aliases(spark, film_locations(lake)))
    folder = os.fspath(folder or work_folder(spark, "export"))
    export = export_select(gate, gate.clean(sql), folder)
    if not export.ran:
        raise ValueError(export.error)
    log.info(
        "Stored %d rows of %s, starting %s",
        export.row_count,
        export.columns,
        export.rows,
    )
    return spark.read.schema(export.result.schema).parquet(folder)

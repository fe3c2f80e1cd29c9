"""Read-only execution of untrusted SQL, such as queries generated by a language model."""

from __future__ import annotations

import re
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import CalendarIntervalType, YearMonthIntervalType

from cinelake.concurrency import time_limit
from cinelake.functions.sql_text import strip_fences
from cinelake.lake.catalog import Tables, summarize_error, register_tables
from cinelake.operators.compare import rename_by_position
from cinelake.plans.join_filters import join_filter_settings
from cinelake.plans.size import source_bytes
from cinelake.plans.tasks import task_settings
from cinelake.session import create_isolated_session
from cinelake.sources.object_store import ObjectStore
from cinelake.sources.results import make_storable, write_and_count

MAX_RESULT_ROWS = 100

SESSION_SETTINGS = {"spark.sql.runSQLOnFiles": "false"}

SELECT = re.compile("select", re.IGNORECASE | re.ASCII)

# Plan nodes that let a SELECT have side effects: TRANSFORM ... USING launches an external program,
# and reflect() calls an arbitrary Java method.
UNSAFE_NODE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection)"'
)


class RefusedStatementError(ValueError):
    """The statement is not a plain SELECT, and was not run."""


# Exceptions a bad statement can raise. The last two come from values that Python cannot represent.
QUERY_FAILURES = (
    PySparkException,
    Py4JJavaError,
    TimeoutError,
    ValueError,
    OverflowError,
)


@dataclass(frozen=True)
class QueryOutcome:
    """The outcome of a statement, with status "ok", "empty", "refused" or "error".

    `is_cut` is true if `rows` is truncated. `row_count` is set if the query ran to completion.
    """

    status: str
    columns: list[str] = field(default_factory=list)
    rows: list[tuple] = field(default_factory=list)
    is_cut: bool = False
    row_count: int | None = None
    error: str | None = None

    @property
    def ran(self) -> bool:
        return self.error is None


class ReadOnlySql:
    """An isolated session that registers `tables` once and runs only read-only queries.

    Validation relies on Spark's parser: text that starts with SELECT is either a single query or a
    syntax error, so a write stacked after a semicolon never runs. Querying file paths directly is
    disabled. Tables in a shared metastore stay readable, so this does not replace access control.

    Incoming SQL is untuned, so task and Bloom filter settings are derived from the table sizes.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables,
        *,
        store: ObjectStore | None = None,
        timeout_seconds: float | None = None,
    ):
        self.session = create_isolated_session(spark, SESSION_SETTINGS)
        self.tables = register_tables(self.session, tables, store=store)
        self.timeout_seconds = timeout_seconds
        total_bytes = sum(map(source_bytes, self.tables.values()))
        conf = self.session.conf
        for name, value in task_settings(self.session, total_bytes).items():
            conf.set(name, value)
        for name, value in join_filter_settings(total_bytes).items():
            conf.set(name, conf.get(name, value))

    def select(self, sql: str) -> DataFrame:
        """Return a lazy DataFrame for cleaned SQL. Raises one of `QUERY_FAILURES` if invalid."""
        if not SELECT.match(sql):
            raise RefusedStatementError(
                "Only a statement that starts with SELECT may run."
            )
        result = self.session.sql(sql)
        if UNSAFE_NODE_PATTERN.search(result._jdf.queryExecution().analyzed().toJSON()):
            raise RefusedStatementError(
                "A query may neither start programs nor call Java methods."
            )
        return result

    def time_limit(self) -> AbstractContextManager[None]:
        """Return a context manager that enforces the per-statement timeout."""
        return time_limit(self.session, self.timeout_seconds)

    def attempt(
        self, sql: str, action: Callable[[DataFrame], QueryOutcome]
    ) -> QueryOutcome:
        """Run `action` on the result of cleaned SQL within the timeout, and return the outcome.

        Query failures are reported in the outcome. Storage and cluster failures are not caused by
        the statement, so they are raised.
        """
        try:
            with self.time_limit():
                return action(self.select(sql))
        except RefusedStatementError as exc:
            return QueryOutcome("refused", error=str(exc))
        except QUERY_FAILURES as exc:
            return QueryOutcome("error", error=summarize_error(exc))

    def fetch(self, sql: str, cap: int = MAX_RESULT_ROWS) -> QueryOutcome:
        """Preview up to `cap` rows. Execution stops early, so errors in later rows may be missed."""

        def collect_preview(result: DataFrame) -> QueryOutcome:
            rows = [tuple(row) for row in _cast_for_collect(result).take(cap + 1)]
            return QueryOutcome(
                "ok" if rows else "empty", result.columns, rows[:cap], len(rows) > cap
            )

        return self.attempt(sql, collect_preview)

    def run_to_end(self, sql: str) -> QueryOutcome:
        """Fully evaluate the result on the executors, keeping only the row count."""

        def count_rows(result: DataFrame) -> QueryOutcome:
            count = write_and_count(make_storable(result), "noop")
            return QueryOutcome(
                "ok" if count else "empty", result.columns, [], count > 0, count
            )

        return self.attempt(sql, count_rows)

    def clean(
        self, reply: str | None, transform: Callable[[Column], Column] = strip_fences
    ) -> str:
        """Apply a column function to a single string. Spark constant-folds it, so no job runs."""
        cleaned = transform(F.lit(reply or ""))
        return self.session.sql("VALUES (1)").select(cleaned).collect()[0][0]

    def fetch_reply(
        self, reply: str | None, cap: int = MAX_RESULT_ROWS
    ) -> QueryOutcome:
        """Clean and `fetch` a model's raw reply, which may be None or wrapped in a code fence."""
        return self.fetch(self.clean(reply), cap)


def _cast_for_collect(result: DataFrame) -> DataFrame:
    """Cast month-based interval columns to strings, since Python has no equivalent type."""
    result = rename_by_position(result)
    interval_types = (YearMonthIntervalType, CalendarIntervalType)
    interval_columns = [
        column.name
        for column in result.schema
        if isinstance(column.dataType, interval_types)
    ]
    return result.withColumns(
        {name: F.col(name).cast("string") for name in interval_columns}
    )

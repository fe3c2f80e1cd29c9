"""Text-to-SQL pipeline: plan, generate SQL, run it read-only, retry on failure, and explain."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cinelake.assistant.models import Model, QueryAttempt, summarize
from cinelake.concurrency import DEFAULT_WORKERS, submit_each
from cinelake.functions.text import is_non_empty, trim
from cinelake.grading.benchmark import MAX_RETRIES, Answerer, ModelResponse
from cinelake.grading.execution import (
    ExecutionResult,
    stringify_cells,
    executed,
    export_select,
)
from cinelake.lake.catalog import format_schema
from cinelake.learning.sql_templates import SqlTemplates
from cinelake.operators.sequence import number_rows_per_group
from cinelake.plans.read_only import ReadOnlySql
from cinelake.sources.json_log import JsonLog
from cinelake.sources.storage import join_path
from cinelake.sources.tables import Lake, film_locations, load
from cinelake.sources.workspace import (
    AppendOnlyTable,
    materialize,
    scratch_folder,
    work_folder,
)
from cinelake.traces.questions import approx_frequent_questions
from cinelake.traces.stages import ANSWER, EXECUTION, PLAN, QUESTION, REPLY

ANSWER_SCHEMA = (
    "case_no bigint, question string, plan string, sql_text string, status string, "
    "retry_count int, row_count bigint, result_path string, answer string, "
    "steps array<struct<stage_no: int, ended_at: timestamp_ntz, message: string>>"
)

READY_ANSWER_SCHEMA = (
    "question string, times_asked bigint, sql_text string, status string, row_count bigint, "
    "column_names array<string>"
)

# One step each for the question, plan and answer, plus a reply and an execution per attempt.
MAX_STEPS = 3 + 2 * (1 + MAX_RETRIES)


class ModelCallError(RuntimeError):
    """Raised when a call to the user-supplied model fails."""


@dataclass(frozen=True)
class AgentStep:
    stage_no: int
    ended_at: datetime
    message: str


@dataclass(frozen=True)
class Answer:
    """A natural-language answer, with the row count and Parquet path of the full query result.

    `status` is the status of the last attempt, "no_sql" if the model generated no SQL, or
    "model_error" if a model call failed. `retry_count` is the number of failed attempts.
    """

    question: str
    plan: str | None
    sql_text: str
    status: str
    retry_count: int
    row_count: int | None
    result_path: str | None
    answer: str
    steps: list[AgentStep]


def ask(
    sql_runner: ReadOnlySql,
    model: Model,
    question: str,
    output_dir: str | os.PathLike | None = None,
) -> Answer:
    """Answer a question using the runner's tables, retrying failed SQL up to `MAX_RETRIES` times.

    The model sees only the first rows of the result. The full result is written under
    `output_dir`, which defaults to a new work directory.
    """
    output_dir = output_dir or work_folder(sql_runner.session, "answer")
    schema = format_schema(sql_runner.tables)
    steps = []
    failed_attempts = []
    plan = None
    result_path = None
    last_attempt = QueryAttempt(
        "", ExecutionResult("no_sql", error="The model wrote no SQL.")
    )

    def record_step(stage: int, message: str) -> str:
        steps.append(AgentStep(stage, datetime.now(UTC).replace(tzinfo=None), message))
        return message

    def call_model(method: Callable, *context: object) -> str | None:
        try:
            return method(question, *context)
        except Exception as exc:
            raise ModelCallError(f"The model failed: {exc!r}") from exc

    record_step(QUESTION, question)
    try:
        plan = record_step(PLAN, call_model(model.plan, schema))
        while not last_attempt.outcome.ran and len(failed_attempts) <= MAX_RETRIES:
            if (
                reply := call_model(model.write_sql, schema, plan, failed_attempts)
            ) is None:
                break
            sql, result_path = sql_runner.clean(record_step(REPLY, reply)), join_path(
                output_dir, uuid.uuid4().hex
            )
            last_attempt = QueryAttempt(
                sql, export_select(sql_runner, sql, result_path)
            )
            record_step(EXECUTION, summarize(last_attempt.outcome))
            if not last_attempt.outcome.ran:
                failed_attempts.append(last_attempt)
        status, error_message = (
            last_attempt.outcome.status,
            f"No query worked. {last_attempt.outcome.error}",
        )
        text = record_step(
            ANSWER,
            (
                call_model(model.explain, last_attempt)
                if last_attempt.outcome.ran
                else error_message
            ),
        )
    except ModelCallError as exc:
        status, text = "model_error", str(exc)
    row_count = last_attempt.outcome.row_count
    result_path = result_path if last_attempt.outcome.ran else None
    return Answer(
        question,
        plan,
        last_attempt.sql,
        status,
        len(failed_attempts),
        row_count,
        result_path,
        text,
        steps,
    )


def make_answerer(sql_runner: ReadOnlySql, model: Model) -> Answerer:
    """Wrap `ask` as an `Answerer` for use in a `Benchmark`."""

    def respond(question: str) -> ModelResponse:
        answer = ask(sql_runner, model, question, scratch_folder(sql_runner.session))
        if answer.status == "model_error":
            raise ModelCallError(answer.answer)
        replies = [step.message for step in answer.steps if step.stage_no == REPLY]
        return ModelResponse(replies, answer.answer)

    return respond


def open_answer_log(
    spark: SparkSession, path: str | os.PathLike | None = None
) -> JsonLog:
    """Open the answer log at `path`, defaulting to an empty log in a new work directory."""
    return JsonLog(spark, path or work_folder(spark, "answers"), ANSWER_SCHEMA)


def answer_questions(
    sql_runner: ReadOnlySql,
    model: Model,
    cases_df: DataFrame,
    log: JsonLog,
    workers: int = DEFAULT_WORKERS,
) -> DataFrame:
    """Answer each non-blank `question` whose `case_no` is not yet logged, and return the full log.

    Full results are written to the log directory. A failed model call is logged and does not stop
    the other cases. The model is called from `workers` threads; lower that to meet a rate limit.
    """

    def answer_and_log(case: Row) -> None:
        answer = ask(sql_runner, model, case.question, join_path(log.path, "results"))
        log.append_line({"case_no": case.case_no, **asdict(answer)})

    questions_df = cases_df.select("case_no", trim("question").alias("question"))
    pending_df = questions_df.filter(is_non_empty("question")).join(
        log.read(), "case_no", "left_anti"
    )
    submit_each(pending_df, answer_and_log, workers)
    return log.read()


def answer_frequent_questions(
    spark: SparkSession, lake: Lake, *, share: float = 0.005
) -> DataFrame:
    """Return full results for the most frequent questions, without calling a language model.

    SQL is generated from templates learned from the benchmark log. The output has one row per
    result row, with its `row_no` and its `cells` as strings. A question with no result rows gets
    one row with nulls in those columns. If no template matches, its status is "no_template".
    """
    frequent_df = approx_frequent_questions(spark, lake, share=share, error=share / 5)
    suggestions_df = SqlTemplates(load(spark, lake, "run_log")).suggest(
        materialize(frequent_df)
    )
    sql_runner = ReadOnlySql(spark, film_locations(lake))
    status_log = JsonLog(spark, scratch_folder(spark), READY_ANSWER_SCHEMA)
    results_table = AppendOnlyTable(
        spark, "question string, file string, place bigint, cells array<string>"
    )

    def run_suggested_sql(row: Row) -> None:
        record = {"question": row.question, "times_asked": row.times_asked}
        if row.suggested_sql is None:
            return status_log.append_line({**record, "status": "no_template"})
        with executed(sql_runner, row.suggested_sql) as execution:
            if execution.row_count:
                order_columns = {
                    "file": F.input_file_name(),
                    "place": F.monotonically_increasing_id(),
                }
                cells_df = stringify_cells(execution.result).withColumn(
                    "question", F.lit(row.question)
                )
                results_table.add(cells_df.withColumns(order_columns))
        record |= {"sql_text": row.suggested_sql, "status": execution.status}
        status_log.append_line(
            {
                **record,
                "row_count": execution.row_count,
                "column_names": execution.columns,
            }
        )

    submit_each(suggestions_df, run_suggested_sql)
    numbered_df = number_rows_per_group(
        results_table.read(), ["question"], ["file", "place"], "row_no"
    )
    answers_df = status_log.read()
    joined_df = answers_df.join(
        numbered_df.select("question", "row_no", "cells"), "question"
    )
    return joined_df.unionByName(
        answers_df.filter(F.col("status") != "ok"), allowMissingColumns=True
    )


def to_stage_events(answers_df: DataFrame) -> DataFrame:
    """Explode an answer log's steps into `stage_events` rows for the `cinelake.traces` reports."""
    return answers_df.select(
        "case_no", F.posexplode("steps").alias("step_no", "step")
    ).select(
        (F.col("case_no") * MAX_STEPS + F.col("step_no")).alias("event_id"),
        F.col("case_no").alias("trace_id"),
        "step.stage_no",
        "step.ended_at",
        F.col("step.ended_at").alias("received_at"),
        "step.message",
    )


def to_attempts(answers_df: DataFrame) -> DataFrame:
    """Extract the model replies from an answer log as `suite_attempts` rows for grading."""
    replies_df = to_stage_events(answers_df).filter(F.col("stage_no") == REPLY)
    return replies_df.select("event_id", "trace_id", "message").toDF(
        "attempt_id", "case_no", "reply"
    )

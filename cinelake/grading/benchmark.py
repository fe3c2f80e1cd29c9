"""Benchmark runner that grades model replies against a suite, logs verdicts and computes a score.

A reply is correct if its full result set matches that of the gold SQL. Result sets stay on the
cluster; only SQL strings, previews and verdicts pass through the client process.
"""

from __future__ import annotations

import functools
import itertools
import logging
import os
import time
from collections.abc import Callable, Sequence
from contextlib import nullcontext, suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cinelake.concurrency import DEFAULT_WORKERS, ClusterFault, submit_each
from cinelake.functions.sql_text import extract_select, strip_fences
from cinelake.grading import scores
from cinelake.grading.execution import ExecutionResult, ResultCache
from cinelake.grading.suite import (
    add_case_index,
    prepare_suite,
    read_suite,
    slice_cases,
    with_replies,
)
from cinelake.operators.ranking import latest_per_key
from cinelake.plans.read_only import ReadOnlySql
from cinelake.sources.json_log import JsonLog
from cinelake.sources.tables import SCHEMAS, Lake, film_locations, load
from cinelake.sources.workspace import work_folder

log = logging.getLogger(__name__)

MAX_RETRIES = 3

# Extends the `run_log` schema, so every report on that table also works on this log.
VERDICT_SCHEMA = SCHEMAS["run_log"] + (
    ", case_no bigint, session_no int, skipped boolean, answered boolean, gold_error boolean, "
    "accepted_attempt_id bigint, repaired_correct boolean, grading_seconds double"
)


@dataclass(frozen=True)
class GradingRules:
    """Configuration for SQL cleaning, reply selection and when a case counts as answered."""

    clean: Callable[[Column], Column] = strip_fences
    max_tries: int = 1
    last_first: bool = False
    answer_must_run: bool = True


FIRST_REPLY = GradingRules()
LAST_REPLY = GradingRules(last_first=True)
WORDY_REPLY = GradingRules(clean=extract_select, answer_must_run=False)
WITH_RETRIES = GradingRules(max_tries=1 + MAX_RETRIES)


class ModelResponse(NamedTuple):
    """A model's full response to one question: its SQL replies and natural-language answer."""

    replies: Sequence[str | None]
    answer: str | None = None


# A callable that takes a question and returns a single reply or a full model response.
Answerer = Callable[[str], str | ModelResponse | None]


class Reply(NamedTuple):
    attempt_id: int | None
    sql: str | None
    answer: str | None
    time_seconds: float | None


@dataclass(frozen=True)
class Score:
    """Aggregate benchmark metrics, with rates expressed as percentages.

    Answer rate and accuracy cover all cases, including skipped ones. `timed_cases` counts cases
    with a known response time. Grading time is measured separately.
    """

    cases: int
    answered: int
    correct: int
    answer_rate: float
    accuracy: float
    timed_cases: int
    total_seconds: float
    mean_seconds: float
    initial_errors: int
    repaired: int
    self_correction_rate: float
    total_grading_seconds: float
    mean_grading_seconds: float

    def __str__(self) -> str:
        return (
            f"{self.cases} cases: {self.answered} answered ({self.answer_rate}%), "
            f"{self.correct} correct ({self.accuracy}%); "
            f"{self.repaired} of {self.initial_errors} failures repaired "
            f"({self.self_correction_rate}%); "
            f"answering {self.mean_seconds:.2f} s per case, {self.total_seconds:.2f} s in all; "
            f"grading {self.mean_grading_seconds:.2f} s and {self.total_grading_seconds:.2f} s"
        )


class Benchmark:
    """Grade one model's replies against a suite and write the verdicts to a log.

    `gate` defines the tables the SQL may read, and `suite` is a CSV file or a DataFrame of cases.
    `attempts` is either a callable that answers a question or a DataFrame with the model's raw
    `reply` per `attempt_id` and `case_no`, plus optional `answer` and `time_seconds` columns. A
    case with no reply (e.g. the callable raised) is logged with status "error" and the run
    continues.

    Each call to `run`, `run_afresh` or `resume` is one session: it takes cases in order, skips
    `offset` of them and processes the next `limit`. Blank cases count toward `offset`, `limit` and
    the score but are not graded; with `log_skipped` they are logged without results. Verdicts are
    logged immediately, so completed cases survive an interruption. A storage or cluster failure
    aborts the session and leaves the affected case pending for `resume`.

    Runs that share a result cache (`kept`) reuse the results of statements they have in common.
    """

    def __init__(
        self,
        spark: SparkSession,
        gate: ReadOnlySql,
        suite: str | os.PathLike | DataFrame,
        attempts: DataFrame | Answerer,
        log_path: str | os.PathLike,
        *,
        rules: GradingRules = FIRST_REPLY,
        workers: int = DEFAULT_WORKERS,
        log_skipped: bool = True,
        kept: ResultCache | None = None,
    ):
        is_dataframe = isinstance(suite, DataFrame)
        self._suite = add_case_index(
            prepare_suite(suite) if is_dataframe else read_suite(spark, suite)
        )
        self._gate = gate
        self._attempts = attempts
        self._log = JsonLog(spark, log_path, VERDICT_SCHEMA)
        self._rules = rules
        self._workers = workers
        self._log_skipped = log_skipped
        self._kept = kept

    def run(self, offset: int = 0, limit: int | None = None) -> Score:
        """Grade the cases as a new run and append their verdicts to the log."""
        max_ids = self._last_numbers()
        cases = slice_cases(self._suite, offset, limit)
        self._grade(
            cases, max_ids.line_id + 1, max_ids.run_id + 1, max_ids.session_no + 1
        )
        return self._report(cases)

    def run_afresh(self, offset: int = 0, limit: int | None = None) -> Score:
        """Reset the log and grade the cases as a new run."""
        self._log.start_afresh()
        return self.run(offset, limit)

    def resume(
        self, offset: int = 0, limit: int | None = None, session_no: int | None = None
    ) -> Score:
        """Grade the selected cases that are missing from the latest logged run.

        Cases complete out of order, so an interruption can leave gaps. Resuming from any offset at
        or before the first gap backfills all of them without regrading completed cases.
        """
        max_ids = self._last_numbers()
        cases = slice_cases(self._suite, offset, limit)
        completed = self._log.read().filter(F.col("run_id") == max_ids.run_id)
        pending = cases.join(completed, "case_no", "left_anti")
        self._grade(
            pending,
            max_ids.line_id + 1,
            max(max_ids.run_id, 1),
            session_no or max_ids.session_no + 1,
        )
        return self._report(cases)

    def verdicts(self) -> DataFrame:
        """Return all logged verdicts. Any report can use the result in place of `run_log`."""
        return self._log.read()

    def _last_numbers(self) -> Row:
        id_cols = ("line_id", "run_id", "session_no")
        return (
            self.verdicts()
            .agg(*(F.max(name).alias(name) for name in id_cols))
            .fillna(0)
            .first()
        )

    def _grade(
        self, cases: DataFrame, first_line_id: int, run_id: int, session_no: int
    ) -> None:
        rules = self._rules
        line_ids = itertools.count(first_line_id)
        grade = (
            functools.partial(grade_case, kept=self._kept) if self._kept else grade_case
        )

        def grade_and_log(case: Row) -> None:
            record = {name: case[name] for name in cases.columns}
            if not case.skipped:
                replies = (
                    case.replies if "replies" in case else self._ask(case.question)
                )
                record |= grade(self._gate, case.gold_sql, replies)
            now = datetime.now(UTC).replace(tzinfo=None)
            metadata = {
                "line_id": next(line_ids),
                "run_id": run_id,
                "session_no": session_no,
            }
            self._log.append_line({**metadata, "logged_at": now, **record})

        requests = cases.withColumn("gold_sql", rules.clean(F.col("gold_sql")))
        if not self._log_skipped:
            requests = requests.filter(~F.col("skipped"))
        if isinstance(self._attempts, DataFrame):
            requests = with_replies(
                requests, self._attempts, rules.clean, rules.max_tries, rules.last_first
            )
        submit_each(requests, grade_and_log, self._workers)

    def _ask(self, question: str) -> list[Reply]:
        """Call the model and return the replies selected by the grading rules.

        The call's full latency is attributed to the first returned reply.
        """
        start_time = time.perf_counter()
        try:
            response = self._attempts(question)
        except (ClusterFault, InterruptedError):
            raise
        except Exception as exc:
            log.warning("The model failed on %r: %r", question, exc)
            response = None
        elapsed_seconds = time.perf_counter() - start_time
        texts, answer = (
            response
            if isinstance(response, ModelResponse)
            else ModelResponse([response])
        )
        selected = list(texts[::-1] if self._rules.last_first else texts)[
            : self._rules.max_tries
        ]
        return [
            Reply(
                None,
                text and self._gate.clean(text, self._rules.clean),
                answer,
                latency,
            )
            for text, latency in itertools.zip_longest(selected, [elapsed_seconds])
        ]

    def _report(self, cases: DataFrame) -> Score:
        latest_verdicts = latest_per_key(self.verdicts(), ["case_no"], ["line_id"])
        is_answered = F.col("is_success" if self._rules.answer_must_run else "answered")
        metrics = (
            cases.select("case_no")
            .join(latest_verdicts, "case_no", "left")
            .agg(
                *scores.accuracy_metrics(is_answered),
                *scores.latency_metrics(),
                *scores.repair_metrics(),
                *(
                    F.coalesce(agg_fn("grading_seconds"), F.lit(0.0))
                    for agg_fn in (F.sum, F.avg)
                ),
            )
        )
        score = Score(*metrics.collect()[0])
        log.info("%s. Verdicts are in %s", score, self._log.path)
        return score


def grade_case(
    gate: ReadOnlySql,
    gold_sql: str,
    replies: Sequence[Reply],
    kept: ResultCache | None = None,
) -> dict:
    """Execute a case's replies until one succeeds, then compare its result with the gold result.

    The `gate` timeout also applies to the comparison. If that times out, `is_correct` is null.
    """
    start_time = time.perf_counter()
    pred = ExecutionResult("error", error="No reply.")
    attempted = []
    is_correct = None
    with (
        nullcontext(kept) if kept and kept.takes(gold_sql) else ResultCache(gate)
    ) as cache:
        for reply in replies:
            attempted.append(reply)
            if (pred := cache.reply(reply.sql or "")).ran:
                break
        gold = cache.gold(gold_sql)
        with suppress(TimeoutError), gate.time_limit():
            is_correct = cache.matches(pred, gold)

    last_reply = attempted[-1] if attempted else Reply(None, None, None, None)
    failure_count = len(attempted) - pred.ran
    latencies = [
        reply.time_seconds for reply in attempted if reply.time_seconds is not None
    ]
    return {
        "pred_sql": last_reply.sql or "",
        "status": (
            "success" if any(reply.sql is not None for reply in attempted) else "error"
        ),
        "answer": last_reply.answer,
        "time_seconds": round(sum(latencies), 2) if latencies else None,
        "answered": bool(last_reply.sql),
        "is_success": pred.ran,
        "gold_error": not gold.ran,
        "is_correct": is_correct,
        "accepted_attempt_id": last_reply.attempt_id if pred.ran else None,
        "retry_count": failure_count,
        "had_initial_error": failure_count > 0,
        "repaired_correct": failure_count > 0 and is_correct,
        "grading_seconds": round(time.perf_counter() - start_time, 2),
        "pred_preview": pred.preview,
        "gold_preview": gold.preview,
    }


def benchmark_log_report(
    spark: SparkSession, lake: Lake, *, log_path: str | None = None
) -> DataFrame:
    """Grade each case's last reply, then its first, and score both runs from the log.

    Regressions in the second run are cases the model only answers correctly after retrying.
    Statements shared by both runs are executed once. If `log_path` is omitted, an empty log is
    created in a new work directory.
    """
    log_path = log_path or work_folder(spark, "verdicts")
    gate = ReadOnlySql(spark, film_locations(lake))
    suite = load(spark, lake, "suite_cases")
    attempts = load(spark, lake, "suite_attempts")
    with ResultCache(gate) as cache:
        for rules in (LAST_REPLY, FIRST_REPLY):
            Benchmark(
                spark, gate, suite, attempts, log_path, rules=rules, kept=cache
            ).run()
    return score_runs(JsonLog(spark, log_path, VERDICT_SCHEMA).read())


def score_runs(verdicts: DataFrame) -> DataFrame:
    """Return each run's accuracy, failed model calls and regressions from the previous run."""
    previously_correct = verdicts.filter("is_correct").select(
        (F.col("run_id") + 1).alias("run_id"),
        "case_no",
        F.lit(True).alias("was_correct"),
    )
    regressed_case_no = F.when(
        F.col("was_correct") & ~F.col("is_correct"), F.col("case_no")
    )
    return (
        verdicts.join(previously_correct.distinct(), ["run_id", "case_no"], "left")
        .groupBy("run_id")
        .agg(
            *scores.accuracy_metrics(F.col("is_success")),
            F.count_if(F.col("status") == "error").alias("failed_calls"),
            F.sort_array(F.collect_set(regressed_case_no)).alias("regressed_cases"),
        )
        .select(
            "run_id", "cases", "failed_calls", "correct", "accuracy", "regressed_cases"
        )
    )

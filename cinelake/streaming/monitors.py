"""Aggregations for live monitoring. Each works on both streaming and batch DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.measures import (
    hour_start,
    percent,
    seconds_between,
    to_utc_instant,
)
from cinelake.functions.sql_text import has_error_marker
from cinelake.streaming.live_table import Monitor
from cinelake.traces.stages import ANSWER, EXECUTION, QUESTION


def run_scores(lines: DataFrame) -> DataFrame:
    """Compute the case counts, accuracy and latest log time for each benchmark run."""
    case_count = F.count("*")
    correct_count = F.count_if("is_correct")
    return lines.groupBy("run_id").agg(
        case_count.alias("cases"),
        correct_count.alias("correct"),
        percent(correct_count, case_count).alias("accuracy"),
        F.max("logged_at").alias("last_logged_at"),
    )


def hourly_errors(events: DataFrame, *, disorder: str | None = None) -> DataFrame:
    """Count deduplicated executions and failures per hour of event time.

    By default, deduplication state is retained indefinitely. If files arrive in `received_at` order
    within a tolerance such as "3 hours", pass that as `disorder`, the watermark delay, to evict
    older event IDs. Counts stay exact because a late event has a recent `received_at`, whereas a
    duplicate keeps the `received_at` of its first delivery.
    """
    executions_df = events.filter(F.col("stage_no") == EXECUTION).select(
        "event_id",
        to_utc_instant(F.col("received_at")).alias("received_at"),
        hour_start(F.col("ended_at")).alias("hour_start"),
        has_error_marker("message").alias("failed"),
    )
    executions_df = _deduplicate_within_batches(executions_df)
    if disorder:
        executions_df = executions_df.withWatermark("received_at", disorder)
    attempt_count = F.count("*")
    failure_count = F.count_if("failed")
    return (
        executions_df.dropDuplicates(["event_id", "received_at"])
        .groupBy("hour_start")
        .agg(
            attempt_count.alias("tries"),
            failure_count.alias("failures"),
            (failure_count / attempt_count).alias("failure_share"),
        )
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming `dropDuplicates` has no map-side deduplication, so a heavily duplicated event would
    cause skew by shuffling all of its rows to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.column_names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def finished_traces(events: DataFrame) -> DataFrame:
    """Compute the latency of each answered question.

    The state per trace is just two timestamps, which may arrive in either order. A stream-stream
    join would instead keep every event in state and produce extra matches for duplicates.
    """
    stage = F.col("stage_no")
    ended_at = F.col("ended_at")
    return (
        events.filter(stage.isin(QUESTION, ANSWER))
        .groupBy("trace_id")
        .agg(
            F.min(F.when(stage == QUESTION, ended_at)).alias("asked_at"),
            F.max(F.when(stage == ANSWER, ended_at)).alias("answered_at"),
        )
        .dropna()
        .withColumn(
            "wait_seconds", seconds_between(F.col("asked_at"), F.col("answered_at"))
        )
    )


RUN_SCORES = Monitor("run_log", run_scores, key="run_id")
HOURLY_ERRORS = Monitor("stage_events", hourly_errors, key="hour_start")
FINISHED_TRACES = Monitor("stage_events", finished_traces, key="trace_id")

"""Reports on frequent user questions and the end-to-end trace of each question."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.measures import seconds_between
from cinelake.functions.sql_text import has_error_marker
from cinelake.functions.text import is_non_empty, null_to_empty, trim
from cinelake.sources.tables import Lake, load
from cinelake.traces.stages import ANSWER, EXECUTION, QUESTION, REPLY, stage_events

RECORDED_STAGES = {
    "question": QUESTION,
    "sql_text": REPLY,
    "result": EXECUTION,
    "answer": ANSWER,
}

# A frequent-items sketch that tracks k items overcounts by less than 3.5 / k of all rows.
SKETCH_ERROR_FACTOR = 3.5

# Number of intermediate tasks that merge the per-task sketches before the final merge.
SKETCH_MERGE_PARTITIONS = 64


def question_trace_records(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return one row per trace with each stage's latest message, retry count and total latency."""

    def get_latest_event(stage: int) -> Column:
        event = F.struct("ended_at", "event_id", "message")
        return F.max(F.when(F.col("stage_no") == stage, event))

    latest_events_df = (
        load(spark, lake, "stage_events")
        .groupBy("trace_id")
        .agg(
            *[
                get_latest_event(stage).alias(name)
                for name, stage in RECORDED_STAGES.items()
            ]
        )
    )
    # Count failures separately: a distinct count in the same aggregation would shuffle the
    # messages twice.
    failures_df = (
        stage_events(spark, lake, EXECUTION)
        .filter(has_error_marker("message"))
        .groupBy("trace_id")
        .agg(F.count_distinct("event_id").alias("failures"))
    )
    latency = seconds_between(
        F.col("question.ended_at"), F.col("answer.ended_at"), decimals=2
    )
    return latest_events_df.join(failures_df, "trace_id", "left").select(
        "trace_id",
        *[null_to_empty(f"{name}.message").alias(name) for name in RECORDED_STAGES],
        F.coalesce("failures", F.lit(0)).alias("retry_count"),
        F.col("failures").isNotNull().alias("had_initial_error"),
        latency.alias("total_seconds"),
    )


def approx_frequent_questions(
    spark: SparkSession, lake: Lake, *, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find questions that make up at least `share` of the total, as gold suite candidates.

    Uses a fixed-size sketch instead of an exact count per distinct question. It never undercounts
    and overcounts by at most `error` of the total, so no frequent question is missed.
    """
    max_items = math.ceil(SKETCH_ERROR_FACTOR / error)
    questions_df = (
        stage_events(spark, lake, QUESTION)
        .select("event_id", trim("message").alias("question"))
        .filter(is_non_empty("question"))
        .distinct()
    )
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("question"), F.lit(max_items)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items)
    )
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_items)
    )
    return (
        questions_df.groupBy(F.spark_partition_id() % SKETCH_MERGE_PARTITIONS)
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("total"))
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(F.inline(estimates).alias("question", "times_asked"), "total")
        .filter(F.col("times_asked") / F.col("total") >= share)
        .drop("total")
    )

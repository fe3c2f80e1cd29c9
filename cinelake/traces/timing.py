"""Stage latency metrics. A stage ends at its last event, so durations include retries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.measures import seconds_between
from cinelake.sources.tables import Lake
from cinelake.traces.stages import QUESTION, STAGES, stage_events

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def stage_durations(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each stage's seconds since the previous recorded stage, along with the trace total."""

    def seconds_since_previous(stage: int) -> Column:
        return seconds_between(
            _last_stage_end_time(STAGES[:stage]), _stage_end_time(stage), decimals=2
        )

    total_seconds = seconds_between(
        _stage_end_time(QUESTION), _last_stage_end_time(STAGES), decimals=2
    )
    end_times_df = _load_stage_end_times(spark, lake).withColumn(
        "total_seconds", total_seconds
    )
    return _unpivot_stage_durations(end_times_df, seconds_since_previous).select(
        "trace_id", "stage_no", "seconds", "total_seconds"
    )


def approx_stage_latency(spark: SparkSession, lake: Lake) -> DataFrame:
    """Estimate latency percentiles per stage, in seconds, where the adjacent prior stage exists."""

    def seconds_since_adjacent(stage: int) -> Column:
        return seconds_between(_stage_end_time(stage - 1), _stage_end_time(stage))

    durations_df = _unpivot_stage_durations(
        _load_stage_end_times(spark, lake), seconds_since_adjacent
    ).dropna(subset="seconds")
    percentiles = F.percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return durations_df.groupBy("stage_no").agg(
        F.count("*").alias("durations"),
        *[percentiles[i].alias(name) for i, name in enumerate(QUANTILES)],
    )


def trace_funnel(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count the traces that completed each stage and the traces that ended there."""
    highest_stage = F.coalesce(
        *[F.when(_stage_end_time(stage).isNotNull(), stage) for stage in STAGES[::-1]]
    )
    funnel_steps = [
        F.struct(
            F.lit(stage).alias("stage_no"),
            F.count(_stage_end_time(stage)).alias("traces"),
            F.count_if(highest_stage == stage).alias("ended_here"),
        )
        for stage in STAGES
    ]
    return (
        _load_stage_end_times(spark, lake)
        .agg(F.array(*funnel_steps).alias("steps"))
        .select(F.inline("steps"))
    )


def _load_stage_end_times(spark: SparkSession, lake: Lake) -> DataFrame:
    """Pivot stage end times to one row per trace, using a single shuffle and no window."""
    end_time_cols = [
        F.max(F.when(F.col("stage_no") == stage, F.col("ended_at"))).alias(
            f"end_{stage}"
        )
        for stage in STAGES
    ]
    return stage_events(spark, lake, *STAGES).groupBy("trace_id").agg(*end_time_cols)


def _stage_end_time(stage: int) -> Column:
    return F.col(f"end_{stage}")


def _last_stage_end_time(stages: Sequence[int]) -> Column:
    """Return the end time of the trace's highest recorded stage among `stages`."""
    return F.coalesce(*map(_stage_end_time, reversed(stages)))


def _unpivot_stage_durations(
    end_times_df: DataFrame, duration_fn: Callable[[int], Column]
) -> DataFrame:
    """Unpivot to one row with `stage_no` and `seconds` per recorded stage after the question."""
    stage_structs = [
        F.struct(
            F.lit(stage).alias("stage_no"),
            duration_fn(stage).alias("seconds"),
            _stage_end_time(stage).isNotNull().alias("happened"),
        )
        for stage in STAGES[1:]
    ]
    return end_times_df.select("*", F.inline(F.array(*stage_structs))).filter(
        "happened"
    )

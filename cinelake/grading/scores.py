"""Benchmark run metrics, computed over all log records including skipped and duplicate cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.measures import percent
from cinelake.functions.text import is_non_empty
from cinelake.sources.tables import Lake, load


def accuracy_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each run's answer rate and execution accuracy.

    A case is answered if its SQL ran. Records with a null `is_success` count as answered if their
    status is "success" and the model produced any SQL.
    """
    produced_sql = (F.col("status") == "success") & is_non_empty("pred_sql")
    return _aggregate_by_run(
        spark, lake, accuracy_metrics(F.coalesce("is_success", produced_sql))
    )


def latency_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each run's total and mean latency over its timed cases, or 0 if it has none."""
    return _aggregate_by_run(spark, lake, latency_metrics())


def self_correction_rate(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the percentage of each run's initially failing cases that were graded correct."""
    return _aggregate_by_run(spark, lake, repair_metrics())


def accuracy_metrics(is_answered: Column) -> list[Column]:
    cases = F.count("*")
    answered = F.count_if(is_answered)
    correct = F.count_if("is_correct")
    return [
        cases.alias("cases"),
        answered.alias("answered"),
        correct.alias("correct"),
        percent(answered, cases).alias("answer_rate"),
        percent(correct, cases).alias("accuracy"),
    ]


def latency_metrics() -> list[Column]:
    return [
        F.count("time_seconds").alias("timed_cases"),
        F.coalesce(F.sum("time_seconds"), F.lit(0.0)).alias("total_seconds"),
        F.coalesce(F.avg("time_seconds"), F.lit(0.0)).alias("mean_seconds"),
    ]


def repair_metrics() -> list[Column]:
    had_error = F.col("had_initial_error")
    initial_errors = F.count_if(had_error)
    repaired = F.count_if(had_error & F.col("is_correct"))
    return [
        initial_errors.alias("initial_errors"),
        repaired.alias("repaired"),
        percent(repaired, initial_errors).alias("rate"),
    ]


def _aggregate_by_run(
    spark: SparkSession, lake: Lake, metrics: list[Column]
) -> DataFrame:
    return load(spark, lake, "run_log").groupBy("run_id").agg(*metrics)

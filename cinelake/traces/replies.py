"""Extract SQL from model replies and report on execution failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.sql_text import (
    extract_select,
    has_error_marker,
    is_select,
    strip_fences,
)
from cinelake.sources.tables import Lake
from cinelake.traces.stages import EXECUTION, REPLY, stage_events

# Regexes that classify a failure by the first line of its message, matching plain text or
# Spark 4 error conditions and SQLSTATE classes. The first match takes precedence.
ERROR_CAUSES = {
    "refused": "only queries are accepted|starts with SELECT may run|may neither start programs",
    "unknown_table": "Table or view not found|no relation named|TABLE_OR_VIEW_NOT_FOUND",
    "type_mismatch": "data type mismatch|DATATYPE_MISMATCH",
    "unknown_column": "cannot resolve|UNRESOLVED_COLUMN",
    "syntax": "ParseException|PARSE_SYNTAX_ERROR|SQLSTATE: 42601",
    "analysis": "AnalysisException|SQLSTATE: 42",
    "bad_value": "SQLSTATE: 2[12]",
    "timeout": "The query took more than",
}


def reply_strip_fences(spark: SparkSession, lake: Lake) -> DataFrame:
    """Strip code fences from each reply and flag whether it would pass the read-only check."""
    sql_df = _replies(spark, lake).select(
        "event_id", strip_fences("message").alias("sql_text")
    )
    return sql_df.withColumn("is_select", is_select("sql_text"))


def reply_extract_select(spark: SparkSession, lake: Lake) -> DataFrame:
    """Extract the SQL statement from each free-text reply and flag whether a SELECT was found."""
    sql_df = _replies(spark, lake).select(
        "event_id", extract_select("message").alias("sql_text")
    )
    return sql_df.withColumn("found", is_select("sql_text"))


def execution_error_flags(spark: SparkSession, lake: Lake) -> DataFrame:
    """Flag whether the retry check treats each execution's output as a failure."""
    return (
        _load_execution_attempts(spark, lake)
        .select("event_id", "trace_id", "has_error")
        .distinct()
    )


def retry_stats(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count total and recovered traces, grouped by their number of failed attempts."""
    last_attempt = F.max(F.struct("ended_at", "event_id", "has_error"))
    traces_df = (
        _load_execution_attempts(spark, lake)
        .distinct()
        .groupBy("trace_id")
        .agg(
            F.count_if("has_error").alias("retry_count"), last_attempt.alias("last_try")
        )
    )
    is_recovered = (F.col("retry_count") > 0) & ~F.col("last_try.has_error")
    return traces_df.groupBy("retry_count").agg(
        F.count("*").alias("traces"), F.count_if(is_recovered).alias("recovered")
    )


def daily_error_causes(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count failed executions and affected traces by day and error cause."""
    message = F.col("message")
    first_line = F.substring_index(message, "\n", 1)
    cause_exprs = [
        F.when(first_line.rlike(regex), cause) for cause, regex in ERROR_CAUSES.items()
    ]
    return (
        stage_events(spark, lake, EXECUTION)
        .filter(has_error_marker(message))
        .groupBy(
            F.col("ended_at").cast("date").alias("day"),
            F.coalesce(*cause_exprs, F.lit("other")).alias("cause"),
            "trace_id",
        )
        .agg(F.count_distinct("event_id").alias("failures"))
        .groupBy("day", "cause")
        .agg(F.sum("failures").alias("failures"), F.count("*").alias("traces"))
    )


def _replies(spark: SparkSession, lake: Lake) -> DataFrame:
    return stage_events(spark, lake, REPLY).select("event_id", "message").distinct()


def _load_execution_attempts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Load execution events, reducing each message to an error flag to avoid shuffling text."""
    return stage_events(spark, lake, EXECUTION).select(
        "event_id",
        "trace_id",
        "ended_at",
        has_error_marker("message").alias("has_error"),
    )

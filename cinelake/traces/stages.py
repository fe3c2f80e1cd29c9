"""Stages of the question-answering pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.tables import Lake, load

# Values of `stage_no`. One execution event is logged per attempt.
QUESTION, PLAN, REPLY, EXECUTION, ANSWER = STAGES = range(5)


def stage_events(spark: SparkSession, lake: Lake, *stages: int) -> DataFrame:
    """Load the events for the given stages without deduplicating them."""
    return load(spark, lake, "stage_events").filter(F.col("stage_no").isin(*stages))

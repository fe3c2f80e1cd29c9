"""Per-question grading history across all benchmark runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.sql_text import ends_with_limit
from cinelake.functions.text import is_non_empty, trim
from cinelake.operators.sequence import consecutive_pairs
from cinelake.sources.tables import Lake, load

VERDICT_CLASSES = ("correct", "did_not_run", "default_limit", "other_wrong")


def question_failure_profile(
    spark: SparkSession, lake: Lake, *, default_limit: int = 20
) -> DataFrame:
    """Count each question's correct predictions and its failures by category.

    An incorrect query gets the first matching category: it did not run, it ends with the model's
    default `LIMIT` while the gold SQL does not, or it is wrong for another reason.
    """
    has_extra_limit = ends_with_limit("pred_sql", default_limit) & ~ends_with_limit(
        "gold_sql", default_limit
    )
    verdict = (
        F.when(F.col("is_correct"), "correct")
        .when(~F.col("is_success") | ~is_non_empty("pred_sql"), "did_not_run")
        .when(has_extra_limit, "default_limit")
        .otherwise("other_wrong")
    )
    return (
        load(spark, lake, "run_log")
        .dropna(subset="is_correct")
        .select(trim("question").alias("question"), verdict.alias("verdict"))
        .filter(is_non_empty("question"))
        .groupBy("question")
        .agg(
            F.count("*").alias("graded"),
            *[
                F.count_if(F.col("verdict") == name).alias(name)
                for name in VERDICT_CLASSES
            ],
        )
    )


def verdict_regressions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return incorrect records whose question and gold SQL were graded correct the previous time.

    A common question can skew the log, so its history is split into slices instead of using one
    window partition. Strings are only compared for equality and are shuffled as SHA-256 digests.
    """
    verdicts_df = (
        load(spark, lake, "run_log")
        .dropna(subset=["question", "gold_sql", "is_correct"])
        .select(
            _hash_texts("question", "gold_sql").alias("case"),
            _hash_texts("pred_sql").alias("sql"),
            *("logged_at", "line_id", "run_id", "is_correct"),
        )
    )
    pairs_df = consecutive_pairs(verdicts_df, ["case"], ["logged_at", "line_id"])
    return pairs_df.filter(F.col("previous.is_correct") & ~F.col("is_correct")).select(
        "line_id",
        "run_id",
        F.col("previous.line_id").alias("previous_line_id"),
        F.col("previous.run_id").alias("previous_run_id"),
        (F.col("sql") != F.col("previous.sql")).alias("sql_changed"),
    )


def _hash_texts(*columns: str) -> Column:
    """Hash columns as JSON, which preserves value boundaries and distinguishes null from empty."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))

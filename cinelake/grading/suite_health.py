"""Validate suites for gold SQL that would reject a correct answer or accept an incorrect one."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cinelake.concurrency import submit_each
from cinelake.functions.sql_text import strip_fences
from cinelake.functions.text import is_non_empty, trim
from cinelake.plans.limits import (
    detect_nondeterministic_limit,
    build_limit_checks,
    run_with_checks,
)
from cinelake.plans.read_only import QUERY_FAILURES, ReadOnlySql
from cinelake.sources.json_log import JsonLog
from cinelake.sources.tables import Lake, film_locations, load
from cinelake.sources.workspace import scratch_folder


def suite_health(
    spark: SparkSession, lake: Lake, *, timeout_seconds: float | None = None
) -> DataFrame:
    """Validate each suite case and report any problem that makes its grading unreliable."""
    sql_runner = ReadOnlySql(
        spark, film_locations(lake), timeout_seconds=timeout_seconds
    )
    return validate_cases(sql_runner, load(spark, lake, "suite_cases"))


def draft_health(
    spark: SparkSession, lake: Lake, *, timeout_seconds: float | None = None
) -> DataFrame:
    """Validate each draft case and report any problem that should exclude it from the suite."""
    sql_runner = ReadOnlySql(
        spark, film_locations(lake), timeout_seconds=timeout_seconds
    )
    return validate_cases(sql_runner, load(spark, lake, "draft_cases"))


def validate_cases(sql_runner: ReadOnlySql, df: DataFrame) -> DataFrame:
    """Run each case's gold SQL to completion and report the case's first `problem`, if any.

    A "blank_question" is never asked but lowers every score. No reply can match a "no_gold" or
    "gold_fails" case; the latter includes failures on rows that a limit happens to exclude. Any
    empty result matches an "empty_result". With an "unordered_limit" or "tied_limit", the gold rows
    are nondeterministic on these tables, so a correct answer may differ from them.
    """
    spark = df.sparkSession
    df = df.withColumn("gold_sql", strip_fences("gold_sql"))
    check_log = JsonLog(
        spark, scratch_folder(spark), "case_no bigint, gold_rows bigint, cut string"
    )

    def check_case(case: Row) -> None:
        row_count, limit_issue = _count_rows_and_check_limits(sql_runner, case.gold_sql)
        check_log.append_line(
            {"case_no": case.case_no, "gold_rows": row_count, "cut": limit_issue}
        )

    submit_each(df.select("case_no", "gold_sql"), check_case)
    gold_rows = F.col("gold_rows")
    problem = (
        F.when(~is_non_empty(trim("question")), "blank_question")
        .when(~is_non_empty("gold_sql"), "no_gold")
        .when(gold_rows.isNull(), "gold_fails")
        .when(gold_rows == 0, "empty_result")
        .otherwise(F.col("cut"))
    )
    checked_df = df.join(check_log.read(), "case_no", "left")
    return checked_df.select("case_no", "id", gold_rows, problem.alias("problem"))


def _count_rows_and_check_limits(
    sql_runner: ReadOnlySql, sql: str
) -> tuple[int | None, str | None]:
    """Return a statement's row count (None if it fails) and any problem with its LIMIT clauses.

    The statement and its limit checks run together. On failure, they are rerun separately to
    isolate the cause.
    """
    with suppress(*QUERY_FAILURES), sql_runner.time_limit():
        result_df = sql_runner.select(sql)
        if checks := list(build_limit_checks(result_df)):
            return run_with_checks(result_df, checks)
    row_count = sql_runner.run_to_end(sql).row_count
    try:
        with sql_runner.time_limit():
            return row_count, (
                detect_nondeterministic_limit(sql_runner.select(sql))
                if row_count
                else None
            )
    except QUERY_FAILURES:
        return row_count, "gold_fails"

"""Load question suites from CSV and prepare their cases and replies."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.text import is_non_empty, null_to_empty, trim, unix_line_ends
from cinelake.operators.joins import semi_join
from cinelake.operators.sequence import number_rows, number_rows_per_group
from cinelake.sources.csv_files import read_csv_header, read_csv
from cinelake.sources.storage import Location
from cinelake.sources.workspace import materialize

# Suite file columns, in any order. Only `question` and `gold_sql` are required.
SUITE_COLUMNS = {
    "case_no": "bigint",
    "id": "string",
    "question": "string",
    "gold_sql": "string",
}
TEXT_COLUMNS = ("question", "gold_sql")

# Schema of archive files, which contain the suites of multiple runs.
ARCHIVE_SCHEMA = (
    "line_id bigint, run_id bigint, id string, question string, gold_sql string"
)


def read_suite(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read a suite from CSV as `case_no, id, question, gold_sql, skipped`.

    Without a `case_no` column, cases are numbered in file order. A missing ID defaults to the case
    number, and cases with a blank question are marked as skipped.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"The suite file {os.fspath(path)} does not exist")
    header = read_csv_header(spark, path)
    if not set(TEXT_COLUMNS) <= set(header):
        raise ValueError(
            f"A suite needs the columns question and gold_sql, but has {header}"
        )

    schema = ", ".join(
        f"`{name}` {SUITE_COLUMNS.get(name, 'string')}" for name in header
    )
    cases_df = read_csv(spark, path, schema)
    if "case_no" not in header:
        sort_keys = {
            "_file": F.col("_metadata.file_path"),
            "_line": F.monotonically_increasing_id(),
        }
        cases_df = number_rows(
            cases_df.withColumns(sort_keys), list(sort_keys), "case_no"
        )
    return prepare_suite(cases_df)


def prepare_suite(cases_df: DataFrame) -> DataFrame:
    """Normalize `case_no`, `question`, `gold_sql` and an optional `id` as in `read_suite`."""
    case_id = F.nullif("id", F.lit("")) if "id" in cases_df.columns else F.lit(None)
    cases_df = cases_df.withColumn(
        "id", F.coalesce(case_id, F.col("case_no").cast("string"))
    )
    return _normalize_cases(cases_df.select(*SUITE_COLUMNS))


def add_case_index(suite_df: DataFrame) -> DataFrame:
    """Materialize the suite with a 1-based `case_index` ordered by `case_no`."""
    return number_rows(suite_df, list(SUITE_COLUMNS), "case_index")


def slice_cases(
    indexed_df: DataFrame, offset: int = 0, limit: int | None = None
) -> DataFrame:
    """Apply `offset` and an optional `limit` to the output of `add_case_index`."""
    offset_df = indexed_df.filter(F.col("case_index") > offset)
    return (
        offset_df
        if limit is None
        else offset_df.filter(F.col("case_index") <= offset + limit)
    )


def load_suite_archive(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Load and prepare cases from CSV files covering multiple runs. See `prepare_cases`."""
    # Materialize first: row numbering scans the cases more than once, and CSV is not columnar.
    return prepare_cases(materialize(read_csv(spark, path, ARCHIVE_SCHEMA)))


def prepare_cases(df: DataFrame) -> DataFrame:
    """Trim text columns, mark blank questions as `skipped`, and assign every case a `case_id`.

    `case_id` is the case's `id`, falling back to its position in its run by `line_id`. Only the
    keys of runs with a missing ID are sorted, and the text of cases with an ID is never shuffled.
    """
    with_id_df = df.filter(is_non_empty("id"))
    missing_id_df = df.filter(~is_non_empty("id"))
    keys_df = semi_join(df.select("run_id", "line_id"), missing_id_df, "run_id")
    positions_df = number_rows_per_group(keys_df, ["run_id"], ["line_id"], "position")
    numbered_df = missing_id_df.join(positions_df, ["run_id", "line_id"]).withColumn(
        "id", F.col("position").cast("string")
    )
    all_cases_df = with_id_df.union(numbered_df.select(df.columns))
    all_cases_df = all_cases_df.withColumns(
        {name: unix_line_ends(name) for name in TEXT_COLUMNS}
    )
    return _normalize_cases(all_cases_df).withColumnRenamed("id", "case_id")


def with_replies(
    cases_df: DataFrame,
    attempts_df: DataFrame,
    clean_sql: Callable[[Column], Column],
    max_attempts: int,
    descending: bool = False,
) -> DataFrame:
    """Add `replies`: up to `max_attempts` attempts per case, taken latest first if `descending`.

    Each element holds the `attempt_id`, the cleaned `sql` (null for a null reply), and `answer`
    and `time_seconds` (null if `attempts_df` lacks those columns).
    """
    order = F.desc("attempt_id") if descending else F.asc("attempt_id")
    try_no = F.row_number().over(Window.partitionBy("case_no").orderBy(order))
    optional_cols = [
        (F.col(name) if name in attempts_df.columns else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in [("answer", "string"), ("time_seconds", "double")]
    ]
    sql = F.when(F.col("reply").isNotNull(), clean_sql(F.col("reply")))
    reply = F.struct("attempt_id", sql.alias("sql"), *optional_cols)
    replies_df = (
        attempts_df.withColumn("try_no", try_no)
        .filter(F.col("try_no") <= max_attempts)
        .groupBy("case_no")
        .agg(F.sort_array(F.collect_list(reply), asc=not descending).alias("replies"))
    )
    joined_df = cases_df.join(replies_df, "case_no", "left")
    return joined_df.withColumn("replies", F.coalesce("replies", F.array()))


def _normalize_cases(cases_df: DataFrame) -> DataFrame:
    trimmed_cols = {name: trim(null_to_empty(name)) for name in TEXT_COLUMNS}
    return cases_df.withColumns(trimmed_cols).withColumn(
        "skipped", F.col("question") == ""
    )

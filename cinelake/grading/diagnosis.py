"""Mismatch classification for replies that execute successfully but differ from the gold result."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cinelake.concurrency import submit_each
from cinelake.functions.sql_text import is_select, strip_fences
from cinelake.grading.execution import ExecutionResult, executed
from cinelake.operators.compare import (
    rename_by_position,
    compute_column_digests,
    have_same_rows,
    count_row_occurrences,
)
from cinelake.plans.read_only import ReadOnlySql
from cinelake.plans.tasks import small_tasks
from cinelake.sources.json_log import JsonLog
from cinelake.sources.tables import Lake, film_locations, load
from cinelake.sources.workspace import scratch_folder

DIAGNOSIS_SCHEMA = "attempt_id bigint, pred_rows bigint, gold_rows bigint, cause string"

# A case's replies are batched into ID ranges of this size. The gold SQL runs once per batch.
REPLIES_PER_GOLD_RUN = 1000


def mismatch_diagnosis(
    spark: SparkSession, lake: Lake, *, timeout_seconds: float | None = None
) -> DataFrame:
    """Return replies that execute but differ from the gold result, with the mismatch cause.

    See `classify_mismatch` for the possible causes.
    """
    gate = ReadOnlySql(spark, film_locations(lake), timeout_seconds=timeout_seconds)
    mismatch_log = JsonLog(spark, scratch_folder(spark), DIAGNOSIS_SCHEMA)

    def diagnose_attempt(attempt: Row, gold: ExecutionResult) -> None:
        with executed(gate, attempt.sql) as pred, gate.time_limit():
            if pred.ran and (cause := classify_mismatch(pred, gold)):
                counts = {"pred_rows": pred.row_count, "gold_rows": gold.row_count}
                mismatch_log.append_line(
                    {"attempt_id": attempt.attempt_id, **counts, "cause": cause}
                )

    def diagnose_batch(batch: Row) -> None:
        with executed(gate, batch.gold_sql) as gold:
            for attempt in batch.attempts if gold.ran else ():
                diagnose_attempt(attempt, gold)

    batches = (
        load(spark, lake, "suite_attempts")
        .withColumn("sql", strip_fences("reply"))
        .filter(is_select("sql"))
        .groupBy("case_no", F.expr(f"attempt_id DIV {REPLIES_PER_GOLD_RUN}"))
        .agg(F.collect_list(F.struct("attempt_id", "sql")).alias("attempts"))
    )
    cases = load(spark, lake, "suite_cases").withColumn(
        "gold_sql", strip_fences("gold_sql")
    )
    submit_each(
        cases.join(batches, "case_no").select("gold_sql", "attempts"), diagnose_batch
    )
    return mismatch_log.read()


def classify_mismatch(pred: ExecutionResult, gold: ExecutionResult) -> str | None:
    """Return the first applicable mismatch cause, or None if the full result sets match.

    - "columns": the results match after reordering or dropping predicted columns.
    - "repeats": the results match after deduplication.
    - "missing_rows": the predicted rows are a strict subset of the gold rows.
    - "extra_rows": the predicted rows are a strict superset of the gold rows.
    - "values": any other mismatch.
    """
    gold_count = F.col("times_0")
    pred_count = F.col("times_1")
    diff_counts = count_row_occurrences(gold.result, pred.result).agg(
        F.count_if(pred_count < gold_count),
        F.count_if(pred_count > gold_count),
        F.count_if(F.least(pred_count, gold_count) == 0),
    )
    with small_tasks(gold.result, pred.result):
        missing, extra, unmatched = diff_counts.collect()[0]
    if not missing and not extra:
        return None
    if pred.row_count == gold.row_count and _has_matching_projection(
        pred.result, gold.result
    ):
        return "columns"
    if not unmatched:
        return "repeats"
    if missing and extra:
        return "values"
    return "missing_rows" if missing else "extra_rows"


def _has_matching_projection(pred: DataFrame, gold: DataFrame) -> bool:
    """Check whether any ordered subset of the predicted columns reproduces the gold rows.

    Uses a backtracking search. Digests restrict each gold column to candidates with the same
    values and deduplicate candidates that are equal in every row. When several candidates remain,
    the partial projection is validated before it is extended.
    """
    pred, gold = rename_by_position(pred), rename_by_position(gold)
    pred_digests = dict(zip(pred.columns, compute_column_digests(pred)))
    gold_digests = compute_column_digests(gold)

    def matches_gold_prefix(selected: list[str]) -> bool:
        return have_same_rows(
            pred.select(selected), gold.select(gold.columns[: len(selected)])
        )

    def can_complete_projection(selected: list[str]) -> bool:
        if len(selected) == len(gold_digests):
            return matches_gold_prefix(selected)
        candidates = {
            digests.placement: name
            for name, digests in pred_digests.items()
            if name not in selected
            and digests["values"] == gold_digests[len(selected)]["values"]
        }
        if (
            len(candidates) > 1
            and len(selected) > 1
            and not matches_gold_prefix(selected)
        ):
            return False
        return any(
            can_complete_projection([*selected, name]) for name in candidates.values()
        )

    return can_complete_projection([])

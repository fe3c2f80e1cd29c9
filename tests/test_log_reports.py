import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from cinelake.grading import history, run_log, scores
from cinelake.lake import listing
from cinelake.sources.tables import load
from cinelake.traces import query_plans, questions, replies, timing
from tests.support import read_table, collect_sorted, write_lake

NOON = datetime(2025, 3, 1, 12)

JOBS = [
    history.question_failure_profile,
    history.verdict_regressions,
    listing.lake_manifest,
    listing.lake_sync_plan,
    listing.sync_backlog,
    query_plans.plan_table_usage,
    questions.question_trace_records,
    replies.daily_error_causes,
    replies.execution_error_flags,
    replies.reply_extract_select,
    replies.reply_strip_fences,
    replies.retry_stats,
    run_log.log_previews,
    run_log.run_log_export,
    scores.accuracy_summary,
    scores.latency_summary,
    scores.self_correction_rate,
    timing.stage_durations,
    timing.trace_funnel,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(job, assert_matches_plain_sql):
    assert_matches_plain_sql(job)


def test_accuracy_percentage_rounds_half_up(spark, tmp_path):
    log_rows = [
        {"line_id": i, "run_id": 1, "logged_at": NOON, "is_correct": i < 23 or None}
        for i in range(80)
    ]
    [score] = scores.accuracy_summary(
        spark, write_lake(tmp_path, run_log=log_rows)
    ).collect()
    assert (score.cases, score.correct, score.accuracy) == (80, 23, 28.8)


def test_stage_durations_round_half_away_from_zero(spark, tmp_path):
    end_offsets_us = {0: 0, 2: 1_005_000, 4: -125_000}
    events = [
        (stage, 1, stage, NOON + timedelta(microseconds=offset_us), NOON, "")
        for stage, offset_us in end_offsets_us.items()
    ]
    durations = timing.stage_durations(spark, write_lake(tmp_path, stage_events=events))
    assert collect_sorted(durations) == [(1, 2, 1.01, -0.13), (1, 4, -1.13, -0.13)]


def test_latency_quantiles_are_within_error_bounds(setting):
    session, lake = setting
    end_times, durations = {}, defaultdict(list)
    for event in read_table(lake, "stage_events"):
        key = event["trace_id"], event["stage_no"]
        end_times[key] = max(event["ended_at"], end_times.get(key, datetime.min))
    for (trace_id, stage), end_time in end_times.items():
        if 1 <= stage <= 4 and (trace_id, stage - 1) in end_times:
            durations[stage].append(
                (end_time - end_times[trace_id, stage - 1]).total_seconds()
            )

    estimates = timing.approx_stage_latency(session, lake).collect()
    assert {row.stage_no for row in estimates} == durations.keys()
    for row in estimates:
        exact = sorted(durations[row.stage_no])
        assert row.durations == len(exact)
        for name, quantile in timing.QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.002) * len(exact)))
            max_rank = min(len(exact), math.ceil((quantile + 0.002) * len(exact) + 1))
            assert exact[min_rank - 1] <= row[name] <= exact[max_rank - 1]


def assert_frequent_questions_found(session, lake):
    question_by_event_id = {
        event["event_id"]: (event["message"] or "").strip()
        for event in read_table(lake, "stage_events")
        if event["stage_no"] == 0
    }
    exact_counts = Counter(filter(None, question_by_event_id.values()))
    total = exact_counts.total()
    estimates = dict(questions.approx_frequent_questions(session, lake).collect())
    assert estimates.keys() >= {
        text for text, count in exact_counts.items() if 200 * count >= total
    }
    for text, estimate in estimates.items():
        assert exact_counts[text] >= 0.004 * total
        assert abs(estimate - exact_counts[text]) <= 0.001 * total


def test_frequent_questions_are_found(setting):
    assert_frequent_questions_found(*setting)


def test_frequent_questions_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    texts = ["just enough"] * 500 + ["too few"] * 399 + ["hot"] * 30_000
    texts += [f"rare {i}" for i in range(100_000 - len(texts))]
    events = [(i, i, 0, NOON, NOON, text) for i, text in enumerate(texts)]
    lake = write_lake(tmp_path, stage_events=events + [events[-1]] * 5_000)
    assert_frequent_questions_found(spark, lake)


def test_export_overwrites_plain_log_and_appends_to_retry_log(
    spark, messy_lake, tmp_path
):
    first = Counter(
        collect_sorted(run_log.run_log_export(spark, messy_lake, folder=tmp_path))
    )
    second = Counter(
        collect_sorted(run_log.run_log_export(spark, messy_lake, folder=tmp_path))
    )
    assert second == {row: 1 if row[1] == "plain" else 2 for row in first}


def test_export_preserves_null_fields_and_unescaped_unicode(
    spark, messy_lake, tmp_path
):
    archive = run_log.LogArchive(spark, tmp_path)
    log_df = load(spark, messy_lake, "run_log")
    archive.export(log_df)

    text = "".join(file.read_text("utf-8") for file in tmp_path.glob("plain/v*/*.json"))
    fields = {tuple(json.loads(line)) for line in text.rstrip("\n").split("\n")}
    assert fields == {
        tuple(name for name in log_df.columns if name not in run_log.RETRY_ONLY_COLUMNS)
    }
    assert "dòng" in text and "🎞" in text

    columns = ["line_id", "logged_at", "gold_sql", "answer"]
    graded_df = log_df.dropna(subset="is_correct")
    assert collect_sorted(archive.read().select(columns)) == collect_sorted(
        graded_df.select(columns)
    )


@pytest.mark.parametrize("order", [[0, 1, 2, 0], [2, 2, 1, 0]])
def test_latest_verdicts_do_not_depend_on_batch_order(
    spark, messy_lake, tmp_path, order
):
    log_df = load(spark, messy_lake, "run_log")
    batch_filters = ["line_id < 200", "line_id BETWEEN 200 AND 600", "line_id > 600"]
    assert run_log.LatestVerdictTable(spark, tmp_path).read().isEmpty()
    for batch_index in order:
        run_log.LatestVerdictTable(spark, tmp_path).merge(
            log_df.filter(batch_filters[batch_index])
        )

    stored_df = run_log.LatestVerdictTable(spark, tmp_path).read()
    oldest_first = sorted(
        log_df.collect(), key=lambda row: (row.logged_at, row.line_id)
    )
    latest_by_key = {
        (row.run_id, row.id): tuple(row[column] for column in stored_df.columns)
        for row in oldest_first
        if row.id is not None and row.is_correct is not None
    }
    assert Counter(collect_sorted(stored_df)) == Counter(latest_by_key.values())

"""Tests for the assistant. All model replies are synthetic."""

import json
from datetime import datetime

import pytest

from cinelake.assistant.answering import (
    answer_frequent_questions,
    open_answer_log,
    to_attempts,
    to_stage_events,
    ask,
    answer_questions,
)
from cinelake.assistant.models import PromptedModel
from cinelake.plans.read_only import ReadOnlySql
from cinelake.sources.tables import film_locations, load
from cinelake.traces.query_plans import plan_table_usage
from cinelake.traces.replies import daily_error_causes, retry_stats
from tests.support import collect_sorted, run_sql, write_lake

COUNT_SQL = "SELECT count(*) AS movies FROM movies"
IDS_SQL = "SELECT id FROM movies ORDER BY id"
PLAN = json.dumps({"tables": ["movies"], "join_paths": "", "conditions": ""})
MOVIES = [(i, "Title", 2000, None) for i in range(120)]


@pytest.fixture(scope="module")
def film_lake(tmp_path_factory):
    return write_lake(
        tmp_path_factory.mktemp("films"),
        movies=MOVIES,
        suite_cases=[
            (1, "", "How many?"),
            (2, "", " "),
            (3, "", "Why?"),
            (4, "", "Which?"),
        ],
    )


@pytest.fixture(scope="module")
def gate(spark, film_lake):
    return ReadOnlySql(spark, film_locations(film_lake))


def make_scripted_model(*completions):
    prompts, remaining = [], iter(completions)

    def complete(prompt):
        prompts.append(prompt)
        if isinstance(completion := next(remaining), Exception):
            raise completion
        return completion

    return PromptedModel(complete), prompts


def test_prompts_include_schema_error_and_result(gate):
    model, prompts = make_scripted_model(
        "{}", "SELECT 1 FROM films", f"```sql\n{COUNT_SQL}\n```", "120 movies."
    )
    answer = ask(gate, model, "How many movies?")
    assert (answer.sql_text, answer.retry_count, answer.answer) == (
        COUNT_SQL,
        1,
        "120 movies.",
    )
    assert [step.stage_no for step in answer.steps] == [0, 1, 2, 3, 2, 3, 4]
    assert "movies(id bigint" in prompts[0]
    assert "TABLE_OR_VIEW_NOT_FOUND" in prompts[2]
    assert "movies = 120" in prompts[3]


def test_sql_repair_is_limited_to_three_retries(gate):
    model, prompts = make_scripted_model("{}", *["DROP VIEW movies"] * 4, COUNT_SQL)
    answer = ask(gate, model, "Remove everything")
    assert (answer.status, answer.retry_count, len(prompts)) == ("refused", 4, 5)
    assert gate.fetch(COUNT_SQL).rows == [(120,)]


def test_skips_model_calls_for_logged_questions(spark, gate, film_lake, tmp_path):
    cases = load(spark, film_lake, "suite_cases")
    model, prompts = make_scripted_model(*[COUNT_SQL] * 9)
    answer_questions(
        gate, model, cases.filter("case_no = 1"), open_answer_log(spark, tmp_path)
    )
    answers = answer_questions(gate, model, cases, open_answer_log(spark, tmp_path))
    assert collect_sorted(answers.select("case_no")) == [(1,), (3,), (4,)]
    assert len(prompts) == 9


def test_full_result_is_stored_and_counted(spark, gate):
    model, prompts = make_scripted_model(PLAN, IDS_SQL, "Many.")
    answer = ask(gate, model, "Which?")
    assert (
        answer.row_count == 120
        and "120 rows, starting with id = 0; id = 1;" in prompts[2]
    )
    assert sorted(spark.read.parquet(answer.result_path).collect()) == [
        (i,) for i in range(120)
    ]


def test_model_error_is_logged_without_aborting_batch(spark, gate, film_lake, tmp_path):
    model, _ = make_scripted_model(
        PLAN, ConnectionError("rate limit"), *[COUNT_SQL] * 6
    )
    cases = load(spark, film_lake, "suite_cases")
    answers = answer_questions(
        gate, model, cases, open_answer_log(spark, tmp_path), workers=1
    )
    assert collect_sorted(answers.select("status")) == [
        ("model_error",),
        ("ok",),
        ("ok",),
    ]


def test_answers_convert_to_trace_events_and_benchmark_attempts(
    spark, gate, film_lake, tmp_path
):
    cause_by_query = {
        "DROP VIEW movies": "refused",
        "SELECT 1 FROM films": "unknown_table",
        "SELECT title FROM movies": "unknown_column",
        "SELECT (1": "syntax",
        "SELECT name, count(*) FROM movies": "analysis",
        "SELECT 1 / id FROM movies": "bad_value",
    }
    invalid_queries = list(cause_by_query)
    model, _ = make_scripted_model(
        PLAN,
        *invalid_queries[:4],
        PLAN,
        *invalid_queries[4:],
        COUNT_SQL,
        "",
        PLAN,
        IDS_SQL,
        "",
    )
    cases = load(spark, film_lake, "suite_cases")
    answers = answer_questions(
        gate, model, cases, open_answer_log(spark, tmp_path), workers=1
    )
    traces = {"stage_events": to_stage_events(answers)}
    assert collect_sorted(retry_stats(spark, traces)) == [
        (0, 1, 0),
        (2, 1, 1),
        (4, 1, 0),
    ]
    assert collect_sorted(plan_table_usage(spark, traces)) == [("movies", 3, True)]
    failure_counts = daily_error_causes(spark, traces).select("cause", "failures")
    assert dict(failure_counts.collect()) == dict.fromkeys(cause_by_query.values(), 1)
    assert {row.reply for row in to_attempts(answers).collect()} == {
        *invalid_queries,
        COUNT_SQL,
        IDS_SQL,
    }


def test_frequent_questions_return_all_rows_or_no_template_status(spark, tmp_path):
    noon = datetime(2025, 3, 1, 12)
    question_template = "which movies are from {}?"
    sql = "SELECT id, rank FROM movies WHERE year = {} ORDER BY id DESC"
    examples = [
        {"question": question_template.format(year), "gold_sql": sql.format(year)}
        for year in (7, 8)
    ]
    questions = [
        question_template.format(2000),
        question_template.format(2000),
        question_template.format(1999),
        "why?",
    ]
    events = [(i, i, 0, noon, noon, question) for i, question in enumerate(questions)]
    lake = write_lake(tmp_path, movies=MOVIES, run_log=examples, stage_events=events)
    answers = answer_frequent_questions(spark, lake).orderBy("question", "row_no")
    assert answers.select(
        "times_asked", "status", "row_count", "row_no", "cells"
    ).collect() == [
        (1, "empty", 0, None, None),
        *(
            (2, "ok", 120, row_no, [str(120 - row_no), None])
            for row_no in range(1, 121)
        ),
        (1, "no_template", None, None, None),
    ]


def test_frequent_questions_are_answered_from_learned_templates(spark, lake):
    answers = answer_frequent_questions(spark, lake).collect()
    successful_queries = {
        row.sql_text for row in answers if row.status in ("ok", "empty")
    }
    assert len(successful_queries) > 0.7 * len({row.question for row in answers})
    for sql in successful_queries:
        _, expected = run_sql(lake, sql.replace("\\'", "''"))
        actual = [row.cells for row in answers if row.sql_text == sql and row.cells]
        assert len(actual) == len(expected)
        if len(expected) == 1 and isinstance(expected[0][0], int):
            assert actual[0][0] == str(expected[0][0])

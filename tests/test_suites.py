import random
import re
from collections import Counter

import pytest

from cinelake.grading.suite import (
    load_suite_archive,
    add_case_index,
    read_suite,
    slice_cases,
)
from cinelake.grading.suite_health import draft_health, suite_health
from cinelake.sources.csv_files import read_csv, write_csv
from cinelake.sources.tables import load
from tests.support import (
    create_frame,
    get_executed_plan,
    collect_sorted,
    count_shuffled_rows,
    stages_run,
    write_lake,
)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Generate random text from characters that commonly break CSV parsers.
    fragments = [*'"",\\\n\r\t #\x00\ufeff\u2028\'aế🎞', "\r\n", "null"]
    rng = random.Random(9)
    rows = [
        (i, *("".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in "ab"))
        for i in range(5_000)
    ]
    rows.append((len(rows), "long " * 500_000, '""'))
    schema = "id int, one string, other string"
    write_csv(create_frame(spark, schema, rows), tmp_path / "csv")
    assert sorted(read_csv(spark, tmp_path / "csv", schema).collect()) == rows


def test_load_suite_archive_normalizes_cases(setting, tmp_path):
    session, lake = setting
    cases_df = load(session, lake, "run_log").select(
        "line_id", "run_id", "id", "question", "gold_sql"
    )
    write_csv(cases_df, tmp_path / "archive")

    expected, positions = [], Counter()
    for line_id, run_id, raw_id, *texts in sorted(cases_df.collect()):
        positions[run_id] += 1
        question, gold_sql = (
            re.sub("\r\n|\r", "\n", text or "").strip() for text in texts
        )
        case_id = raw_id or str(positions[run_id])
        expected.append((line_id, run_id, case_id, question, gold_sql, not question))
    assert (
        sorted(load_suite_archive(session, tmp_path / "archive").collect()) == expected
    )


@pytest.mark.parametrize("quote", ["", '"'])
def test_load_suite_archive_accepts_byte_order_mark(spark, tmp_path, quote):
    text = f'\ufeff{quote}line_id{quote},run_id,id,question,gold_sql\r\n5,1,,"a\r\nb",c\r\n'
    (tmp_path / "cases.csv").write_bytes(text.encode())
    assert collect_sorted(load_suite_archive(spark, tmp_path)) == [
        (5, 1, "1", "a\nb", "c", False)
    ]


def test_read_suite_assigns_missing_case_numbers_and_ids_in_file_order(spark, tmp_path):
    text = '\ufeff"gold_sql",question,note\nSELECT 2," z, ""why""\n",x\nSELECT 1,,y\n'
    (tmp_path / "suite.csv").write_bytes(text.encode())
    assert collect_sorted(read_suite(spark, tmp_path / "suite.csv")) == [
        (1, "1", 'z, "why"', "SELECT 2", False),
        (2, "2", "", "SELECT 1", True),
    ]


def test_read_suite_requires_gold_sql_column(spark, tmp_path):
    (tmp_path / "suite.csv").write_text("id,question\n1,Why?\n")
    with pytest.raises(ValueError, match="gold_sql"):
        read_suite(spark, tmp_path / "suite.csv")


def test_slice_cases_selects_range_without_shuffle(spark, small_lake):
    suite_df = load(spark, small_lake, "suite_cases")
    case_numbers = sorted(suite_df.select("case_no").collect())
    indexed_df = add_case_index(suite_df)
    assert (
        sorted(slice_cases(indexed_df, 3, 4).select("case_no").collect())
        == case_numbers[3:7]
    )
    assert (
        sorted(slice_cases(indexed_df, 20).select("case_no").collect())
        == case_numbers[20:]
    )
    assert "Exchange" not in get_executed_plan(slice_cases(indexed_df, 20))


def test_suite_health_classifies_invalid_cases(spark, tmp_path):
    expected_problems = {
        "SELECT 'The Limit', id FROM movies -- no limit": None,
        "SELECT count(*) FROM movies LIMIT 20": None,
        "SELECT id FROM movies ORDER BY id LIMIT 1": None,
        "SELECT id FROM movies ORDER BY year DESC LIMIT 3": None,
        "SELECT year FROM movies ORDER BY 1 DESC LIMIT 2": None,
        "SELECT year FROM movies GROUP BY year ORDER BY count(*) DESC LIMIT 1": None,
        "SELECT id FROM movies m WHERE EXISTS (SELECT 1 FROM movies WHERE id = m.id LIMIT 1)": None,
        None: "no_gold",
        "SELECT name, count(*) FROM movies GROUP BY id": "gold_fails",
        "SELECT * FROM actors": "empty_result",
        "SELECT id FROM movies /* ORDER BY id */ LIMIT 1": "unordered_limit",
        "SELECT id, rank() OVER (PARTITION BY year ORDER BY id) FROM movies LIMIT 2": (
            "unordered_limit"
        ),
        "SELECT id FROM (SELECT id FROM movies ORDER BY id) LIMIT 2": "unordered_limit",
        "SELECT 1 FROM movies WHERE id IN (SELECT id FROM movies LIMIT 2)": "unordered_limit",
        "SELECT id FROM movies ORDER BY year DESC LIMIT 2": "tied_limit",
        "SELECT id FROM movies ORDER BY year DESC LIMIT 1 OFFSET 1": "tied_limit",
    }
    cases = [
        (case_no, None, "Sound?", sql) for case_no, sql in enumerate(expected_problems)
    ]
    movies = [(1, "a", 1990), (2, "b", 2000), (3, "c", 2000), (4, "d", 2000)]
    lake = write_lake(
        tmp_path, movies=movies, suite_cases=[*cases, (99, None, " ", "SELECT 1")]
    )
    actual = sorted(suite_health(spark, lake).collect())
    assert [row.problem for row in actual] == [
        *expected_problems.values(),
        "blank_question",
    ]
    assert [row.gold_rows for row in actual[:10]] == [
        4,
        1,
        1,
        3,
        2,
        1,
        4,
        None,
        None,
        0,
    ]


def test_draft_health_applies_suite_checks(spark, tmp_path):
    drafts = [(1, "a", "Any?", "SELECT id FROM movies LIMIT 1")]
    lake = write_lake(tmp_path, movies=[(1,), (2,)], draft_cases=drafts)
    assert collect_sorted(draft_health(spark, lake)) == [(1, "a", 1, "unordered_limit")]


def test_limit_input_is_shuffled_once(spark, tmp_path):
    sql = "SELECT id, count(*) AS n FROM movies GROUP BY id ORDER BY n DESC LIMIT 2 OFFSET 1"
    movies = [(i,) for i in range(2_000)]
    lake = write_lake(tmp_path, movies=movies, draft_cases=[(1, "a", "Any?", sql)])
    with stages_run(spark) as stages:
        assert collect_sorted(draft_health(spark, lake)) == [(1, "a", 2, "tied_limit")]
    assert 2_000 <= count_shuffled_rows(stages) < 2_500


def test_failure_beyond_limit_preserves_row_count(spark, tmp_path):
    drafts = [(1, "a", "Any?", "SELECT 1 / (id - 2) FROM movies LIMIT 1")]
    lake = write_lake(tmp_path, movies=[(1,), (2,)], draft_cases=drafts)
    assert collect_sorted(draft_health(spark, lake)) == [(1, "a", 1, "gold_fails")]

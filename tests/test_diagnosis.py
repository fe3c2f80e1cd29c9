import itertools
from collections import Counter

from cinelake.concurrency import parallel_map
from cinelake.grading.diagnosis import mismatch_diagnosis
from cinelake.plans import tasks
from cinelake.plans.read_only import ReadOnlySql
from cinelake.session import create_isolated_session
from cinelake.sources.tables import film_locations
from tests.support import read_table, stages_run, write_lake

MOVIES = [(1, "a", 2, None), (2, "b", 3, None), (3, "b", 1, None)]
PAIRS = "SELECT id, year FROM movies"
NAMES = "SELECT name FROM movies"
EMPTY_RESULT_SQL = "SELECT id FROM actors"

# Each case is (gold SQL, synthetic reply, expected row counts and mismatch cause).
CASES = [
    (
        PAIRS,
        "```sql\nSELECT int(id), bigint(year) AS y FROM movies ORDER BY 2;\n```",
        None,
    ),
    (EMPTY_RESULT_SQL, "SELECT * FROM directors", None),
    (PAIRS, "DROP VIEW movies", None),
    (PAIRS, "SELECT 1 / (id - 3) FROM movies", None),
    ("SELECT broken FROM movies", PAIRS, None),
    (PAIRS, "SELECT year, id FROM movies", (3, 3, "columns")),
    (PAIRS, "SELECT name, year, year, 4 - id, id FROM movies", (3, 3, "columns")),
    (
        "SELECT rank, id FROM movies",
        "SELECT id, name, NULL FROM movies",
        (3, 3, "columns"),
    ),
    (NAMES, "SELECT DISTINCT name FROM movies", (2, 3, "repeats")),
    (NAMES, "SELECT if(id < 3, 'a', 'b') FROM movies", (3, 3, "repeats")),
    (PAIRS, f"{PAIRS} WHERE id > 1", (2, 3, "missing_rows")),
    (PAIRS, EMPTY_RESULT_SQL, (0, 3, "missing_rows")),
    (NAMES, f"{NAMES} UNION ALL SELECT NULL", (4, 3, "extra_rows")),
    (EMPTY_RESULT_SQL, PAIRS, (3, 0, "extra_rows")),
    (PAIRS, "SELECT id, id, 4 - id FROM movies", (3, 3, "values")),
    ("SELECT id, id FROM movies", "SELECT id, name FROM movies", (3, 3, "values")),
    (PAIRS, "SELECT double(id), year FROM movies", (3, 3, "values")),
    (PAIRS, "SELECT id FROM movies", (3, 3, "values")),
]


def test_reports_first_matching_cause_for_each_executable_incorrect_reply(
    spark, tmp_path
):
    gold_queries = list(dict.fromkeys(gold for gold, _, _ in CASES))
    lake = write_lake(
        tmp_path,
        movies=MOVIES,
        suite_cases=[
            (case_no, None, None, gold) for case_no, gold in enumerate(gold_queries)
        ],
        suite_attempts=[
            (attempt_id, gold_queries.index(case[0]), case[1])
            for attempt_id, case in enumerate(CASES)
        ],
    )
    expected = [
        (attempt_id, *case[2]) for attempt_id, case in enumerate(CASES) if case[2]
    ]
    assert sorted(mismatch_diagnosis(spark, lake).collect()) == expected


def test_results_much_larger_than_input_tables_are_aggregated_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tasks, "SPLIT_BYTES", 20_000)
    session = create_isolated_session(
        spark,
        {tasks.SHUFFLE_PARTITIONS_KEY: "1", "spark.sql.adaptive.enabled": "false"},
    )
    gold = "SELECT xxhash64(id) FROM range(0, 30000, 1, 1)"
    cases = [(1, None, None, gold)]
    attempts = [(1, 1, f"{gold} WHERE id > 0")]
    lake = write_lake(tmp_path, suite_cases=cases, suite_attempts=attempts)
    with stages_run(spark) as stages:
        assert mismatch_diagnosis(session, lake).collect() == [
            (1, 29_999, 30_000, "missing_rows")
        ]
    assert max(stages, key=lambda stage: stage.shuffleReadRecords()).numTasks() >= 20


def cause_by_brute_force(reply, gold):
    def to_multiset(rows, column_indices):
        return Counter(
            tuple((type(row[i]), row[i]) for i in column_indices) for row in rows
        )

    reply_counts, gold_counts = (
        to_multiset(result.rows, range(len(result.columns))) for result in (reply, gold)
    )
    projections = itertools.permutations(range(len(reply.columns)), len(gold.columns))
    cause_checks = {
        None: reply_counts == gold_counts,
        "columns": any(
            to_multiset(reply.rows, column_indices) == gold_counts
            for column_indices in projections
        ),
        "repeats": reply_counts.keys() == gold_counts.keys(),
        "missing_rows": reply_counts <= gold_counts,
        "extra_rows": reply_counts >= gold_counts,
    }
    return next((cause for cause, matches in cause_checks.items() if matches), "values")


def test_diagnosis_of_stored_replies_matches_brute_force(spark, small_lake):
    sql_runner = ReadOnlySql(spark, film_locations(small_lake))
    gold_queries = {
        case["case_no"]: case["gold_sql"]
        for case in read_table(small_lake, "suite_cases")
    }

    def get_expected_row(attempt):
        queries = attempt["reply"], gold_queries.get(attempt["case_no"])
        reply, gold = (
            sql_runner.fetch_reply(query, cap=1_000_000) for query in queries
        )
        cause = reply.ran and gold.ran and cause_by_brute_force(reply, gold)
        return cause and (attempt["attempt_id"], len(reply.rows), len(gold.rows), cause)

    expected = parallel_map(
        spark, get_expected_row, read_table(small_lake, "suite_attempts")
    )
    assert sorted(mismatch_diagnosis(spark, small_lake).collect()) == sorted(
        filter(None, expected)
    )

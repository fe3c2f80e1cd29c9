import threading
import time

import pytest

from cinelake.grading.execution import (
    executed,
    export_select,
    guarded_select,
    select_result_export,
)
from cinelake.plans.read_only import ReadOnlySql
from cinelake.session import create_isolated_session
from cinelake.sources.tables import film_locations
from tests.support import count_shuffled_rows, stages_run, write_lake

MOVIES = [(i, f"Title {i}", 1990 + i % 3, None) for i in range(150)]

# Synthetic model replies with their expected status, column count and capped row count.
REPLIES = [
    ("SELECT id, name FROM movies", "ok", 2, 100),
    ("\xa0```sql\nselect count(*) from movies;\n```", "ok", 1, 1),
    ("SELECT ';', '{x}', ':y' -- DROP VIEW movies", "ok", 3, 1),
    ("SELECT transform(array(1), x -> x), 'reflect'", "ok", 2, 1),
    ("SELECT INTERVAL 3 MONTH AS a, make_interval(1) AS a", "ok", 2, 1),
    ("SELECT * FROM actors", "empty", 4, 0),
    ("SELECT id FROM movies WHERE false", "empty", 1, 0),
    ("SELECT 1 FROM movies JOIN actors USING (id)", "empty", 1, 0),
    (None, "refused", None, None),
    ("DROP VIEW movies", "refused", None, None),
    ("SET spark.sql.ansi.enabled = false", "refused", None, None),
    ("WITH t AS (SELECT 1) SELECT * FROM t", "refused", None, None),
    ("SELECT (SELECT java_method('java.lang.Math', 'abs', -1))", "refused", None, None),
    (
        "SELECT IDENTIFIER('try_' || 'reflect')('java.lang.Math', 'abs', 1)",
        "refused",
        None,
        None,
    ),
    ("SELECT TRANSFORM(name) USING 'cat' AS line FROM movies", "refused", None, None),
    ("SELECT 1; DROP VIEW movies", "error", None, None),
    ("SELECT * FROM films", "error", None, None),
    ("SELECT 1 / (149 - id) FROM movies", "error", None, None),
    (
        "SELECT from_json(name, 'a int', map('mode', 'FAILFAST')) FROM movies",
        "error",
        None,
        None,
    ),
    ("SELECT raise_error('Job 1 cancelled') FROM movies", "error", None, None),
    ("SELECT int(name) FROM movies", "error", None, None),
    ("SELECT (SELECT year FROM movies)", "error", None, None),
]


@pytest.fixture(scope="module")
def film_lake(tmp_path_factory):
    attempts = [(i, 1, reply[0]) for i, reply in enumerate(REPLIES)]
    return write_lake(
        tmp_path_factory.mktemp("films"), movies=MOVIES, suite_attempts=attempts
    )


@pytest.fixture(scope="module")
def gate(spark, film_lake):
    return ReadOnlySql(spark, film_locations(film_lake))


def test_guarded_select_returns_expected_outcome_per_reply(spark, film_lake):
    outcomes = sorted(guarded_select(spark, film_lake).collect())
    assert [row[1:4] for row in outcomes] == [reply[1:] for reply in REPLIES]
    assert all(
        bool(row.error) == (row.status in ("refused", "error")) for row in outcomes
    )


def test_fetch_reply_returns_columns_and_capped_rows(gate):
    outcome = gate.fetch_reply(
        "```\nSELECT DISTINCT year FROM movies ORDER BY 1\n```", cap=2
    )
    assert (outcome.columns, outcome.rows, outcome.is_cut) == (
        ["year"],
        [(1990,), (1991,)],
        True,
    )
    assert not gate.fetch("SELECT DISTINCT year FROM movies", cap=3).is_cut


def test_export_writes_all_rows_and_returns_preview(spark, gate, tmp_path):
    sql = "SELECT id, id, NULL, count(*) FROM movies GROUP BY id ORDER BY 1 DESC"
    export = export_select(gate, sql, tmp_path / "all rows")
    assert (export.columns, export.row_count) == (["id", "id", "NULL", "count(1)"], 150)
    assert export.rows == [(str(i), str(i), None, "1") for i in range(149, 129, -1)]
    stored_df = spark.read.parquet(str(tmp_path / "all rows"))
    assert sorted(stored_df.select("id_").collect()) == [(i,) for i in range(150)]
    with pytest.raises(FileExistsError):
        export_select(gate, sql, tmp_path / "all rows")


@pytest.mark.parametrize("sql", ["DROP VIEW movies", "SELECT 1; DROP VIEW movies"])
def test_export_writes_nothing_for_invalid_statement(gate, tmp_path, sql):
    assert (
        not export_select(gate, sql, tmp_path / "out").ran
        and not (tmp_path / "out").exists()
    )
    assert gate.fetch("SELECT count(*) FROM movies").rows == [(150,)]


def test_service_table_and_column_names_are_opt_in(gate, assert_matches_plain_sql):
    assert not gate.fetch("SELECT * FROM roles").ran
    assert not gate.fetch("SELECT full_name FROM actors").ran
    assert_matches_plain_sql(select_result_export, without="skewed_lake")


def test_only_registered_tables_are_accessible(spark, gate, film_lake):
    spark.range(1).createOrReplaceTempView("private_notes")
    assert gate.fetch("SELECT * FROM private_notes").status == "error"
    assert (
        gate.fetch(f"SELECT * FROM parquet.`{film_lake}/suite_cases.parquet`").status
        == "error"
    )


def test_accepts_dataframe_as_table(spark):
    runner = ReadOnlySql(spark, {"numbers": spark.range(3)})
    assert runner.fetch("SELECT sum(id) FROM numbers").rows == [(3,)]
    assert not spark.catalog.tableExists("numbers")


def test_large_join_filters_unmatched_rows_before_shuffle(shuffling_spark, tmp_path):
    tables = {"links": str(tmp_path / "links"), "films": str(tmp_path / "films")}
    links = shuffling_spark.range(400_000)
    links.selectExpr("id % 1000 AS film", "sha2(string(id), 0) AS x").write.parquet(
        tables["links"]
    )
    shuffling_spark.range(1000).selectExpr("id", "id % 100 AS year").write.parquet(
        tables["films"]
    )
    runner = ReadOnlySql(shuffling_spark, tables)
    with stages_run(shuffling_spark) as stages:
        outcome = runner.run_to_end(
            "SELECT x FROM links JOIN films ON id = film WHERE year = 7"
        )
    assert outcome.row_count == 4_000 <= count_shuffled_rows(stages) < 8_000


def test_preserves_caller_spark_config(spark):
    overrides = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.optimizer.runtime.bloomFilter.numBits": "4096",
    }
    runner = ReadOnlySql(create_isolated_session(spark, overrides), {})
    assert {key: runner.session.conf.get(key) for key in overrides} == overrides


def test_long_running_query_times_out(spark):
    runner = ReadOnlySql(spark, {}, timeout_seconds=2)
    start_time = time.monotonic()
    assert (
        runner.fetch("SELECT max(hash(id)) FROM range(100000000000000)").status
        == "error"
    )
    assert time.monotonic() - start_time < 30
    assert runner.fetch("SELECT 1").rows == [(1,)]


def test_external_cancellation_raises_interrupted_error(spark, gate):
    slow_query = "SELECT max(hash(id)) FROM range(100000000000000)"
    slow_union_query = f"{slow_query} UNION {slow_query} WHERE id > 0"
    finished = threading.Event()

    def cancel_jobs_until_finished():
        while not finished.wait(1):
            spark.sparkContext.cancelAllJobs()

    cancel_thread = threading.Thread(target=cancel_jobs_until_finished)
    cancel_thread.start()
    try:
        with pytest.raises(InterruptedError):
            gate.fetch(f"SELECT * FROM movies WHERE id > ({slow_query})")
        with pytest.raises(InterruptedError), executed(gate, slow_union_query):
            pass
    finally:
        finished.set()
        cancel_thread.join()

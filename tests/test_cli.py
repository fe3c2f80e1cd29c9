from pathlib import Path

import pytest

from cinelake.cli import main
from cinelake.reports import find_reports
from tests.support import read_table, collect_sorted, write_table

MODEL = "tests.test_cli:always_counts"


def always_counts(prompt):
    """Stub language model that returns the same count query for every prompt."""
    return "SELECT count(*) FROM movies"


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments):
        exit_code = main([str(argument) for argument in arguments], spark.newSession())
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_list_shows_reports_with_parameters(run):
    exit_code, output = run("list")
    assert exit_code == 0
    assert "busiest_actors(length=10)" in output and "stage_events(" not in output


def test_readme_lists_every_report():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in find_reports() if f"`{name}`" not in readme] == []


def test_report_accepts_parameters_and_writes_result(run, spark, small_lake, tmp_path):
    options = ["--set", "genre=Drama", "--set", "length=2", "--out", tmp_path / "out"]
    assert (
        run("report", "leading_genre_directors", "--lake", small_lake, *options)[0] == 0
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out")).select("place")
    ) == [(1,), (2,)]


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["report", "nothing"], "no report named"),
        (["report", "best_years", "--set", "size=2"], "takes ['length']"),
        (["report", "best_years"], "No location was given for the table movies"),
        (["sql", "DROP VIEW movies"], "refused"),
        (["verify", "no-such-folder"], "does not exist"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, arguments, message):
    exit_code, output = run(*arguments)
    assert exit_code == 1 and message in output


def test_sql_supports_custom_table_names(run, small_lake):
    table_arg = f"roles={small_lake}/cast_roles.parquet"
    row_count = len(read_table(small_lake, "cast_roles"))
    assert run("sql", "SELECT count(*) AS n FROM roles", "--table", table_arg) == (
        0,
        f"n\n{row_count}\n",
    )
    assert "actor_id" in run("describe", "--table", table_arg)[1]


def test_sql_supports_service_names_and_writes_result(run, spark, small_lake, tmp_path):
    query = "SELECT full_name FROM roles JOIN actors ON id = actor_id"
    output_dir = str(tmp_path / "out")
    exit_code, output = run(
        "sql", query, "--lake", small_lake, "--service-names", "--out", output_dir
    )
    assert (
        exit_code == 0
        and f"All {spark.read.parquet(output_dir).count()} rows" in output
    )


def test_ask_and_benchmark_use_given_model(run, small_lake, tmp_path):
    assert run("ask", "How many?", "--lake", small_lake, "--model", MODEL)[0] == 0
    suite = tmp_path / "suite.csv"
    suite.write_text(
        "id,question,gold_sql\n1,Movies?,SELECT count(1) FROM movies\n2,One?,SELECT 1"
    )
    exit_code, output = run(
        "benchmark",
        "--lake",
        small_lake,
        "--suite",
        suite,
        "--log",
        tmp_path,
        "--model",
        MODEL,
    )
    assert exit_code == 0 and '"accuracy": 50.0' in output


def test_ask_answers_from_template_without_model(run, lake):
    exit_code, output = run(
        "ask", "How many performers share the surname Oskelby?", "--lake", lake
    )
    expected_count = sum(
        actor["last_name"] == "Oskelby" for actor in read_table(lake, "actors")
    )
    assert exit_code == 0 and f"count(1) = {expected_count}." in output


def test_synced_mirror_can_be_verified(run, tmp_path):
    write_table(
        tmp_path / "lake" / "silver" / "directors.parquet", "directors", [(1, "A", "B")]
    )
    assert "copy_missing" in run("sync", tmp_path / "lake", tmp_path / "mirror")[1]
    assert "[id, first_name, last_name]" in run("verify", tmp_path / "mirror")[1]


def test_watch_processes_backlog_and_prints_table(run, small_lake, tmp_path):
    write_table(
        tmp_path / "in" / "0.parquet", "run_log", read_table(small_lake, "run_log")
    )
    exit_code, output = run("watch", "run-scores", tmp_path / "in", tmp_path / "home")
    assert exit_code == 0 and "2025-03" in output

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.dataset
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cinelake.films import derived
from cinelake.sources import workspace
from cinelake.sources.json_log import JsonLog
from cinelake.sources.storage import Location
from cinelake.sources.stored_tables import KeyedTable, SnapshotTable
from cinelake.sources.versions import VersionHistory
from tests.support import create_frame, get_executed_plan, collect_sorted

SCHEMA = "key bigint, version int, value string"


@pytest.fixture
def failing_rows(spark):
    value = F.when(F.col("id") == 3, F.raise_error(F.lit("stopped"))).otherwise("x")
    return spark.range(4).select("id", F.lit(9), value).toDF("key", "version", "value")


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, SCHEMA, ["key"], ["version"], small_file_bytes=0
    )
    table.upsert(create_frame(spark, SCHEMA, [(1, 1, "a"), (2, 1, "b")]))
    first_files = set(table.files())
    table.upsert(create_frame(spark, SCHEMA, [(3, 5, "c"), (4, 5, "d")]))
    second_files = set(table.files()) - first_files
    table.upsert(
        create_frame(spark, SCHEMA, [(3, 6, None), (3, 2, "z"), (4, 4, "late")])
    )

    assert first_files <= set(table.files()) and not second_files & set(table.files())
    assert collect_sorted(table.read()) == [
        (1, 1, "a"),
        (2, 1, "b"),
        (3, 6, None),
        (4, 5, "d"),
    ]


def test_upsert_prunes_files_by_key_range(spark, tmp_path):
    schema = "run bigint, hour timestamp_ntz, value string"
    early = datetime(2025, 3, 1)
    late = datetime(2025, 3, 1, 0, 0, 0, 5)

    def upsert(*rows):
        table = KeyedTable(spark, tmp_path, schema, ["run", "hour"], small_file_bytes=0)
        existing_files = set(table.files())
        table.upsert(create_frame(spark, schema, rows))
        return table, [
            tmp_path / file for file in table.files().keys() - existing_files
        ]

    upsert((1, early, "a"), (2, early, "b"))
    _, middle_files = upsert((2, late, "c"), (3, early, "d"))
    upsert((10, early, "e"))
    # Corrupt the file for the middle key range so the upsert fails unless it is pruned.
    original_contents = {file: file.read_bytes() for file in middle_files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    table, _ = upsert((2, early, "B"), (10, early, "E"))
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert [row.value for row in sorted(table.read().collect())] == [
        "a",
        "B",
        "c",
        "d",
        "E",
    ]


def test_upsert_without_ordering_keeps_incoming_row_and_compacts_small_files(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    for row in [(1, 9, "z"), (2, 1, "b"), (1, 1, "a")]:
        table.upsert(create_frame(spark, SCHEMA, [row]))
    assert collect_sorted(table.read()) == [(1, 1, "a"), (2, 1, "b")]
    assert len(table.files()) == 1


def test_failed_write_preserves_previous_version(spark, tmp_path, failing_rows):
    keyed = KeyedTable(spark, tmp_path / "keyed", SCHEMA, ["key"])
    snapshot = SnapshotTable(spark, tmp_path / "snapshot")
    log = JsonLog(spark, tmp_path / "log", SCHEMA)
    for sink, write in [
        (keyed, keyed.upsert),
        (snapshot, snapshot.replace),
        (log, log.replace),
    ]:
        write(create_frame(spark, SCHEMA, [(1, 1, "a")]))
        with pytest.raises(PySparkException):
            write(failing_rows)
        assert collect_sorted(sink.read()) == [(1, 1, "a")]
        write(create_frame(spark, SCHEMA, [(1, 2, "b")]))
        assert collect_sorted(sink.read()) == [(1, 2, "b")]


def test_movie_summary_is_overwritten_and_partitioned_by_decade(
    spark, small_lake, messy_lake, tmp_path
):
    derived.movie_summary_table(spark, small_lake, table_path=tmp_path)
    derived.movie_summary_table(spark, messy_lake, table_path=tmp_path)
    stored_df = SnapshotTable(spark, tmp_path).read()
    assert collect_sorted(stored_df) == collect_sorted(
        derived.movie_summary_table(spark, messy_lake)
    )
    assert "PartitionFilters: [isnotnull(decade" in get_executed_plan(
        stored_df.filter("decade = 1990")
    )
    partition_df = stored_df.filter("decade = 1990").drop("decade")
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path / "decade=1990")))
        == collect_sorted(partition_df)
        != []
    )
    assert spark.read.parquet(str(tmp_path)).count() == stored_df.count()
    assert pyarrow.dataset.dataset(tmp_path).count_rows() == stored_df.count()


@pytest.mark.parametrize("moves", [1, 3, 6])
def test_snapshot_recovers_from_interrupted_swap(spark, tmp_path, monkeypatch, moves):
    table = SnapshotTable(spark, tmp_path)
    move_to = Location.move_to
    allowed_moves = iter(range(moves))
    table.replace(
        create_frame(spark, SCHEMA, [(1, 1, "old"), (2, 2, "old")]), ["version"]
    )
    (tmp_path / "_notes").write_text("mine")
    new_rows = [(2, 2, "new"), (3, 3, "new")]
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Location, "move_to", lambda *args: (next(allowed_moves), move_to(*args))
        )
        table.replace(create_frame(spark, SCHEMA, new_rows), ["version"])
    assert collect_sorted(SnapshotTable(spark, tmp_path).read()) == new_rows
    assert (tmp_path / "_notes").read_text() == "mine"


def test_genre_weight_refresh_is_idempotent(spark, messy_lake, tmp_path):
    first_run, second_run = (
        collect_sorted(
            derived.director_genre_refresh(spark, messy_lake, table_path=tmp_path)
        )
        for _ in "12"
    )
    assert {row[-1] for row in first_run} == {"inserted", "updated", "kept"}
    assert {row[-1] for row in second_run} == {"updated", "kept"}
    assert [row[:-1] for row in first_run] == [row[:-1] for row in second_run]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_table_instance_deletes_only_its_own_superseded_files(spark, tmp_path):
    previous_writer = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    previous_writer.upsert(create_frame(spark, SCHEMA, [(1, 1, "a")]))
    existing_files = set(previous_writer.files())

    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], grace_seconds=0)
    for version in (2, 3):
        table.upsert(create_frame(spark, SCHEMA, [(1, version, "a")]))
    files_on_disk = {
        str(file.relative_to(tmp_path)) for file in tmp_path.glob("v*/*.parquet")
    }
    assert files_on_disk == existing_files | set(table.files())
    assert table.expired_files() == [str(tmp_path / file) for file in existing_files]
    assert previous_writer.expired_files() == []


def test_finds_current_version_for_any_history_length(spark, tmp_path):
    history = VersionHistory(spark, tmp_path)
    assert history.current() is None
    for version in range(1, 20):
        history.publish({"number": version})
        assert history.current()["number"] == history.number() == version


def test_local_session_falls_back_to_local_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert Path(
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    ).is_dir()

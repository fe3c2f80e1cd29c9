import logging

import pytest
from pyspark.errors import AnalysisException

from cinelake.lake.catalog import describe_catalog, register_tables, format_schema
from cinelake.lake.file_tasks import Folder
from cinelake.lake.sync import audit_mirror, list_files, sync_lake
from cinelake.lake.verify import verify_lake
from cinelake.sources.object_store import ObjectStore
from cinelake.sources.tables import SCHEMAS, film_locations
from tests.support import collect_sorted, write_table

# Dummy contents are sufficient because sync never parses the files.
LAYER_FILES = {
    "movies/part-0.parquet": b"movies",
    "actors/part-0.parquet": b"actors!",
    "actors/batch=1/deep/é 100%.PARQUET": b"deep",
    "empty.parquet": b"",
    "_hidden/.dot.parquet": b"hidden",
}
EXCLUDED_FILES = {
    "silver/notes.txt": b"n",
    "bronze/a.parquet": b"b",
    "silver_old/a.parquet": b"o",
}


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def read_files(folder):
    files = (file for file in folder.rglob("*") if file.is_file())
    return {str(file.relative_to(folder)): file.read_bytes() for file in files}


@pytest.fixture
def source(tmp_path):
    write_files(tmp_path / "lake" / "silver", LAYER_FILES)
    write_files(tmp_path / "lake", EXCLUDED_FILES)
    return tmp_path / "lake"


def test_sync_creates_mirror_and_is_idempotent(spark, source, tmp_path):
    mirror = tmp_path / "new" / "mirror"
    assert {
        row.rel_path for row in sync_lake(spark, source, mirror).collect()
    } == LAYER_FILES.keys()
    assert read_files(mirror) == LAYER_FILES
    assert sync_lake(spark, f"file:{source}", f"file://{mirror}/").isEmpty()


def test_sync_detects_changes_by_size_and_keeps_extra_files(spark, source, tmp_path):
    mirror = tmp_path / "mirror"
    preserved_files = {
        "movies/part-0.parquet": b"MOVIES",
        "dropped.parquet": b"d",
        "own.txt": b"o",
    }
    write_files(
        mirror, LAYER_FILES | preserved_files | {"actors/part-0.parquet": b"act"}
    )

    assert collect_sorted(sync_lake(spark, source, mirror)) == [
        ("actors/part-0.parquet", 7, 3, "copy_changed")
    ]
    assert read_files(mirror) == LAYER_FILES | preserved_files
    mismatched_df = audit_mirror(spark, source, mirror).filter("NOT identical")
    assert collect_sorted(mismatched_df) == [("movies/part-0.parquet", False)]


@pytest.mark.parametrize("reach", [1, 2])
def test_list_files_includes_folders_beyond_per_task_limit(spark, source, reach):
    files_df = list_files(spark, Folder.at(source / "silver"), reach=reach)
    on_disk = read_files(source / "silver").items()
    assert sorted(files_df.collect()) == sorted(
        (0, name, len(data)) for name, data in on_disk
    )


def test_flat_folder_is_listed_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cinelake.lake.sync.LISTING_BATCH", 7)
    for size in range(30):
        (tmp_path / f"{size:02}.parquet").write_bytes(b"x" * size)
    (tmp_path / "dangling.parquet").symlink_to(tmp_path / "nowhere")
    files_df = list_files(spark, Folder.at(tmp_path), Folder.at(tmp_path / "missing"))
    assert sorted(files_df.collect()) == [
        (0, f"{size:02}.parquet", size) for size in range(30)
    ]


def test_sync_raises_on_missing_layer(spark, source, tmp_path):
    with pytest.raises(FileNotFoundError, match="gold"):
        sync_lake(spark, source, tmp_path / "mirror", layer="gold")


def test_verify_lake_discovers_registers_counts_and_samples_tables(
    spark, tmp_path, caplog
):
    movies = [
        (i, f"Title {i}", year, None)
        for i, year in enumerate([None, *range(2000, 2006)])
    ]
    write_table(tmp_path / "movies.parquet" / "part-0.parquet", "movies", movies)
    write_table(tmp_path / "my-crew.PARQUET", "directors", [(1, "A", "B")] * 2)
    write_table(tmp_path / "old" / "backup.parquet", "directors", [])
    (tmp_path / "readme.txt").write_text("not a table")

    session = spark.newSession()
    with caplog.at_level(logging.INFO, "cinelake"):
        result = verify_lake(session, tmp_path)
    assert collect_sorted(result.summary) == [
        ("movies", 7, ["id", "name", "year", "rank"], 5),
        ("my-crew", 2, ["id", "first_name", "last_name"], 2),
    ]
    assert [row.year for row in result.newest_movies] == [2005, 2004, 2003, 2002, 2001]
    assert "Title 6" in caplog.text
    assert session.table("`my-crew`").count() == 2


def test_verify_lake_raises_on_missing_or_empty_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        verify_lake(spark, tmp_path / "absent")
    with pytest.raises(FileNotFoundError, match="no Parquet table"):
        verify_lake(spark, tmp_path)


def test_describe_catalog_tolerates_unreadable_tables(spark, small_lake, tmp_path):
    (tmp_path / "torn.parquet").write_text("Made-up bytes that are not Parquet.")
    film_tables = film_locations(small_lake)
    tables = {
        "absent": tmp_path / "absent",
        "torn": tmp_path / "torn.parquet",
        **film_tables,
    }
    session = spark.newSession()
    with pytest.raises(AnalysisException):
        register_tables(session, tables)
    assert session.catalog.listTables() == []

    rows = describe_catalog(session, tables).collect()
    failed = [
        (row.table_name, row.ordinal, bool(row.error))
        for row in rows
        if not row.readable
    ]
    assert failed == [("absent", 0, True), ("torn", 0, True)]
    for table in film_tables:
        columns = [
            f"{row.column_name} {row.data_type}"
            for row in rows
            if row.table_name == table
        ]
        assert ", ".join(columns) == SCHEMAS[table]
    assert [row[:3] for row in rows if row.note] == [("actors", 4, "gender")]

    assert "actors.gender: 'M'" in format_schema(register_tables(session, film_tables))
    assert {table.name for table in session.catalog.listTables()} == film_tables.keys()


def test_object_store_uses_caller_config_and_omits_secret_from_repr():
    # The endpoint and credentials are dummy values.
    store = ObjectStore("http://store.invalid:9000", "test-user", "test-secret")
    assert store.hadoop_options()["fs.s3a.connection.ssl.enabled"] == "false"
    assert store.arrow_options()["secret_key"] == "test-secret"
    assert "test-secret" not in repr(store)
    assert "fs.s3a.access.key" not in ObjectStore("store.invalid").hadoop_options()

from collections import Counter

import pyarrow.parquet as pq
import pytest

from cinelake.lake.silver import ENTITY_TABLE_BY_KEY, silver_layer_build
from cinelake.sources.tables import FILM_TABLES
from tests.support import read_table, collect_sorted, write_lake


def compute_expected_counts(lake, table):
    parent_ids = {
        key: {row["id"] for row in read_table(lake, parent)}
        for key, parent in ENTITY_TABLE_BY_KEY.items()
    }
    rows = read_table(lake, table)
    counts = Counter()
    seen_rows = set()
    seen_ids = set()
    for row in rows:
        if tuple(row.values()) in seen_rows:
            counts["repeats"] += 1
        elif any(
            row[key] is None for key in ("id", *ENTITY_TABLE_BY_KEY) if key in row
        ):
            counts["null_ids"] += 1
        elif "id" in row and row["id"] in seen_ids:
            counts["conflicts"] += 1
        elif any(
            row[key] not in parent_ids[key] for key in ENTITY_TABLE_BY_KEY if key in row
        ):
            counts["orphans"] += 1
        seen_rows.add(tuple(row.values()))
        seen_ids.add(row.get("id"))
    rejected_counts = [
        counts[reason] for reason in ("repeats", "null_ids", "conflicts", "orphans")
    ]
    return (
        table.removeprefix("cast_"),
        len(rows),
        *rejected_counts,
        len(rows) - counts.total(),
    )


@pytest.mark.parametrize(
    "names",
    [
        ("spark", "messy_lake"),
        ("spark", "empty_lake"),
        ("shuffling_spark", "skewed_lake"),
    ],
)
def test_rejected_rows_are_counted_under_first_failed_check(request, names):
    session, lake = map(request.getfixturevalue, names)
    summary_df = silver_layer_build(session, lake).drop("column_names")
    assert sorted(summary_df.collect()) == sorted(
        compute_expected_counts(lake, table) for table in FILM_TABLES
    )


def test_rerun_overwrites_output_and_cleaning_is_idempotent(
    spark, messy_lake, tmp_path
):
    raw_lake = write_lake(
        tmp_path / "raw",
        movies=[(1, "a", 2000, 5.0), (1, "a", 2000, 6.0), (None, "b")],
        actors=[(7, "Ada", None, "F"), (7, "Ada", None, "F")],
        cast_roles=[(7, 1, ""), (7, 1, None), (7, 2, "lost"), (None, 2, "both")],
    )
    session = spark.newSession()
    target = tmp_path / "lake"
    silver_layer_build(session, messy_lake, target=target)
    summary = {
        row[0]: row
        for row in silver_layer_build(session, raw_lake, target=target).collect()
    }

    def read_rows(subdir):
        return {
            tuple(row.values()) for row in pq.read_table(target / subdir).to_pylist()
        }

    assert (
        summary["actors"].column_names
        == "id first_name last_name gender full_name".split()
    )
    assert read_rows("silver/movies") == {(1, "a", 2000, 6.0)}
    assert read_rows("quarantine/movies") == {
        (1, "a", 2000, 5.0, "conflict"),
        (None, "b", None, None, "null_id"),
    }
    assert read_rows("quarantine/roles") == {
        (7, 2, "lost", "orphan"),
        (None, 2, "both", "null_id"),
    }
    cast_df = session.sql(
        "SELECT full_name, role FROM roles JOIN actors ON id = actor_id"
    )
    assert collect_sorted(cast_df) == [("Ada", ""), ("Ada", None)]

    silver_paths = {
        table: target / "silver" / table.removeprefix("cast_") for table in FILM_TABLES
    }
    for row in silver_layer_build(session, silver_paths).collect():
        assert (
            row.raw_rows == row.published_rows
            and row[-2:] == summary[row.table_name][-2:]
        )

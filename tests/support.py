"""Helpers for building small test lakes and comparing Spark results against DuckDB."""

import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cinelake.sources.tables import SCHEMAS, create_small_frame

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

SPARK_TYPE_OF_DUCKDB_TYPE = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "FLOAT": "float",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def write_table(path: Path, table: str, rows) -> None:
    """Write rows to Parquet using the table's schema. Rows are tuples or dicts; dicts may omit columns."""
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_lake(folder: Path, **tables) -> Path:
    """Write all lake tables to the folder. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return folder


def read_table(lake: Path, table: str) -> list[dict]:
    return pq.read_table(lake / f"{table}.parquet").to_pylist()


def create_frame(spark, schema: str, rows):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_small_frame(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def collect_sorted(df) -> list[tuple]:
    return sort_rows(df.collect())


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            f"{value:.6f}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def run_sql(lake: Path, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(str(Path(lake) / f"{table}.parquet")).create_view(
                table
            )
        result = connection.sql(sql)
        types = [
            SPARK_TYPE_OF_DUCKDB_TYPE.get(str(dtype), str(dtype))
            for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df, lake: Path, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(lake, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual, expected) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
                for value in expected_row
            )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages += map(
        store.lastStageAttempt, {stage_id for job in jobs for stage_id in job.stageIds}
    )


def count_shuffled_rows(stages) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)

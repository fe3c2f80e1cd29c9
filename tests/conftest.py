import functools
import itertools
import logging
import os
import random
from pathlib import Path

import pytest

from cinelake.concurrency import parallel_map
from cinelake.plain_sql import plain_sql
from cinelake.session import build_session, create_isolated_session
from cinelake.sources.tables import SCHEMAS
from tests.messy_data import generate_messy_tables
from tests.support import assert_matches_sql, read_table, write_lake

# Session/lake pairs covering normal, skewed, messy and empty data, with and without broadcast joins.
SESSION_LAKE_FIXTURES = [
    ("spark", "lake"),
    ("spark", "messy_lake"),
    ("spark", "empty_lake"),
    ("shuffling_spark", "lake"),
    ("shuffling_spark", "skewed_lake"),
    ("shuffling_spark", "messy_lake"),
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "2m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Use a zone with daylight saving time to catch jobs that depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with auto-broadcast disabled, to exercise the large-table code paths."""
    return create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture(scope="session")
def sample_lakes():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_lake(sample_lakes):
    return sample_lakes / "sf0.001"


@pytest.fixture(scope="session")
def lake(sample_lakes):
    return sample_lakes / "sf0.01"


@pytest.fixture(scope="session")
def skewed_lake(lake, tmp_path_factory):
    """Copy the sample lake, assigning half the rows of each link and log table to one hot key."""
    hot_keys = {"movie_id": 100, "actor_id": 1, "director_id": 1, "run_id": 1}
    tables = {table: read_table(lake, table) for table in SCHEMAS}
    rng = random.Random(1)
    for row in itertools.chain(*tables.values()):
        row.update(
            {
                key: hot_keys[key]
                for key in row
                if key in hot_keys and rng.random() < 0.5
            }
        )
        if row.get("event_id", 1) % 2 == 0:
            row["trace_id"] = 1
    return write_lake(tmp_path_factory.mktemp("skewed"), **tables)


@pytest.fixture(scope="session")
def messy_lake(tmp_path_factory):
    return write_lake(tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7))


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory):
    return write_lake(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=SESSION_LAKE_FIXTURES, ids="-".join)
def setting(request):
    """Parametrize a test over each (session, lake) pair."""
    return tuple(map(request.getfixturevalue, request.param))


@pytest.fixture
def assert_matches_plain_sql(request, spark):
    """Check a job against its reference SQL in all scenarios, concurrently since each is small."""
    scenarios = {
        fixture_names: tuple(map(request.getfixturevalue, fixture_names))
        for fixture_names in SESSION_LAKE_FIXTURES
    }

    def check_scenario(job, fixture_names):
        session, lake_path = scenarios[fixture_names]
        try:
            assert_matches_sql(job(session, lake_path), lake_path, plain_sql(job))
        except Exception as exc:
            exc.add_note(f"In the setting {fixture_names}")
            raise

    def check_all_scenarios(job, without=None):
        selected = [
            fixture_names
            for fixture_names in SESSION_LAKE_FIXTURES
            if without not in fixture_names
        ]
        parallel_map(spark, functools.partial(check_scenario, job), selected)

    return check_all_scenarios

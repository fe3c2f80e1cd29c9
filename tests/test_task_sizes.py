"""Test that task count scales with input size, even in a session configured for few partitions."""

import pytest

from cinelake.operators.compare import compare_results
from cinelake.operators.distances import shortest_distances
from cinelake.plans import tasks
from cinelake.plans.size import source_bytes
from cinelake.session import create_isolated_session
from tests.support import collect_sorted, stages_run

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def links(spark, tmp_path, monkeypatch):
    """Return a DataFrame sized at six input splits, in a session that would use a single task."""
    session = create_isolated_session(spark, {tasks.SHUFFLE_PARTITIONS_KEY: "1"})
    source_df = session.range(0, 5_000, 1, 1).selectExpr("id AS member", "0L AS group")
    source_df.write.parquet(str(tmp_path / "links"))
    links_df = session.read.parquet(str(tmp_path / "links"))
    monkeypatch.setattr(tasks, "SPLIT_BYTES", source_bytes(links_df) // 6)
    monkeypatch.setitem(tasks.BYTE_LIMITS, SPLIT_SIZE_KEY, tasks.SPLIT_BYTES)
    return links_df


def test_compare_results_reads_both_inputs_in_small_splits(spark, links):
    with stages_run(spark) as stages:
        actual = collect_sorted(
            compare_results(links, {"fewer": links.filter("member > 1")})
        )
    assert actual == [("fewer", 0, 2, False)]
    assert max(stage.numTasks() for stage in stages if stage.inputRecords()) >= 12


def test_shortest_distances_reads_links_in_small_splits(spark, links):
    sources_df = links.sparkSession.range(1).toDF("member")
    with stages_run(spark) as stages:
        distances_df = shortest_distances(links, sources_df)
    assert collect_sorted(distances_df.groupBy("distance").count()) == [
        (0, 1),
        (1, 4_999),
    ]
    assert min(stages, key=lambda stage: stage.stageId()).numTasks() >= 6


def test_small_tasks_restores_conf_when_outermost_context_exits(links):
    conf = links.sparkSession.conf
    original_conf = conf.getAll
    with pytest.raises(KeyError), tasks.small_tasks(links):
        with tasks.small_tasks(links, links):
            assert conf.get(tasks.SHUFFLE_PARTITIONS_KEY) == "12"
        assert conf.get(SPLIT_SIZE_KEY) == str(tasks.SPLIT_BYTES)
        raise KeyError
    assert conf.getAll == original_conf


def test_source_bytes_ignores_sources_of_unknown_size(spark):
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
    assert source_bytes(unknown_size_df.union(spark.range(10))) == 80

import random

import pytest
from pyspark.errors import StreamingQueryException

from cinelake.plain_sql import plain_sql
from cinelake.sources.stored_tables import KeyedTable
from cinelake.sources.tables import load
from cinelake.streaming.live_table import LiveTable
from cinelake.streaming.monitors import FINISHED_TRACES, HOURLY_ERRORS, RUN_SCORES
from tests.support import assert_matches_sql, read_table, write_table


@pytest.fixture(
    params=[RUN_SCORES, HOURLY_ERRORS, FINISHED_TRACES], ids=lambda param: param.key
)
def monitor(request):
    return request.param


def test_batch_summary_matches_reference_sql(spark, lake, monitor):
    summary_df = monitor.summarize(load(spark, lake, monitor.source))
    assert_matches_sql(summary_df, lake, plain_sql(monitor.summarize))


def test_result_is_unaffected_by_late_rows_duplicates_and_crash(
    spark, messy_lake, monitor, tmp_path, monkeypatch
):
    rows = read_table(messy_lake, monitor.source)
    random.Random(4).shuffle(rows)

    def write_input_file(part):
        write_table(
            tmp_path / "arrivals" / f"{part}.parquet", monitor.source, rows[part::4]
        )

    def open_table():
        return LiveTable(spark, monitor, tmp_path / "arrivals", tmp_path / "home")

    write_input_file(0)
    write_input_file(1)
    open_table().catch_up(files_per_batch=1)
    assert not open_table().read().isEmpty()

    original_upsert = KeyedTable.upsert

    def crash_after_upsert(table, batch_df):
        original_upsert(table, batch_df)
        raise RuntimeError("stopped before the checkpoint")

    write_input_file(2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", crash_after_upsert)
        open_table().catch_up()

    write_input_file(3)
    open_table().catch_up()
    open_table().catch_up()
    assert_matches_sql(open_table().read(), messy_lake, plain_sql(monitor.summarize))


def test_empty_input_files_produce_empty_table(spark, empty_lake, monitor, tmp_path):
    write_table(tmp_path / "arrivals" / "0.parquet", monitor.source, [])
    live_table = LiveTable(spark, monitor, tmp_path / "arrivals", tmp_path / "home")
    live_table.catch_up()
    assert_matches_sql(live_table.read(), empty_lake, plain_sql(monitor.summarize))


def test_watermark_evicts_dedup_state_without_miscounting_ordered_events(
    spark, lake, tmp_path
):
    events = read_table(lake, "stage_events")
    midpoint = len(events) // 2
    watermarked_monitor = HOURLY_ERRORS.with_options(disorder="3 hours")
    live_table = LiveTable(
        spark, watermarked_monitor, tmp_path / "arrivals", tmp_path / "home"
    )
    for index, batch in enumerate(
        [events[:midpoint], events[midpoint:] + events[:midpoint]]
    ):
        write_table(tmp_path / "arrivals" / f"{index}.parquet", "stage_events", batch)
        query = live_table.start()
        query.awaitTermination()

    assert_matches_sql(live_table.read(), lake, plain_sql(HOURLY_ERRORS.summarize))
    [dedup_state] = [
        state
        for state in query.lastProgress.stateOperators
        if state.operatorName == "dedupe"
    ]
    assert dedup_state.numRowsTotal < 50


def test_most_duplicates_are_dropped_before_stateful_dedup(spark, small_lake, tmp_path):
    event = next(
        row for row in read_table(small_lake, "stage_events") if row["stage_no"] == 3
    )
    write_table(tmp_path / "arrivals" / "0.parquet", "stage_events", [event] * 50_000)
    live_table = LiveTable(
        spark, HOURLY_ERRORS, tmp_path / "arrivals", tmp_path / "home"
    )
    query = live_table.start()
    query.awaitTermination()

    assert [row.tries for row in live_table.read().collect()] == [1]
    [dedup_state] = [
        state
        for state in query.lastProgress.stateOperators
        if state.operatorName == "dedupe"
    ]
    assert dedup_state.customMetrics["numDroppedDuplicateRows"] < 50

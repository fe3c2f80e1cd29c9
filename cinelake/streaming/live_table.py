"""Stream Parquet files from an input directory into a keyed output table."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinelake.session import is_local, create_isolated_session
from cinelake.sources.storage import join_path
from cinelake.sources.stored_tables import KeyedTable
from cinelake.sources.tables import SCHEMAS, create_small_frame

# Late events are never dropped, so state is long-lived. RocksDB keeps it off the executor heap,
# and changelog checkpointing makes checkpoint cost proportional to each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation: `summarize` reduces the `source` table to one row per `key`."""

    source: str
    summarize: Callable[[DataFrame], DataFrame]
    key: str

    def with_options(self, **options: object) -> Monitor:
        """Return a copy of this monitor with keyword arguments bound to `summarize`."""
        return replace(self, summarize=functools.partial(self.summarize, **options))


class LiveTable:
    """A monitor's output table and streaming checkpoint, both stored under `output_dir`.

    Each micro-batch upserts the rows that it changed. Those rows contain totals rather than
    deltas, so replaying a batch after a restart is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        monitor: Monitor,
        input_dir: str | os.PathLike,
        output_dir: str | os.PathLike,
    ):
        self._session = _stream_session(spark)
        self._monitor = monitor
        self._arrivals = os.fspath(input_dir)
        self._checkpoint = join_path(output_dir, "checkpoint")
        columns = monitor.summarize(
            create_small_frame(spark, [], SCHEMAS[monitor.source])
        ).dtypes
        schema = ", ".join(" ".join(column) for column in columns)
        self._table = KeyedTable(
            spark, join_path(output_dir, "table"), schema, [monitor.key]
        )

    def start(
        self, *, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if there is one.

        Triggers every `interval` (e.g. "1 minute"); if omitted, processes available data and stops.
        """
        reader = self._session.readStream.schema(SCHEMAS[self._monitor.source])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._monitor.summarize(reader.parquet(self._arrivals))
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _batch_id: self._table.upsert(batch_df))
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last batch, then stop."""
        self.start(files_per_batch=files_per_batch).awaitTermination()

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self._table.read()


def _stream_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session configured for stateful streaming.

    A query has one state store per shuffle partition, and that count is fixed on its first start.
    On a cluster the caller chooses it; in local mode, more partitions than cores would not help.
    """
    local_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return create_isolated_session(
        spark, STATE_SETTINGS | (local_conf if is_local(spark) else {})
    )

"""SparkSession helpers with the recommended settings for the jobs."""

from __future__ import annotations

import contextlib
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cinelake.sources.object_store import ObjectStore

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site triples the cost of building each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    *,
    master: str | None = None,
    store: ObjectStore | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Jobs do not require a session built by this function."""
    builder = SparkSession.builder.appName("cinelake").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
    if store:
        for name, value in store.hadoop_options().items():
            builder = builder.config(f"spark.hadoop.{name}", value)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same cluster with its own temporary views.

    It inherits the caller's configuration, with `settings` applied as overrides.
    """
    session = spark.newSession()
    initial_settings = session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if initial_settings.get(name) != value:
            # Static configs cannot be set at runtime, and already apply to the whole application.
            with contextlib.suppress(AnalysisException):
                session.conf.set(name, value)
    for name, value in settings.items():
        session.conf.set(name, value)
    return session

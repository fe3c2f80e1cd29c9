"""Helpers for running independent Spark queries concurrently and enforcing query timeouts."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

# Number of concurrent queries. A single query leaves the cluster idle between its stages.
DEFAULT_WORKERS = 8

# Spark message prefixes for job cancellation and application shutdown.
CANCELLATION_PATTERN = re.compile(
    r"\[SPARK_JOB_CANCELLED\]|Job \d+ cancelled|SparkContext has been shutdown"
    r"|Cannot call methods on a stopped SparkContext"
)

# Spark error messages for unreadable storage, lost shuffle files and lost executors.
CLUSTER_ERROR_PATTERN = re.compile(
    r"\[FAILED_READ_FILE|Job aborted due to stage failure: [^\[]*"
    r"(ExecutorLostFailure|FetchFailed|maximum allowable number of times)"
)

# SQLSTATE classes that indicate a query or data error, regardless of the underlying Java exception.
SQL_ERROR_PATTERN = re.compile(r"\[[A-Z_.]+\].*?SQLSTATE: (2[123]|42|P0)", re.DOTALL)

Item = TypeVar("Item")
Product = TypeVar("Product")


class ClusterFault(RuntimeError):
    """A storage or executor failure. It does not imply a bad query, so the query can be retried."""


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Product], items: Iterable[Item]
) -> list[Product]:
    """Map `func` over a small collection in a thread pool, returning results in input order."""
    with ThreadPoolExecutor(DEFAULT_WORKERS) as pool:
        futures = [_submit(pool, spark, func, item) for item in items]
    return [future.result() for future in futures]


def submit_each(
    requests_df: DataFrame,
    handler: Callable[[Row], None],
    workers: int = DEFAULT_WORKERS,
) -> None:
    """Call `handler` in a thread pool for each request row, such as a SQL statement to run.

    Executors cannot start queries, so rows are fetched to the driver as threads become free. The
    first exception stops further submissions and is re-raised once in-flight requests finish.
    """
    with ThreadPoolExecutor(workers) as pool:
        running = set()
        for request in requests_df.toLocalIterator():
            if len(running) == workers:
                finished, running = wait(running, return_when=FIRST_COMPLETED)
                for future in finished:
                    future.result()
            running.add(_submit(pool, requests_df.sparkSession, handler, request))
        for future in running:
            future.result()


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, func: Callable, item: object
) -> Future:
    """Submit `func(item)` with its own copy of the caller's job group, tags and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(func), item)


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel the Spark jobs this thread runs inside the block after `seconds`, if set.

    Raises `TimeoutError` on timeout. External cancellation raises `InterruptedError`, and a storage
    failure or lost executor raises `ClusterFault`; neither of these indicates a query error.
    """
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # Cancel repeatedly: a query runs several jobs, and one cancellation may land between them.
        while not finished.wait(0.5 if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)

    sc.addJobTag(job_tag)
    if seconds is not None:
        threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except (Py4JJavaError, PySparkException) as exc:
        if timed_out.is_set():
            raise TimeoutError(f"The query took more than {seconds} seconds.") from exc
        for message, is_io_error in _iter_java_causes(spark, exc):
            if SQL_ERROR_PATTERN.match(message):
                break
            if CANCELLATION_PATTERN.match(message):
                raise InterruptedError("The query was stopped from outside.") from exc
            if is_io_error or CLUSTER_ERROR_PATTERN.match(message):
                raise ClusterFault(message.partition("\n")[0]) from exc
        raise
    finally:
        finished.set()
        sc.removeJobTag(job_tag)


def _iter_java_causes(
    spark: SparkSession, exc: Exception
) -> Iterator[tuple[str, bool]]:
    """Yield `(message, is_io_error)` for each Java exception in the chain, outermost first."""
    io_exception_class = spark._jvm.java.io.IOException._java_lang_class
    cause = getattr(exc, "java_exception", None) or getattr(exc, "_origin", None)
    while cause is not None:
        yield cause.getMessage() or "", io_exception_class.isInstance(cause)
        cause = cause.getCause()

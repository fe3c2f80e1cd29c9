"""Reference SQL queries that define each job's expected output.

Each query is named after its job and lives in the `sql` folder of the job's package. The queries
use the job's default parameters and are written in DuckDB's dialect, for clarity rather than
scale. The tests validate each job against its query.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def plain_sql(job: Callable) -> str:
    """Load a job's reference SQL. Raises `FileNotFoundError` if the job has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0] or job.__module__
    return (
        resources.files(package)
        .joinpath("sql", f"{job.__name__}.sql")
        .read_text("utf-8")
    )

"""A versioned commit log that allows an output to be replaced without deleting data.

New data is written to its own directory, then made current by a small commit record under
`_versions`. If a job is interrupted, the previous version stays current, and readers of that
version are never affected. Each output supports only one writer at a time.
"""

from __future__ import annotations

import bisect
import json
import os
import re
import time
import uuid

from pyspark.sql import SparkSession

from cinelake.sources.storage import Location


class VersionHistory:
    """The commit log for the output at `path`."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._records = Location(spark, path) / "_versions"

    def number(self) -> int:
        """Return the current version number, or 0 before the first commit.

        Versions are contiguous, so an exponential search finds the latest without listing the
        commit log, which can be long for a streaming output.
        """

        def is_missing(version: int) -> bool:
            return not (self._records / _record_name(version)).exists()

        upper = 1
        while not is_missing(upper):
            upper *= 2
        return (
            bisect.bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing)
            - 1
        )

    def current(self) -> dict | None:
        return self.record(self.number())

    def record(self, version: int) -> dict | None:
        return (
            json.loads((self._records / _record_name(version)).read_text())
            if version
            else None
        )

    def number_at(self, as_of: float) -> int:
        """Return the version number that was current at `as_of`, a Unix timestamp in seconds."""
        versions = range(1, self.number() + 1)
        return bisect.bisect(
            versions, as_of, key=lambda v: self.record(v).get("published_at", 0)
        )

    def new_folder_name(self) -> str:
        """Return a directory name for the next version that no aborted write can have used."""
        return f"v{self.number() + 1:08}-{uuid.uuid4().hex[:8]}"

    @staticmethod
    def number_of_folder(dir_name: str) -> int:
        """Parse the version number from a data directory name; return 0 if it does not match."""
        match = re.fullmatch(r"v(\d{8})-[0-9a-f]{8}", dir_name)
        return int(match[1]) if match else 0

    def publish(self, record: dict) -> None:
        payload = json.dumps({**record, "published_at": time.time()})
        self._records.add_text_file(_record_name(self.number() + 1), payload)


def _record_name(version: int) -> str:
    return f"{version:08}.json"

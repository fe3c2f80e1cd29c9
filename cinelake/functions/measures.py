"""Percentages, durations and calendar buckets, computed without floating-point drift."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded half up to one decimal place.

    Returns 0 if `total` is 0.
    """
    tenths = F.call_function("div", count * 2000 + total, total * 2)
    return F.when(total > 0, tenths / 10).otherwise(0.0)


def seconds_between(start: Column, end: Column, decimals: int = 6) -> Column:
    """Return the seconds between two `timestamp_ntz` values, rounded half away from zero."""
    return F.round((end - start).cast("decimal(20, 6)"), decimals).cast("double")


def hour_start(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` value to the hour.

    `date_trunc` would convert through the session time zone and shift timestamps in a DST gap.
    """
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def to_utc_instant(timestamp: Column) -> Column:
    """Interpret a `timestamp_ntz` value as UTC, regardless of the session time zone.

    Returns the `timestamp` type, which watermarks require.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds((timestamp - epoch).cast("decimal(20, 6)"))


def decade(year: Column) -> Column:
    """Round a year down to the start of its decade."""
    return year - F.pmod(year, F.lit(10))

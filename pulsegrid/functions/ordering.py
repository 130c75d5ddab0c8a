"""Orderings and time buckets shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000


def sequence_key(seq: Column) -> Column:
    """Sort key that orders decimal sequence numbers as integers of any length.

    Leading zeros are dropped; a shorter number is smaller, equal lengths
    compare as text.
    """
    stripped = F.regexp_replace(seq, r"^0+(?=[0-9])", "")
    return F.struct(F.length(stripped).alias("digits"), stripped.alias("value"))


def floor_millis(millis: Column, step_ms: int) -> Column:
    """Start of the ``step_ms`` bucket, aligned to the epoch, holding ``millis``."""
    return millis - F.pmod(millis, F.lit(step_ms))


def window_end_millis(ts: Column, size_ms: int = MINUTE_MS) -> Column:
    """Exclusive end, in epoch milliseconds, of the tumbling window holding ``ts``."""
    return floor_millis(F.unix_millis(ts), size_ms) + F.lit(size_ms)


def bucket_start(ts: Column, step_ms: int) -> Column:
    """Start of the epoch-aligned ``step_ms`` bucket holding ``ts``, as a timestamp."""
    return F.timestamp_millis(floor_millis(F.unix_millis(ts), step_ms))


def utc_year(ts: Column) -> Column:
    """Calendar year of ``ts`` in UTC, whatever the session time zone."""
    return F.year(F.to_utc_timestamp(ts, F.current_timezone()))

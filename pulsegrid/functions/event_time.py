"""Event time from a reading's timestamp text.

After stripping characters at or below U+0020 from both ends, the first rule
that applies sets the time:

1. NULL or empty text: the fallback.
2. ``yyyy-MM-dd HH:mm:ss``, a real date and time, read as UTC (``text``).
3. An ISO-8601 instant ``yyyy-MM-ddTHH:mm[:ss[.f{1,9}]]`` with ``Z`` or an
   offset ``+HH:mm``/``-HH:mm``, truncated to milliseconds (``iso``).
4. An optionally signed integer: epoch milliseconds in years 1 to 9999
   (``epoch_ms``). Digits are never seconds.
5. Anything else: the fallback.

The fallback is a column given by the caller, normally the record's arrival
time, which unlike the wall clock is replayable. Every text that is read as a time
has a zone, so the session time zone does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})$"
DIGITS = r"^[+-]?[0-9]+$"
EDGES = "".join(map(chr, range(0x21)))

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

SOURCES = ("text", "iso", "epoch_ms", "fallback")


def strip_edges(text: Column) -> Column:
    """Remove characters at or below U+0020 (spaces, tabs, controls) at both ends."""
    return F.btrim(text, F.lit(EDGES))


def _instant_ms(text: Column) -> Column:
    """Epoch milliseconds of a date and time with a zone, NULL if there is no such date, time or zone."""
    return F.unix_millis(text.try_cast("timestamp"))


def with_event_time(
    df: DataFrame,
    text_col: str = "timestamp",
    fallback: Column | None = None,
    time_col: str = "event_time",
    source_col: str = "event_time_source",
) -> DataFrame:
    """Add ``time_col`` (never NULL when the fallback is not) and ``source_col``."""
    if fallback is None:
        fallback = F.col("approximate_arrival_timestamp")
    keep = [F.col(c) for c in df.columns]
    t, p, i, e = (F.col(c) for c in ("_tc", "_plain_ms", "_iso_ms", "_epoch_ms"))
    clean = df.select(*keep, strip_edges(F.col(text_col)).alias("_tc"))
    # A text has one shape at most, and nearly all have the first one: the others are only tried without it.
    plain = clean.select(*keep, t, F.when(t.rlike(PLAIN), _instant_ms(F.concat(t, F.lit("Z")))).alias("_plain_ms"))
    with_seconds = F.when(F.substring(t, 17, 1) == ":", t).otherwise(F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substring(t, 17, 6)))
    iso = plain.select(*keep, t, p, F.when(p.isNull() & t.rlike(ISO), _instant_ms(with_seconds)).alias("_iso_ms"))
    digits = F.when(p.isNull() & i.isNull() & t.rlike(DIGITS), t.try_cast("long"))
    numbered = iso.select(*keep, p, i, digits.alias("_epoch_ms"))
    resolved = numbered.select(*keep, p, i, F.when(e.between(MIN_EPOCH_MS, MAX_EPOCH_MS), e).alias("_epoch_ms"))
    source = (
        F.when(p.isNotNull(), F.lit("text"))
        .when(i.isNotNull(), F.lit("iso"))
        .when(e.isNotNull(), F.lit("epoch_ms"))
        .otherwise(F.lit("fallback"))
    )
    event_time = F.coalesce(F.timestamp_millis(F.coalesce(p, i, e)), fallback)
    return resolved.select(*keep, event_time.alias(time_col), source.alias(source_col))

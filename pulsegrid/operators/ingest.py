"""Record-level operators: decode, validate and de-duplicate stream records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.payload import decode_utf8, with_single_json_value
from pulsegrid.schemas import METADATA_COLUMNS, RECORD_KEY


def decode_payload(records: DataFrame) -> DataFrame:
    """The four metadata columns plus ``payload``, the data decoded as UTF-8.

    ``payload`` is NULL when the bytes are not valid UTF-8. No trimming or
    normalisation: a byte-order mark or NUL stays in the text.
    """
    return records.select(*METADATA_COLUMNS, decode_utf8(F.col("data")).alias("payload"))


def filter_valid_json(records: DataFrame) -> DataFrame:
    """Records whose payload is exactly one JSON value; others vanish silently."""
    checked = with_single_json_value(decode_payload(records))
    return checked.where(F.col("_value").isNotNull()).drop("_value")


def dedup_records(records: DataFrame, horizon: str = "24 hours") -> DataFrame:
    """Each ``(shard_id, sequence_number)`` once.

    Redelivered copies are equal in every column, so any copy may survive;
    retried sends carry a new sequence number and stay. On a stream, a record
    is remembered for ``horizon`` from when it was read. Nothing is dropped for
    its age: a catch-up over old records keeps them all.
    """
    if records.isStreaming:
        return (
            records.withColumn("_read_at", F.current_timestamp())
            .withWatermark("_read_at", horizon)
            .dropDuplicatesWithinWatermark(RECORD_KEY)
            .drop("_read_at")
        )
    return copies_once(records)


def copies_once(df: DataFrame) -> DataFrame:
    """One row per record for a batch frame derived row by row from stream records.

    Rows with the same ``(shard_id, sequence_number)`` are redelivered copies,
    equal in every column, and so is anything computed from them row by row.
    ``distinct`` over all columns therefore keeps one row per record; unlike
    keeping the first row per key it plans as a hash aggregate whose partial
    step runs before the shuffle, so a heavily redelivered record is collapsed
    map-side.
    """
    return df.distinct()

# The same results stated in SQL (DuckDB), over the tables registered as views under their names.

RECORDS_SQL = "SELECT approximate_arrival_timestamp, partition_key, shard_id, sequence_number, data FROM stream_records"

RECORDS_ONCE_SQL = """
SELECT approximate_arrival_timestamp, partition_key, shard_id, sequence_number, data
FROM stream_records
QUALIFY row_number() OVER (PARTITION BY shard_id, sequence_number) = 1
"""

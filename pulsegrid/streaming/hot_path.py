"""Hot path: an incrementally refreshed view of typed readings.

Each refresh is a checkpointed streaming run over what has arrived
(``availableNow``): it appends only records not yet in the view, each
``(shard_id, sequence_number)`` once within the 24-hour retention horizon,
and logs the refresh (time and state) to a refresh log table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulsegrid import schemas
from pulsegrid.operators import ingest, view
from pulsegrid.sinks import tables as sinks

REFRESH_LOG_SCHEMA = (
    "refresh_id long, database_name string, schema_name string, name string, "
    "refresh_type string, state string, last_refresh_time timestamp"
)


def view_stream(records: DataFrame, horizon: str = "24 hours") -> DataFrame:
    """The hot view over a record stream, each record once within ``horizon``."""
    return view.telemetry_view(ingest.dedup_records(records, horizon))


def start_view(records: DataFrame, target: str, checkpoint: str, trigger: str | None = "availableNow") -> StreamingQuery:
    writer = (
        view_stream(records).writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    return sinks._trigger(writer, trigger).start()


def read_view(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(schemas.VIEW_DDL).parquet(target)


def _log_refresh(spark: SparkSession, log_path: str, name: str, state: str, refresh_type: str) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    refresh_id = int(now.timestamp() * 1_000_000)
    row = [(refresh_id, "pulsegrid", "public", name, refresh_type, state, now)]
    spark.createDataFrame(row, REFRESH_LOG_SCHEMA).write.mode("append").parquet(log_path)


def refresh_view(
    spark: SparkSession,
    records: DataFrame,
    target: str,
    checkpoint: str,
    refresh_log: str,
    name: str = "live_readings",
    refresh_type: str = "Manual",
) -> DataFrame:
    """Run one refresh on demand and return the stored view.

    A repeat refresh on unchanged input adds no rows. Every attempt is logged
    with its end time and state (``Success`` or ``Failed``).
    """
    try:
        start_view(records, target, checkpoint).awaitTermination()
    except Exception:
        _log_refresh(spark, refresh_log, name, "Failed", refresh_type)
        raise
    _log_refresh(spark, refresh_log, name, "Success", refresh_type)
    return read_view(spark, target)


def read_refresh_log(spark: SparkSession, refresh_log: str) -> DataFrame:
    return spark.read.schema(REFRESH_LOG_SCHEMA).parquet(refresh_log)

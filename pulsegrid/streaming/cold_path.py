"""Cold path: stream records into 1-minute per-sensor window averages.

records --parse--> readings --event time--> watermark (10 s) --> window
--dedup per record and window--> average --> append once to the table.

Records are de-duplicated on ``(shard_id, sequence_number, window)``: copies of
a record share their event time and so their window, and keying the state on
the window lets it expire exactly when the window closes, by the same rule the
aggregation uses, without dropping a reading whose window is still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegrid import schemas
from pulsegrid.functions.ordering import MINUTE_MS
from pulsegrid.operators import ingest
from pulsegrid.operators import readings as cold
from pulsegrid.operators import windows
from pulsegrid.schemas import AGGREGATE_COLUMNS, RECORD_KEY
from pulsegrid.sinks import tables as sinks

DELAY = "10 seconds"
COMMIT_INTERVAL = "60 seconds"


def watermarked_aggregates(records: DataFrame, delay: str = DELAY, size_ms: int = MINUTE_MS) -> DataFrame:
    """Window averages of a record stream, emitted once per window in append mode.

    A window is emitted when the watermark (greatest event time seen minus
    ``delay``) reaches its end; readings arriving for a closed window are
    dropped. Works on batch input too, where every window is emitted.
    """
    readings = cold.resolve_event_time(cold.parse_readings(records))
    if not readings.isStreaming:
        return windows.tumbling_aggregates(cold.dedup_narrow(readings), size_ms)
    windowed = readings.withWatermark("event_time", delay).withColumn(
        "window", F.window("event_time", f"{size_ms} milliseconds")
    )
    once = windowed.dropDuplicates(RECORD_KEY + ["window"])
    agg = once.groupBy("sensor_id", "window").agg(
        F.avg("temperature").alias("avg_temperature"),
        F.avg(F.col("air_quality_index").cast("double")).alias("avg_air_quality"),
        F.count(F.lit(1)).alias("event_count"),
    )
    out = agg.select(
        "sensor_id", "avg_temperature", "avg_air_quality", "event_count",
        F.unix_millis(F.col("window.end")).alias("event_time_millis"),
    )
    return windows.to_aggregate_rows(out).select(*AGGREGATE_COLUMNS)


def print_aggregates(spark: SparkSession, target: str, checkpoint: str, trigger: str | None = "availableNow") -> StreamingQuery:
    """Print every row that the stream appends to the table, from the executors that read it."""
    aggregates = spark.readStream.schema(schemas.AGGREGATE).parquet(target)

    # Defined here so it ships to the Python workers by value.
    def print_rows(rows) -> None:
        for row in rows:
            print(f"aggregate {row.asDict()}")

    writer = aggregates.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _id: batch.foreachPartition(print_rows)
    )
    return sinks._trigger(writer, trigger).start()


def run_cold_path(
    records: DataFrame,
    target: str,
    quarantine: str,
    checkpoint_root: str,
    trigger: str | None = COMMIT_INTERVAL,
) -> list[StreamingQuery]:
    """Start the cold path over a record stream.

    Rejected records go to ``quarantine`` under error-type and year folders
    and never stop the job; closed windows are appended once to ``target``.
    Each output keeps its own checkpoint, so a restart on the same
    ``checkpoint_root`` resumes from the saved offsets and open windows.
    """
    rejected = ingest.dedup_records(cold.rejected_records(records))
    aggregates = watermarked_aggregates(records)
    return [
        sinks.route_errors(rejected, quarantine, f"{checkpoint_root}/quarantine", trigger),
        sinks.append_aggregates(aggregates, target, f"{checkpoint_root}/aggregates", trigger),
    ]


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()

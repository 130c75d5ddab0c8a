"""Record-by-record watermark replay in arrival order.

Replaying readings one at a time in arrival order (arrival time, shard,
sequence number as an integer), the watermark before a reading is the greatest
event time among all earlier readings minus the delay. A reading is late when
its window's end is at or before that watermark.

The greatest-earlier value is a global running maximum. Rather than one
unpartitioned window over every reading, the readings are range-partitioned on
the replay order itself. That key is unique per record, so the partitions stay
balanced however arrivals cluster (a burst in one second, one shard or one
sensor). Then:

1. each partition's greatest event time, one row per partition;
2. a running maximum over those few rows gives, per partition, the greatest
   event time of all earlier partitions (broadcast back: one row per partition);
3. a running maximum inside each partition finishes the replay.

The partitioned rows are written once to the shared checkpoint folder, which
fixes each row's partition for both branches and cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.ordering import MINUTE_MS, floor_millis, sequence_key
from pulsegrid.session import materialize

ORDER = ["_arrival_ms", "shard_id", "_seq"]


def replay_watermarks(
    readings: DataFrame, delay_ms: int = 10_000, size_ms: int = MINUTE_MS, partitions: int | None = None,
    newest_ms: int | None = None,
) -> DataFrame:
    """Every reading with ``window_end_millis``, ``watermark_millis`` and ``late``.

    ``readings`` holds each record once, with ``approximate_arrival_timestamp``,
    ``shard_id``, ``sequence_number`` and ``event_time``. ``partitions``
    defaults to the session's shuffle partitions. ``newest_ms`` is the greatest event
    time among readings that came before all of these, if there were any.
    """
    spark = readings.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = readings.select(
        "*",
        F.unix_millis("event_time").alias("_event_ms"),
        F.unix_millis("approximate_arrival_timestamp").alias("_arrival_ms"),
        sequence_key(F.col("sequence_number")).alias("_seq"),
    )
    ranged = materialize(
        keyed.repartitionByRange(n, *ORDER).withColumn("_part", F.spark_partition_id()), "replay"
    )
    parts = ranged.groupBy("_part").agg(F.max("_event_ms").alias("_part_max"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before_part = parts.select("_part", F.max("_part_max").over(earlier).alias("_before_part"))
    in_part = Window.partitionBy("_part").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    replayed = ranged.join(F.broadcast(before_part), "_part").withColumn(
        "_max_before", F.greatest("_before_part", F.max("_event_ms").over(in_part), F.lit(newest_ms).cast("long"))
    )
    window_end = floor_millis(F.col("_event_ms"), size_ms) + F.lit(size_ms)
    watermark = F.col("_max_before") - F.lit(delay_ms)
    out = replayed.select(
        *readings.columns,
        window_end.alias("window_end_millis"),
        watermark.alias("watermark_millis"),
    )
    return out.withColumn(
        "late", F.coalesce(F.col("window_end_millis") <= F.col("watermark_millis"), F.lit(False))
    )


def drop_late_readings(readings: DataFrame, delay_ms: int = 10_000, size_ms: int = MINUTE_MS) -> DataFrame:
    """The readings a record-by-record replay drops as late, with the watermark met."""
    replayed = replay_watermarks(readings, delay_ms, size_ms)
    return replayed.where("late").select(
        "shard_id", "sequence_number", "sensor_id", "event_time", "window_end_millis",
        F.timestamp_millis("watermark_millis").alias("watermark"),
    )


def late_reading_report(readings: DataFrame, delay_ms: int = 10_000, size_ms: int = MINUTE_MS) -> DataFrame:
    """Per sensor: readings, late readings and the greatest lateness in milliseconds."""
    replayed = replay_watermarks(readings, delay_ms, size_ms)
    late = F.col("late")
    return replayed.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(late, F.lit(1))).alias("late_readings"),
        F.max(F.when(late, F.col("watermark_millis") - F.col("window_end_millis"))).alias("max_lateness_ms"),
    )

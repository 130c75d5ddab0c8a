"""Per-sensor aggregation: event-time windows, whole-history means and roll-ups.

A window is ``[start, end)`` aligned to the epoch and is stamped with its
exclusive end in epoch milliseconds. Missing measures were already set to 0 by
the parse, so they count toward the mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.ordering import HOUR_MS, MINUTE_MS, floor_millis, window_end_millis
from pulsegrid.schemas import AGGREGATE_COLUMNS


def _means() -> list[Column]:
    return [
        F.avg("temperature").alias("avg_temperature"),
        F.avg(F.col("air_quality_index").cast("double")).alias("avg_air_quality"),
        F.count(F.lit(1)).alias("event_count"),
    ]


def tumbling_aggregates(readings: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Mean temperature, mean AQI and count per sensor and tumbling window.

    Batch input is bucketed with integer arithmetic; streaming input uses
    ``window()`` so the state store can close windows by watermark.
    """
    if readings.isStreaming:
        win = F.window("event_time", f"{size_ms} milliseconds")
        grouped = readings.groupBy(F.col("sensor_id"), win.alias("window")).agg(*_means())
        return grouped.select(
            "sensor_id", "avg_temperature", "avg_air_quality", "event_count",
            F.unix_millis(F.col("window.end")).alias("event_time_millis"),
        )
    keyed = readings.withColumn("event_time_millis", window_end_millis(F.col("event_time"), size_ms))
    return keyed.groupBy("sensor_id", "event_time_millis").agg(*_means()).select(*AGGREGATE_COLUMNS)


def _required(col: str) -> Column:
    return F.when(F.col(col).isNull(), F.raise_error(F.lit(f"aggregate column {col} is NULL"))).otherwise(
        F.col(col)
    ).alias(col)


def to_aggregate_rows(windows: DataFrame) -> DataFrame:
    """The table's five columns in order; a NULL in any of them fails the job."""
    return windows.select(*[_required(c) for c in AGGREGATE_COLUMNS])


def sensor_averages(readings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Means and count per key over all readings (partial then final aggregate)."""
    keys = keys or ["sensor_id"]
    return readings.groupBy(*keys).agg(*_means())


def _weighted() -> list[Column]:
    n = F.col("event_count")
    total = F.sum(n)
    return [
        (F.sum(F.col("avg_temperature") * n) / total).alias("avg_temperature"),
        (F.sum(F.col("avg_air_quality") * n) / total).alias("avg_air_quality"),
        total.alias("event_count"),
        F.count(F.lit(1)).alias("merged_rows"),
    ]


def merge_aggregates(aggregates: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Count-weighted roll-up of stored rows; never a mean of means."""
    keys = keys or ["sensor_id"]
    return aggregates.groupBy(*keys).agg(*_weighted())


def one_row_per_window(aggregates: DataFrame) -> DataFrame:
    """Stored rows merged to one per sensor and window, in the table's columns.

    Rows equal in all columns are replays of one. The others are partial results of
    their window: counts add up and means are weighted by them. A window with one
    such row keeps its values as they are.
    """
    alone = F.count(F.lit(1)) == 1
    temperature, air_quality, count, _ = _weighted()
    merged = aggregates.select(*AGGREGATE_COLUMNS).distinct().groupBy("sensor_id", "event_time_millis").agg(
        F.when(alone, F.max("avg_temperature")).otherwise(temperature).alias("avg_temperature"),
        F.when(alone, F.max("avg_air_quality")).otherwise(air_quality).alias("avg_air_quality"),
        count,
    )
    return merged.select(*AGGREGATE_COLUMNS)


def hourly_sensor_rollup(aggregates: DataFrame) -> DataFrame:
    """Count-weighted means per sensor and UTC hour of each window's start."""
    start = F.col("event_time_millis") - F.lit(MINUTE_MS)
    hour = F.timestamp_millis(floor_millis(start, HOUR_MS))
    return merge_aggregates(aggregates.withColumn("hour_start", hour), ["sensor_id", "hour_start"])


def windows_with_latest(readings: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Tumbling aggregates with ``latest_ms``, the greatest event time in each window."""
    keyed = readings.withColumn("event_time_millis", window_end_millis(F.col("event_time"), size_ms))
    return keyed.groupBy("sensor_id", "event_time_millis").agg(
        *_means(), F.max(F.unix_millis("event_time")).alias("latest_ms")
    )


def _split_at_final_watermark(readings: DataFrame, delay_ms: int, size_ms: int, open_side: bool) -> DataFrame:
    # The final watermark comes from the per-window latest event time, so the
    # scalar subquery reuses the aggregation's shuffle instead of re-reading
    # every reading.
    windows = windows_with_latest(readings, size_ms)
    final = windows.select(F.max("latest_ms") - F.lit(delay_ms)).scalar()
    end = F.col("event_time_millis")
    kept = windows.where(end > final if open_side else end <= final)
    return kept.select(*AGGREGATE_COLUMNS)


def open_windows_at_end(readings: DataFrame, delay_ms: int = 10_000, size_ms: int = MINUTE_MS) -> DataFrame:
    """Windows whose end lies after the final watermark (greatest event time
    minus the delay), with their contents so far."""
    return _split_at_final_watermark(readings, delay_ms, size_ms, open_side=True)


def closed_windows_at_end(readings: DataFrame, delay_ms: int = 10_000, size_ms: int = MINUTE_MS) -> DataFrame:
    """Windows at or before the final watermark: what a stream has emitted by the end."""
    return _split_at_final_watermark(readings, delay_ms, size_ms, open_side=False)


# The same results stated in SQL (DuckDB), over the tables registered as views under their names.

MERGED_AGGREGATES_SQL = """
SELECT sensor_id,
       sum(avg_temperature * event_count) / sum(event_count) AS avg_temperature,
       sum(avg_air_quality * event_count) / sum(event_count) AS avg_air_quality,
       sum(event_count) AS event_count,
       count(*) AS merged_rows
FROM sensor_aggregates
GROUP BY sensor_id
"""

HOURLY_ROLLUP_SQL = """
SELECT sensor_id,
       make_timestamptz(((event_time_millis - 60000) // 3600000) * 3600000 * 1000) AS hour_start,
       sum(avg_temperature * event_count) / sum(event_count) AS avg_temperature,
       sum(avg_air_quality * event_count) / sum(event_count) AS avg_air_quality,
       sum(event_count) AS event_count,
       count(*) AS merged_rows
FROM sensor_aggregates
GROUP BY 1, 2
"""

# Over all stored windows, those of the live span included.
ONE_ROW_PER_WINDOW_SQL = """
WITH stored AS (SELECT * FROM sensor_aggregates UNION SELECT * FROM live_aggregates)
SELECT sensor_id,
       sum(avg_temperature * event_count) / sum(event_count) AS avg_temperature,
       sum(avg_air_quality * event_count) / sum(event_count) AS avg_air_quality,
       sum(event_count) AS event_count,
       event_time_millis
FROM stored
GROUP BY sensor_id, event_time_millis
"""

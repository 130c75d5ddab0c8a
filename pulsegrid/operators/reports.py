"""Reports on the outputs' completeness and on the sensors' behaviour over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.ordering import MINUTE_MS, floor_millis
from pulsegrid.operators import windows

# Means that differ by no more than this agree: sums of doubles depend on their order.
TOLERANCE = 1e-6


def window_revision_report(stored: DataFrame, readings: DataFrame, delay_ms: int = 10_000) -> DataFrame:
    """Closed windows whose stored means differ from those of ``readings``.

    ``status`` is ``missing`` for a window that is not stored, ``surplus`` for one
    without readings, else ``differs``. All rows stored for a window merge,
    weighted by count. Windows that end after the greatest event time minus
    ``delay_ms`` are open and left out. Without readings nothing is closed.
    """
    key = ["sensor_id", "event_time_millis"]
    measures = ["avg_temperature", "avg_air_quality", "event_count"]
    recomputed = windows.windows_with_latest(readings)
    closed = recomputed.select(F.max("latest_ms") - F.lit(delay_ms)).scalar()
    old = windows.merge_aggregates(stored, key).select(*key, *[F.col(c).alias(f"stored_{c}") for c in measures])
    new = recomputed.select(*key, *[F.col(c).alias(f"batch_{c}") for c in measures])
    both = old.join(new, key, "full").where(F.col("event_time_millis") <= closed)

    def moved(name: str):
        return F.abs(F.col(f"stored_{name}") - F.col(f"batch_{name}")) > TOLERANCE

    status = (
        F.when(F.col("stored_event_count").isNull(), "missing")
        .when(F.col("batch_event_count").isNull(), "surplus")
        .when(moved("avg_temperature") | moved("avg_air_quality"), "differs")
    )
    pairs = [f"{side}_{name}" for name in measures for side in ("stored", "batch")]
    return both.select(*key, status.alias("status"), *pairs).where(F.col("status").isNotNull())


def air_quality_episodes(aggregates: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Each sensor's unbroken runs of minutes with a mean air quality index above ``threshold``.

    ``aggregates`` has one row per sensor and 1-minute window. A minute at or below
    the threshold, or one without readings, ends a run.
    """
    end = F.col("event_time_millis")
    place = F.row_number().over(Window.partitionBy("sensor_id").orderBy(end))
    # Successive minutes keep the same distance from their place in the order.
    runs = aggregates.where(F.col("avg_air_quality") > threshold).withColumn("_run", end - place * F.lit(MINUTE_MS))
    readings = F.sum("event_count")
    return runs.groupBy("sensor_id", "_run").agg(
        F.timestamp_millis(F.min(end) - F.lit(MINUTE_MS)).alias("episode_start"),
        F.timestamp_millis(F.max(end)).alias("episode_end"),
        F.count(F.lit(1)).alias("minutes"),
        readings.alias("readings"),
        (F.sum(F.col("avg_air_quality") * F.col("event_count")) / readings).alias("mean_air_quality"),
        F.max("avg_air_quality").alias("peak_air_quality"),
    ).drop("_run")


def sensor_silence_report(readings: DataFrame, limit_ms: int = MINUTE_MS) -> DataFrame:
    """Stretches longer than ``limit_ms`` in which a sensor sent nothing.

    A stretch lies between two arrivals, or between the sensor's last arrival and
    the newest of all sensors (``heard_again`` is then NULL). Repeated records
    change nothing.

    No silence fits between two arrivals in the same stretch of ``limit_ms``, so
    the first and last arrival of each are enough: a busy sensor is reduced before
    the shuffle.
    """
    arrival = F.col("approximate_arrival_timestamp")
    spans = readings.groupBy("sensor_id", floor_millis(F.unix_millis(arrival), limit_ms).alias("_part")).agg(
        F.min(arrival).alias("_first"), F.max(arrival).alias("last_heard")
    )
    newest = spans.select(F.max("last_heard")).scalar()
    following = F.lead("_first").over(Window.partitionBy("sensor_id").orderBy("_part"))
    silences = spans.select("sensor_id", "last_heard", following.alias("heard_again"))
    length = F.unix_millis(F.coalesce("heard_again", newest)) - F.unix_millis("last_heard")
    return silences.withColumn("silence_ms", length).where(F.col("silence_ms") > limit_ms)


def delivery_reconciliation(due: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """Rows that each output was due and holds, by ``year``, and whether the two are equal."""
    def count(rows: DataFrame, output: str, kind: str) -> DataFrame:
        held = F.lit(1 if kind == "stored" else 0)
        return rows.groupBy("year").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(output).alias("output"), "year", (F.col("n") * (1 - held)).alias("due"), (F.col("n") * held).alias("stored")
        )

    parts = [count(rows, name, "due") for name, rows in due.items()] + [count(rows, name, "stored") for name, rows in stored.items()]
    totals = reduce(DataFrame.unionByName, parts).groupBy("output", "year").agg(
        F.sum("due").alias("due_records"), F.sum("stored").alias("stored_records")
    )
    return totals.withColumn("balanced", F.col("due_records") == F.col("stored_records"))

"""Stored windows that are corrected when readings arrive after their window has closed.

Every micro-batch is replayed reading by reading, from the greatest event time of all
earlier batches, so which readings are late doesn't depend on how the stream is cut.
Each window's sums, timely and late readings apart, are kept as one small addition per
batch. A batch stores the windows that it closed, and the closed ones that it has late
readings for, as a revision of the aggregate table.

A batch counts from the moment its description is in place, one atomic rename. One
that is repeated after that changes nothing; one that failed before is worked out again
from the same state and stores the same rows.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegrid.functions.ordering import HOUR_MS, MINUTE_MS, floor_millis
from pulsegrid.operators import ingest, lateness, readings as cold
from pulsegrid.operators.windows import to_aggregate_rows
from pulsegrid.schemas import RECORD_KEY
from pulsegrid.session import materialize
from pulsegrid.sinks import tables as sinks
from pulsegrid.sources.tables import WINDOW_KEY, file_names, path_exists, write_once

DELAY_MS = 10_000

# Additions that are merged into one once there are this many.
MERGED_AFTER = 50

# What the replay and the sums need of a reading.
READING_COLUMNS = [*RECORD_KEY, "approximate_arrival_timestamp", "sensor_id", "temperature", "air_quality_index", "event_time"]

SUMS = ["temperature", "air_quality", "readings", "late_temperature", "late_air_quality", "late_readings"]
SUMS_SCHEMA = (
    "sensor_id string, event_time_millis bigint, temperature double, air_quality double, readings bigint, "
    "late_temperature double, late_air_quality double, late_readings bigint, hour bigint"
)
STATE_SCHEMA = "batch bigint, newest_ms bigint, folders array<string>"


class State(NamedTuple):
    """The last batch taken in, the greatest event time up to it, and the folders with the windows' sums."""

    batch: int = -1
    newest_ms: int | None = None
    folders: list[str] = []


def read_state(spark: SparkSession, path: str) -> State:
    batches = [int(name.split(".")[0]) for name in file_names(spark, f"{path}/batches") if name.endswith(".json")]
    if not batches:
        return State()
    return State(*spark.read.schema(STATE_SCHEMA).json(f"{path}/batches/{max(batches)}.json").first())


def _added(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour", *WINDOW_KEY).agg(*(F.sum(c).alias(c) for c in SUMS))


def _sums(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Each window's sums in ``folders``, one row for each folder that has it."""
    parts = [spark.read.schema(SUMS_SCHEMA).parquet(folder) for folder in folders]
    out = spark.createDataFrame([], SUMS_SCHEMA)
    for part in parts:
        out = out.unionByName(part)
    return out


def _window_sums(replayed: DataFrame) -> DataFrame:
    """Sums per window of readings that are marked ``late`` or not."""
    late, air_quality = F.col("late"), F.col("air_quality_index").cast("double")
    total = lambda kind, value: F.sum(F.when(kind, value))
    return replayed.groupBy("sensor_id", F.col("window_end_millis").alias("event_time_millis")).agg(
        total(~late, F.col("temperature")).alias("temperature"), total(~late, air_quality).alias("air_quality"),
        F.count_if(~late).alias("readings"),
        total(late, F.col("temperature")).alias("late_temperature"), total(late, air_quality).alias("late_air_quality"),
        F.count_if(late).alias("late_readings"),
    ).withColumn("hour", floor_millis(F.col("event_time_millis"), HOUR_MS))


def _final_means() -> list:
    """Means and count over timely and late readings."""
    count = F.col("readings") + F.col("late_readings")
    mean = lambda name: (F.coalesce(name, F.lit(0.0)) + F.coalesce(f"late_{name}", F.lit(0.0))) / count
    return [mean("temperature").alias("avg_temperature"), mean("air_quality").alias("avg_air_quality"), count.alias("event_count")]


def _take_in(readings: DataFrame, batch: int, target: str, path: str, delay_ms: int, size_ms: int) -> None:
    spark = readings.sparkSession
    state = read_state(spark, path)
    if batch <= state.batch:
        return
    # Stored first: each later read of the batch itself would parse and de-duplicate its records again.
    readings = materialize(readings.select(*READING_COLUMNS), "corrections")
    latest = readings.agg(F.max(F.unix_millis("event_time"))).first()[0]
    if latest is None:
        return
    replayed = lateness.replay_watermarks(readings, delay_ms, size_ms, newest_ms=state.newest_ms)
    newest = latest if state.newest_ms is None else max(latest, state.newest_ms)
    folder = f"{path}/sums/{uuid.uuid4().hex[:12]}"
    _window_sums(replayed).write.partitionBy("hour").parquet(folder)
    folders = [*state.folders, folder]

    # Windows that this batch closed, and closed ones that it has readings for.
    closed = F.col("event_time_millis") <= newest - delay_ms
    keys = _sums(spark, [folder]).where(closed)
    if state.newest_ms is not None:
        before = state.newest_ms - delay_ms
        waiting = (F.col("event_time_millis") > before) & (F.col("hour") >= before - HOUR_MS)
        keys = keys.unionByName(_sums(spark, state.folders).where(closed & waiting))
    keys = keys.select("hour", *WINDOW_KEY).distinct()
    changed = _added(_sums(spark, folders).join(keys, ["hour", *WINDOW_KEY], "left_semi"))
    sinks.revise_aggregates(to_aggregate_rows(changed.select(*WINDOW_KEY, *_final_means())), target)

    if len(folders) >= MERGED_AFTER:
        merged = f"{path}/sums/{uuid.uuid4().hex[:12]}"
        _added(_sums(spark, folders)).write.partitionBy("hour").parquet(merged)
        folders = [merged]
    write_once(spark, f"{path}/batches/{batch}.json", json.dumps({"batch": batch, "newest_ms": newest, "folders": folders}))


def correct_windows(
    records: DataFrame, target: str, path: str, trigger: str | None = "availableNow", delay_ms: int = DELAY_MS, size_ms: int = MINUTE_MS
) -> StreamingQuery:
    """Store closed windows of a record stream in the table at ``target``, and correct them for late readings.

    The stream must come in arrival order. ``path`` keeps its read positions and each
    window's sums; a restart on the same ``path`` goes on from there. Readers of the table
    see a window before or after its correction.
    """
    readings = ingest.dedup_records(cold.resolve_event_time(cold.parse_readings(records)))
    if not path_exists(records.sparkSession, target):
        sinks.ensure_aggregate_table(records.sparkSession, location=target)
    writer = readings.writeStream.option("checkpointLocation", f"{path}/checkpoint").foreachBatch(
        lambda rows, batch: _take_in(rows, batch, target, path, delay_ms, size_ms)
    )
    return sinks._trigger(writer, trigger).start()


def late_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Windows with late readings: their means and counts without and with those.

    ``first_`` columns are NULL, NULL and 0 where all of a window's readings were late.
    """
    sums = _added(_sums(spark, read_state(spark, path).folders)).where("late_readings > 0")
    final = [column.alias(f"final_{name}") for name, column in zip(["avg_temperature", "avg_air_quality", "event_count"], _final_means())]
    mean = lambda name: F.when(F.col("readings") > 0, F.col(name) / F.col("readings"))
    return sums.select(
        *WINDOW_KEY, "late_readings",
        mean("temperature").alias("first_avg_temperature"), mean("air_quality").alias("first_avg_air_quality"),
        F.col("readings").alias("first_event_count"), *final,
    )

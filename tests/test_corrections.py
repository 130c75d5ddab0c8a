"""Late readings correct stored windows, however the stream is cut."""

import tempfile

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import lateness, readings as cold, windows
from pulsegrid.plans import jobs
from pulsegrid.sources import tables
from pulsegrid.streaming import corrections
from tests.helpers import close, table_path


def by_window(rows):
    return {(r.sensor_id, r.event_time_millis): tuple(r)[2:] if "late_readings" in r else (r.avg_temperature, r.avg_air_quality, r.event_count) for r in rows}


def same(a, b):
    assert a.keys() == b.keys()
    for key in a:
        assert all(close(x, y) for x, y in zip(a[key], b[key])), (key, a[key], b[key])


@pytest.mark.parametrize("cuts", [[], [0.2, 0.5, 0.55]])
def test_corrections_match_a_replay_of_all_readings(spark, data_root, monkeypatch, cuts):
    monkeypatch.setattr(corrections, "MERGED_AFTER", 3)
    records = tables.read_records(spark, table_path(f"{data_root}/sf0.001", "stream_records"))
    work = tempfile.mkdtemp(prefix="corrections-")
    arrival = F.unix_micros("approximate_arrival_timestamp")
    bounds = [-1, *records.select(F.percentile_approx(arrival, cuts)).first()[0], 1 << 62] if cuts else [-1, 1 << 62]
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        records.where((arrival > low) & (arrival <= high)).coalesce(1).write.parquet(f"{work}/landing/{i}")
        found = jobs.continue_corrections(spark, f"{work}/landing/*", work)
    readings = cold.readings_once(records)
    replayed = lateness.replay_watermarks(readings).withColumn("event_time_millis", F.col("window_end_millis")).cache()
    final = by_window(windows.tumbling_aggregates(readings).collect())
    timely = by_window(windows.sensor_averages(replayed.where("not late"), ["sensor_id", "event_time_millis"]).collect())
    late = {(r.sensor_id, r.event_time_millis): r["count"] for r in replayed.where("late").groupBy("sensor_id", "event_time_millis").count().collect()}
    assert late
    same(by_window(found.collect()), {k: (n, *timely.get(k, (None, None, 0)), *final[k]) for k, n in late.items()})
    same(by_window(tables.read_aggregates(spark, f"{work}/sensor_aggregates").collect()), by_window(windows.closed_windows_at_end(readings).collect()))


def test_repeated_batch_changes_nothing(spark, data_root):
    records = tables.read_records(spark, table_path(f"{data_root}/odd", "stream_records"))
    readings = cold.readings_once(records)
    work = tempfile.mkdtemp(prefix="corrections-")
    for _ in range(2):
        corrections._take_in(readings, 0, f"{work}/table", f"{work}/state", 10_000, 60_000)
        state = corrections.read_state(spark, f"{work}/state")
        assert state.batch == 0 and len(state.folders) == 1
        assert tables.subfolders(spark, f"{work}/table/{tables.REVISIONS}")[1:] == []
    corrections._take_in(readings.limit(0), 1, f"{work}/table", f"{work}/state", 10_000, 60_000)
    assert corrections.read_state(spark, f"{work}/state") == state


def test_a_batch_is_worked_out_once(spark, data_root):
    readings = cold.readings_once(tables.read_records(spark, table_path(f"{data_root}/sf0.001", "stream_records"))).localCheckpoint()
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(temperature):
        seen.add(1)
        return temperature

    work = tempfile.mkdtemp(prefix="corrections-")
    corrections._take_in(readings.withColumn("temperature", counted("temperature")), 0, f"{work}/table", f"{work}/state", 10_000, 60_000)
    assert seen.value == readings.count()

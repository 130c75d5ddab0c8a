"""Streaming jobs: watermark, lateness and restart on hand-made files, and
each writing job against its batch counterpart on whole tables."""

import datetime as dt
import os
import tempfile
import threading
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsegrid import schemas
from pulsegrid.operators import ingest, readings as cold, windows
from pulsegrid.plans import batch, jobs
from pulsegrid.sinks import tables as sinks
from pulsegrid.sources import tables
from pulsegrid.streaming import cold_path, hot_path


def _land(spark, folder, name, event_ms_list, start_seq, arrival_s=1_700_000_000):
    """Write one landing file of made-up readings of sensor "k" at the given event times."""
    rows = []
    for i, ms in enumerate(event_ms_list):
        payload = f'{{"sensor_id": "k", "temperature": 1.0, "humidity": 1.0, "air_quality_index": 1, "timestamp": "{ms}"}}'
        arrival = dt.datetime.fromtimestamp(arrival_s + start_seq + i, tz=dt.timezone.utc)
        rows.append((arrival, "k", "shardId-000000000000", str(start_seq + i), bytearray(payload.encode())))
    tmp = os.path.join(folder, f"_tmp_{name}")
    spark.createDataFrame(rows, schemas.ENVELOPE).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


# Hand-made event times (epoch milliseconds), one file per micro-batch.
FILES = [[1000, 69999], [2000], [70000], [3000], [4000], [130000]]


def _windows(spark, target):
    return sorted((r.event_time_millis, r.event_count) for r in tables.read_aggregates(spark, target).collect())


def test_restart_after_every_file(spark):
    work = tempfile.mkdtemp(prefix="f4-restart-")
    landing, target = f"{work}/landing", f"{work}/table"
    os.makedirs(landing)
    for i, events in enumerate(FILES):
        _land(spark, landing, f"f{i}", events, start_seq=10 * i)
        source = tables.read_records(spark, landing, streaming=True, max_files_per_trigger=1)
        aggs = cold_path.watermarked_aggregates(source)
        sinks.append_aggregates(aggs, target, f"{work}/checkpoint").awaitTermination()
    assert _windows(spark, target) == [(60000, 2), (120000, 2)]


def test_one_run_over_all_files(spark):
    work = tempfile.mkdtemp(prefix="f4-run-")
    landing, target = f"{work}/landing", f"{work}/table"
    os.makedirs(landing)
    for i, events in enumerate(FILES):
        _land(spark, landing, f"f{i}", events, start_seq=10 * i)
        stamp = time.time() - 100 + i
        os.utime(os.path.join(landing, f"f{i}.parquet"), (stamp, stamp))
    source = tables.read_records(spark, landing, streaming=True, max_files_per_trigger=1)
    sinks.append_aggregates(cold_path.watermarked_aggregates(source), target, f"{work}/checkpoint").awaitTermination()
    assert _windows(spark, target) == [(60000, 3), (120000, 2)]


def test_redelivered_file_counts_once(spark):
    work = tempfile.mkdtemp(prefix="redeliver-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    _land(spark, landing, "a", [1000, 2000, 130000], start_seq=0)
    _land(spark, landing, "b", [1000, 2000, 130000], start_seq=0)
    source = tables.read_records(spark, landing, streaming=True)
    sinks.append_aggregates(cold_path.watermarked_aggregates(source), f"{work}/t", f"{work}/c").awaitTermination()
    assert _windows(spark, f"{work}/t") == [(60000, 2)]
    view = hot_path.refresh_view(spark, tables.read_records(spark, landing, streaming=True), f"{work}/v", f"{work}/vc", f"{work}/log")
    assert view.count() == 3


class _Approx(float):
    """A mean compared with 1e-9 relative tolerance: sums of doubles depend on addition order."""

    def __eq__(self, other):
        return abs(self - other) <= 1e-9 * max(1.0, abs(self), abs(other))

    __hash__ = float.__hash__


def _agg_rows(df):
    return sorted(
        (r.sensor_id, r.event_time_millis, _Approx(r.avg_temperature), _Approx(r.avg_air_quality), r.event_count)
        for r in df.collect()
    )


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_watermarked_equals_closed_windows(spark, root):
    readings = cold.readings_once(tables.read_records(spark, f"{root}/stream_records.parquet"))
    assert _agg_rows(jobs.watermarked_aggregates(spark, root)) == _agg_rows(windows.closed_windows_at_end(readings))


def test_resume_and_cold_path_equal_one_run(spark, root):
    once = _agg_rows(jobs.watermarked_aggregates(spark, root))
    assert _agg_rows(jobs.resume_aggregation(spark, root)) == once
    assert _agg_rows(jobs.cold_path_job(spark, root)) == once
    assert _agg_rows(jobs.append_aggregates(spark, root)) == once


def _view_rows(df):
    return sorted(
        (r.shard_id, r.sequence_number, r.sensor_id, r.event_timestamp, r.temperature, r.humidity, r.air_quality_index)
        for r in df.collect()
    )


def test_hot_path_equals_batch_view(spark, root):
    expected = _view_rows(batch.stored_view(spark, root))
    assert _view_rows(jobs.hot_path_job(spark, root)) == expected
    assert _view_rows(jobs.refresh_view(spark, root)) == expected


def test_refresh_log_records_each_refresh(spark):
    work = tempfile.mkdtemp(prefix="log-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    _land(spark, landing, "a", [1000], start_seq=0)
    for _ in range(3):
        hot_path.refresh_view(spark, tables.read_records(spark, landing, streaming=True), f"{work}/v", f"{work}/c", f"{work}/log")
    log = hot_path.read_refresh_log(spark, f"{work}/log").collect()
    assert len(log) == 3 and {r.state for r in log} == {"Success"}
    assert hot_path.read_view(spark, f"{work}/v").count() == 1


def test_archive_round_trip(spark, root):
    once = ingest.dedup_records(tables.read_records(spark, f"{root}/stream_records.parquet"))
    expected = sorted((r.year, bytes(r.data)) for r in sinks.archive_frame(once).collect())
    got = sorted((r.year, bytes(r.data)) for r in jobs.archive_raw(spark, root).collect())
    assert got == expected


def test_route_errors_equals_batch(spark, root):
    expected = sorted(tuple(r) for r in batch.route_errors_rows(spark, root).collect())
    got = sorted(tuple(r) for r in jobs.route_errors(spark, root).collect())
    assert got == expected
    accepted = batch.parse_readings(spark, root).count()
    records = batch.dedup_records(spark, root).count()
    assert accepted + len(got) == records


def test_backfill_twice_equals_tumbling(spark, root):
    assert _agg_rows(jobs.aggregate_backfill_job(spark, root)) == _agg_rows(batch.tumbling_aggregates(spark, root))


def test_archive_backfill_leaves_out_fallback_times(spark, root):
    readings = cold.readings_once(tables.read_records(spark, f"{root}/stream_records.parquet"))
    dated = readings.where(F.col("event_time_source") != "fallback")
    assert _agg_rows(jobs.archive_backfill(spark, root)) == _agg_rows(windows.tumbling_aggregates(dated))


def test_ensure_aggregate_table(spark, root):
    existing = jobs.ensure_aggregate_table(spark, root)
    stored = spark.read.parquet(f"{root}/sensor_aggregates.parquet")
    assert sorted(map(tuple, existing.collect())) == sorted(map(tuple, stored.collect()))
    fresh = os.path.join(tempfile.mkdtemp(prefix="ensure-"), "t")
    assert sinks.ensure_aggregate_table(spark, location=fresh).count() == 0
    assert sinks.ensure_aggregate_table(spark, location=fresh).count() == 0


def test_debug_tap_changes_nothing(spark, root):
    assert _agg_rows(jobs.debug_tap(spark, root)) == _agg_rows(batch.tumbling_aggregates(spark, root))


def test_dual_path_outputs(spark, root):
    got = {r.output: r.rows for r in jobs.run_dual_path(spark, root).collect()}
    assert got["hot_view"] == batch.stored_view(spark, root).count()
    assert got["archive"] == batch.dedup_records(spark, root).count()
    assert got["aggregates"] == jobs.watermarked_aggregates(spark, root).count()


def test_arrival_ordered_stream_within_allowed_error(spark, root):
    from pulsegrid.operators import lateness

    work = tempfile.mkdtemp(prefix="arrival-order-")
    landing, target = f"{work}/landing", f"{work}/table"
    records = tables.read_records(spark, f"{root}/stream_records.parquet")
    order = Window.orderBy("approximate_arrival_timestamp", "shard_id", "sequence_number")
    ranked = records.withColumn("_decile", F.ntile(10).over(order))
    os.makedirs(landing)
    for d in range(1, 11):
        tmp = f"{work}/tmp{d}"
        ranked.where(F.col("_decile") == d).drop("_decile").coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        dest = os.path.join(landing, f"part{d:02d}.parquet")
        os.rename(os.path.join(tmp, part), dest)
        stamp = time.time() - 1000 + d
        os.utime(dest, (stamp, stamp))
    source = tables.read_records(spark, landing, streaming=True, max_files_per_trigger=1)
    sinks.append_aggregates(cold_path.watermarked_aggregates(source), target, f"{work}/checkpoint").awaitTermination()
    got = {(r.sensor_id, r.event_time_millis): r for r in tables.read_aggregates(spark, target).collect()}

    readings = cold.readings_once(records)
    replay = lateness.replay_watermarks(readings).collect()
    kept, dropped = {}, {}
    for r in replay:
        k = (r.sensor_id, r.window_end_millis)
        bucket = dropped if r.late else kept
        bucket.setdefault(k, []).append(r)
    final_wm = max(r.event_time for r in replay).replace(tzinfo=dt.timezone.utc).timestamp() * 1000 - 10_000
    batch_windows = {(r.sensor_id, r.event_time_millis): r for r in windows.tumbling_aggregates(readings).collect()}
    for key, row in got.items():
        assert key[1] <= final_wm
        n_kept, n_dropped = len(kept.get(key, [])), len(dropped.get(key, []))
        assert n_kept <= row.event_count <= n_kept + n_dropped, key
        if n_dropped == 0:
            b = batch_windows[key]
            assert row.event_count == b.event_count
            assert abs(row.avg_temperature - b.avg_temperature) <= 1e-9 * max(1, abs(b.avg_temperature))
        elif row.event_count == n_kept:
            mean = sum(r.temperature for r in kept[key]) / n_kept
            assert abs(row.avg_temperature - mean) <= 1e-9 * max(1, abs(mean))
    for key, rows in kept.items():
        if key[1] <= final_wm:
            assert key in got, key


def test_interval_trigger_runs_until_stopped(spark):
    work = tempfile.mkdtemp(prefix="interval-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    _land(spark, landing, "a", [1000, 2000, 130000], start_seq=0)
    started = cold_path.run_cold_path(
        tables.read_records(spark, landing, streaming=True), f"{work}/t", f"{work}/q", f"{work}/c",
        trigger="1 second",
    )
    try:
        for q in started:
            q.processAllAvailable()
        assert all(q.isActive for q in started)
    finally:
        for q in started:
            q.stop()
    assert _windows(spark, f"{work}/t") == [(60000, 2)]


def test_old_arrivals_are_kept(spark):
    """A catch-up reads records days older than those before it: each is kept once everywhere."""
    work = tempfile.mkdtemp(prefix="old-arrivals-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    now, days = 1_700_000_000, 3 * 86_400
    for i, (seq, arrival) in enumerate([(0, now), (1, now), (2, now - days), (3, now - days), (2, now - days)]):
        _land(spark, landing, f"f{i}", [1000], start_seq=seq, arrival_s=arrival - seq)
        os.utime(os.path.join(landing, f"f{i}.parquet"), (time.time() - 100 + i,) * 2)
    source = tables.read_records(spark, landing, streaming=True, max_files_per_trigger=1)
    once = ingest.dedup_records(source)
    sinks.archive_raw(once, f"{work}/archive", f"{work}/archive-checkpoint").awaitTermination()
    assert sinks.read_archive(spark, f"{work}/archive").count() == 4
    view = hot_path.refresh_view(spark, source, f"{work}/view", f"{work}/view-checkpoint", f"{work}/log")
    assert sorted(r.sequence_number for r in view.collect()) == ["0", "1", "2", "3"]


def test_stream_and_backfill_take_turns(spark):
    """Backfills and a stream write to one table in turn: no window is lost or doubled."""
    work = tempfile.mkdtemp(prefix="turns-")
    landing, target = f"{work}/landing", f"{work}/table"
    os.makedirs(landing)

    def stream():
        source = tables.read_records(spark, landing, streaming=True)
        sinks.append_aggregates(cold_path.watermarked_aggregates(source), target, f"{work}/checkpoint").awaitTermination()

    _land(spark, landing, "a", [1000, 2000, 70000], start_seq=0)
    jobs.backfill_windows(spark, tables.read_records(spark, landing), target)
    assert _windows(spark, target) == [(60000, 2), (120000, 1)]
    _land(spark, landing, "b", [130000, 190000, 260000], start_seq=10)
    stream()
    assert _windows(spark, target) == [(60000, 2), (120000, 1), (180000, 1), (240000, 1)]
    _land(spark, landing, "c", [3000], start_seq=20)
    jobs.repair_windows(spark, tables.read_records(spark, landing), target)
    assert _windows(spark, target) == [(60000, 3), (120000, 1), (180000, 1), (240000, 1)]
    _land(spark, landing, "d", [400000], start_seq=30)
    stream()
    expected = [(60000, 3), (120000, 1), (180000, 1), (240000, 1), (300000, 1)]
    assert _windows(spark, target) == expected
    # A revision that was cut off before its commit does not count.
    os.makedirs(f"{target}/_revisions/revision=9")
    assert _windows(spark, target) == expected


def test_stream_keeps_rows_that_were_there(spark):
    work = tempfile.mkdtemp(prefix="earlier-")
    landing, target = f"{work}/landing", f"{work}/table"
    os.makedirs(landing)
    spark.createDataFrame([("old", 1.0, 1.0, 5, 60000)], schemas.AGGREGATE).write.parquet(target)
    for name, events in (("a", [70000, 200000]), ("b", [300000])):
        _land(spark, landing, name, events, start_seq=events[0])
        source = tables.read_records(spark, landing, streaming=True)
        sinks.append_aggregates(cold_path.watermarked_aggregates(source), target, f"{work}/checkpoint").awaitTermination()
    assert _windows(spark, target) == [(60000, 5), (120000, 1), (240000, 1)]


def test_repair_leaves_only_surplus_windows(spark, root):
    from pulsegrid.operators import reports

    repaired = jobs.aggregate_repair_job(spark, root)
    readings = cold.readings_once(tables.read_records(spark, f"{root}/stream_records.parquet"))
    report = reports.window_revision_report(repaired, readings)
    assert {r.status for r in report.select("status").distinct().collect()} <= {"surplus"}


def test_deliveries_balance(spark, root):
    rows = jobs.delivery_reconciliation(spark, root).collect()
    assert {r.output for r in rows} == {"archive", "view", "quarantine"}
    assert all(r.balanced and r.due_records > 0 for r in rows)


def test_deliveries_are_streamed_at_the_same_time(spark, root, monkeypatch):
    together = threading.Barrier(3, timeout=60)

    def meeting(job):
        def run(*args):
            together.wait()
            return job(*args)

        return run

    for name in ("archive_raw", "hot_path_job", "route_errors"):
        monkeypatch.setattr(jobs, name, meeting(getattr(jobs, name)))
    assert jobs.delivery_reconciliation(spark, root).where("not balanced").isEmpty()

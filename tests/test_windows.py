"""Window averages, whole-history means and the lateness replay against
row-by-row Python versions over whole tables."""

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import lateness, windows
from pulsegrid.plans import batch
from tests import brute
from tests.helpers import close


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    root = f"{data_root}/{request.param}"
    return root, brute.readings(root)


def _windows_dict(rows):
    return {(r.sensor_id, r.event_time_millis): (r.avg_temperature, r.avg_air_quality, r.event_count) for r in rows}


def _same(a, b):
    assert a.keys() == b.keys()
    for k in a:
        assert close(a[k][0], b[k][0]) and close(a[k][1], b[k][1]) and a[k][2] == b[k][2], k


def test_tumbling_aggregates(spark, case):
    root, rows = case
    _same(_windows_dict(batch.tumbling_aggregates(spark, root).collect()), brute.tumbling(rows))


def test_to_aggregate_rows_is_tumbling(spark, case):
    root, _ = case
    df = batch.to_aggregate_rows(spark, root)
    assert df.columns == ["sensor_id", "avg_temperature", "avg_air_quality", "event_count", "event_time_millis"]
    _same(_windows_dict(df.collect()), _windows_dict(batch.tumbling_aggregates(spark, root).collect()))


def test_sensor_averages(spark, case):
    root, rows = case
    expected = {}
    for r in rows:
        e = expected.setdefault(r["sensor_id"], [0.0, 0.0, 0])
        e[0] += r["temperature"]
        e[1] += r["air_quality_index"]
        e[2] += 1
    got = {r.sensor_id: (r.avg_temperature, r.avg_air_quality, r.event_count) for r in batch.sensor_averages(spark, root).collect()}
    _same(got, {k: (t / n, q / n, n) for k, (t, q, n) in expected.items()})


def test_drop_late_readings(spark, case):
    root, rows = case
    replay = brute.replay(rows)
    late = {k: v for k, v in replay.items() if v[2]}
    got = batch.drop_late_readings(spark, root).select(
        "shard_id", "sequence_number", "window_end_millis", F.unix_millis("watermark").alias("wm")
    ).collect()
    assert {(r.shard_id, r.sequence_number): (r.window_end_millis, r.wm, True) for r in got} == late


def test_late_reading_report(spark, case):
    root, rows = case
    replay = brute.replay(rows)
    expected = {}
    for r in rows:
        end, wm, is_late = replay[(r["shard_id"], r["sequence_number"])]
        e = expected.setdefault(r["sensor_id"], [0, 0, None])
        e[0] += 1
        if is_late:
            e[1] += 1
            e[2] = wm - end if e[2] is None else max(e[2], wm - end)
    got = {r.sensor_id: [r.readings, r.late_readings, r.max_lateness_ms] for r in batch.late_reading_report(spark, root).collect()}
    assert got == expected


def test_open_and_closed_windows_cover_all(spark, case):
    root, rows = case
    final_wm = max(r["event_ms"] for r in rows) - 10000
    all_windows = brute.tumbling(rows)
    open_w = _windows_dict(batch.open_windows_at_end(spark, root).collect())
    _same(open_w, {k: v for k, v in all_windows.items() if k[1] > final_wm})


def test_merge_is_split_invariant(spark, sf001):
    aggs = spark.read.parquet(f"{sf001}/sensor_aggregates.parquet")
    whole = {r.sensor_id: r for r in windows.merge_aggregates(aggs).collect()}
    halves = aggs.randomSplit([0.5, 0.5], seed=7)
    parts = [windows.merge_aggregates(h) for h in halves]
    merged = windows.merge_aggregates(parts[0].unionByName(parts[1]).drop("merged_rows"))
    for r in merged.collect():
        w = whole[r.sensor_id]
        assert close(r.avg_temperature, w.avg_temperature) and close(r.avg_air_quality, w.avg_air_quality)
        assert r.event_count == w.event_count


def test_replay_ties_break_by_shard_then_sequence(spark):
    # Three readings arrive in the same millisecond; order is shard, then sequence number as an integer.
    rows = [
        ("s", "shardId-1", "10", 0, 200_000),
        ("s", "shardId-0", "9", 0, 5_000),
        ("s", "shardId-0", "100", 0, 130_000),
        ("s", "shardId-1", "11", 1, 3_000),
    ]
    df = spark.createDataFrame(
        [(s, sh, q, a, e) for s, sh, q, a, e in rows],
        "sensor_id string, shard_id string, sequence_number string, a long, e long",
    ).select(
        "sensor_id", "shard_id", "sequence_number",
        F.timestamp_millis("a").alias("approximate_arrival_timestamp"),
        F.timestamp_millis("e").alias("event_time"),
    )
    got = {(r.shard_id, r.sequence_number): (r.watermark_millis, r.late) for r in lateness.replay_watermarks(df).collect()}
    assert got[("shardId-0", "9")] == (None, False)
    assert got[("shardId-0", "100")] == (-5_000, False)
    assert got[("shardId-1", "10")] == (120_000, False)
    assert got[("shardId-1", "11")] == (190_000, True)


def test_replay_with_a_burst_in_one_millisecond(spark):
    # Made-up readings: a third of them arrive in the same millisecond on one shard.
    rows = []
    for i in range(3000):
        burst = i % 3 == 0
        arrival = 5_000_000 if burst else 1_000_000 + i * 997
        event = (i * 7919) % 9_000_000
        rows.append(("s%d" % (i % 5), "shardId-0" if burst else "shardId-%d" % (i % 2), str(10_000 + i), arrival, event))
    df = spark.createDataFrame(rows, "sensor_id string, shard_id string, sequence_number string, a long, e long").select(
        "sensor_id", "shard_id", "sequence_number",
        F.timestamp_millis("a").alias("approximate_arrival_timestamp"),
        F.timestamp_millis("e").alias("event_time"),
    )
    expected = brute.replay([
        {"shard_id": s, "sequence_number": q, "arrival_ms": a, "event_ms": e} for _, s, q, a, e in rows
    ])
    got = lateness.replay_watermarks(df, partitions=6).collect()
    assert {(r.shard_id, r.sequence_number): (r.window_end_millis, r.watermark_millis, r.late) for r in got} == expected

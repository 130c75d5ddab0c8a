"""Audits without a SQL statement, against row-by-row Python versions."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from pulsegrid.plans import batch
from tests import brute, model
from tests.helpers import records_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    root = f"{data_root}/{request.param}"
    rows = records_rows(root)
    once = {}
    for r in rows:
        once.setdefault((r[2], r[3]), r)
    return root, list(once.values())


def test_rejected_record_summary(spark, case):
    root, once = case
    expected = defaultdict(lambda: [0, None, None])
    for arrival, _pk, shard, _seq, data in once:
        err, _ = model.cold_parse(bytes(data))
        if err is None:
            continue
        e = expected[(err, shard)]
        e[0] += 1
        e[1] = arrival if e[1] is None else min(e[1], arrival)
        e[2] = arrival if e[2] is None else max(e[2], arrival)
    got = {(r.error_type, r.shard_id): [r.records, r.first_arrival, r.last_arrival]
           for r in batch.rejected_record_summary(spark, root).collect()}
    norm = lambda d: {k: [v[0], v[1].replace(tzinfo=None), v[2].replace(tzinfo=None)] for k, v in d.items()}
    assert norm(got) == norm(dict(expected))


def test_parser_agreement_audit(spark, case):
    root, once = case
    expected = Counter()
    for _a, _pk, _shard, _seq, data in once:
        err, cold = model.cold_parse(bytes(data))
        hot = model.hot_fields(bytes(data))
        agree = (
            err is None and hot is not None
            and all(hot[k] is not None and hot[k] == cold[k] for k in ("sensor_id", "temperature", "humidity", "air_quality_index"))
        )
        expected[(err is None, hot is not None, agree)] += 1
    got = {(r.cold_accepted, r.hot_kept, r.fields_agree): r.records for r in batch.parser_agreement_audit(spark, root).collect()}
    assert got == dict(expected)


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_schema_drift_report(spark, case):
    root, once = case
    records, types = Counter(), defaultdict(set)
    for _a, _pk, _shard, _seq, data in once:
        text = model.decode(bytes(data))
        if text is None:
            continue
        ok, value = model.single_value(text)
        if not ok or not isinstance(value, dict):
            continue
        for k, v in value.items():
            records[k] += 1
            types[k].add(_kind(v))
    got = {r.key_name: (r.records, list(r.value_types)) for r in batch.schema_drift_report(spark, root).collect()}
    assert got == {k: (n, sorted(types[k])) for k, n in records.items()}


def test_event_time_source_counts(spark, case):
    root, _ = case
    expected = Counter((r["shard_id"], r["source"]) for r in brute.readings(root))
    got = {(r.shard_id, r.source): r.records for r in batch.event_time_source_counts(spark, root).collect()}
    assert got == dict(expected)


def test_ingest_latency_profile(spark, case):
    root, _ = case
    lags = defaultdict(list)
    for r in brute.readings(root):
        if r["source"] != "fallback":
            lags[r["shard_id"]].append(r["arrival_ms"] - r["event_ms"])
    got = {r.shard_id: r for r in batch.ingest_latency_profile(spark, root).collect()}
    assert got.keys() == lags.keys()
    for shard, values in lags.items():
        values.sort()
        n = len(values)
        row = got[shard]
        assert row.readings == n and row.max_ms == values[-1]
        for p, est in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            exact_rank = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(rk - exact_rank) for rk in ranks) <= max(1, 0.01 * n), (shard, p)


def test_sensor_health_report(spark, case):
    root, _ = case
    expected = {}
    for r in brute.readings(root):
        e = expected.setdefault(r["sensor_id"], [0, 0, 0, 0, None, None, None])
        e[0] += 1
        e[1] += r["temperature"] == -999.0
        timed = r["source"] != "fallback"
        e[2] += not timed
        ahead = r["event_ms"] - r["arrival_ms"]
        if timed and ahead > 0:
            e[3] += 1
            e[4] = ahead if e[4] is None else max(e[4], ahead)
        if timed:
            e[5] = r["event_ms"] if e[5] is None else min(e[5], r["event_ms"])
            e[6] = r["event_ms"] if e[6] is None else max(e[6], r["event_ms"])
    ms = lambda t: None if t is None else round(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    got = {
        r.sensor_id: [r.readings, r.sentinel_readings, r.fallback_times, r.ahead_readings, r.max_ahead_ms,
                      ms(r.first_event_time), ms(r.last_event_time)]
        for r in batch.sensor_health_report(spark, root).collect()
    }
    assert got == expected


def test_scan_position_regressions(spark):
    from pulsegrid import schemas
    from pulsegrid.operators import monitoring

    base = dt.datetime(2025, 6, 14, tzinfo=dt.timezone.utc)
    at = lambda m: base + dt.timedelta(minutes=m)
    # Made-up scan log: shard 0 goes back once, shard 1 loses its position, shard 2 only advances.
    rows = [
        (at(0), "s", "shard-0", "100", "active"), (at(1), "s", "shard-0", "150", "active"),
        (at(2), "s", "shard-0", "120", "active"), (at(3), "s", "shard-0", "150", "active"),
        (at(3), "s", "shard-0", "150", "active"),
        (at(0), "s", "shard-1", None, None), (at(1), "s", "shard-1", "9", "active"),
        (at(2), "s", "shard-1", None, "idle"), (at(3), "s", "shard-1", "10", "active"),
        (at(0), "s", "shard-2", "5", "active"), (at(1), "s", "shard-2", "5", "throttled"),
        (at(2), "s", "shard-2", "10", "active"),
    ]
    got = sorted(
        (r.shard_id, r.sequence_number, r.previous_max)
        for r in monitoring.scan_position_regressions(spark.createDataFrame(rows, schemas.SCAN_STATES)).collect()
    )
    assert got == [("shard-0", "120", "150"), ("shard-1", None, "9")]

"""Seeded random payloads through both parsers and the event-time rules,
against the plain-Python model. Every payload is made up for the test."""

import json
import random

from pyspark.sql import functions as F

from pulsegrid.operators import readings, view
from tests import model
from tests.helpers import close, make_records

KEYS = ["sensor_id", "sensorId", "temperature", "humidity", "air_quality_index", "airQualityIndex", "timestamp", "site"]
TEXTS = [
    "2.5", "-0.75", "1e3", " 2.5", "2.5 ", "NaN", "hot", "", "01", "+1", "café", "{x}", "[1]", "true",
    "2025-06-14 06:00:01", "2025-06-14T06:00:01Z", "2025-06-14T08:00:01+02:00", "2025-06-14T06:00:01.5Z",
    "1749880801000", "1749880801", "2025-06-31 06:00:00", "\t2025-06-14 06:00:01 ", "2025-06-14",
]


def _value(rng):
    kind = rng.randrange(9)
    if kind == 0:
        return rng.choice(TEXTS)
    if kind == 1:
        return rng.randrange(-3000, 3000)
    if kind == 2:
        return round(rng.uniform(-1000, 1000), rng.randrange(0, 4))
    if kind == 3:
        return rng.choice([True, False])
    if kind == 4:
        return None
    if kind == 5:
        return {"v": rng.randrange(10)}
    if kind == 6:
        return [rng.randrange(10)]
    if kind == 7:
        return "st-%02d" % rng.randrange(5)
    return rng.choice([3e9, -3e9, 1.5e-7, 12345678901234567890])


def _payload(rng):
    pairs = [(k, _value(rng)) for k in rng.sample(KEYS, rng.randrange(0, len(KEYS)))]
    if pairs and rng.random() < 0.2:
        pairs.append((pairs[0][0], _value(rng)))
    text = "{" + ", ".join(json.dumps(k) + ": " + json.dumps(v) for k, v in pairs) + "}"
    r = rng.random()
    if r < 0.08:
        text = text + " trailing"
    elif r < 0.14:
        text = text[: rng.randrange(len(text))]
    elif r < 0.2:
        text = " \n" + text + "\t"
    elif r < 0.23:
        text = json.dumps(_value(rng))
    return text


def test_random_payloads_match_model(spark):
    rng = random.Random(11)
    payloads = [_payload(rng) for _ in range(3000)]
    df = make_records(spark, payloads)
    cold = {r.sequence_number: r for r in readings.parse_payloads(df).collect()}
    hot = {r.sequence_number: r for r in view.extract_typed_fields(df).collect()}
    timed = {
        r.sequence_number: (r.ms, r.event_time_source)
        for r in readings.resolve_event_time(readings.parse_readings(df))
        .select("sequence_number", F.unix_millis("event_time").alias("ms"), "event_time_source").collect()
    }
    fallback = {r.sequence_number: r.fb for r in df.select("sequence_number", F.unix_millis("approximate_arrival_timestamp").alias("fb")).collect()}
    bad = []
    for i, p in enumerate(payloads):
        seq = str(1000 + i)
        err, reading = model.cold_parse(p.encode())
        got = cold[seq]
        if got.error_type != err:
            bad.append(("cold error", p, err, got.error_type))
        elif reading is not None:
            same = (
                got.sensor_id == reading["sensor_id"]
                and close(got.temperature, reading["temperature"])
                and close(got.humidity, reading["humidity"])
                and got.air_quality_index == reading["air_quality_index"]
                and got.timestamp == reading["timestamp"]
            )
            if not same:
                bad.append(("cold fields", p, reading, got))
            elif timed[seq] != model.event_time_ms(reading["timestamp"], fallback[seq]):
                bad.append(("event time", p, timed[seq]))
        expected = model.hot_fields(p.encode())
        if (expected is None) != (seq not in hot):
            bad.append(("hot kept", p, expected))
        elif expected is not None:
            for k, v in expected.items():
                if isinstance(v, float):
                    ok = close(hot[seq][k], v)
                else:
                    ok = hot[seq][k] == v
                if not ok:
                    bad.append(("hot field", p, k, hot[seq][k], v))
    assert bad[:5] == []


def test_numbers_stay_as_written(spark):
    """Sensor ids and timestamps written as numbers keep their spelling in both parsers."""
    numbers = ["20.50", "1.0", "1e3", "-0", "12345678901234567890123456789012345678901234"]
    payloads = [f'{{"sensor_id": {n}, "temperature": 1, "timestamp" : {n}}}' for n in numbers]
    payloads += ['{"sensor_id": "a \\"sensor_id\\": 7.10", "timestamp": null}', '{"sensor_id": 01}', '{"sensor_id": 1.}']
    df = make_records(spark, payloads)
    cold = {r.sequence_number: r for r in readings.parse_readings(df).collect()}
    hot = {r.sequence_number: r for r in view.extract_typed_fields(df).collect()}
    for i, n in enumerate(numbers):
        row = cold[str(1000 + i)]
        assert (row.sensor_id, row.timestamp) == (n, n)
        row = hot[str(1000 + i)]
        assert (row.sensor_id, row.event_timestamp) == (n, n[:30])
    text = str(1000 + len(numbers))
    assert cold[text].sensor_id == hot[text].sensor_id == 'a "sensor_id": 7.10'
    assert len(cold) == len(hot) == len(numbers) + 1


def test_raw_payload_keeps_its_values(spark):
    payloads = ['{"a": {"b": [1, 2.50]}, "a2": 1, "a2": 2}', "[1, 2]", '{"sensor_id": 20.50}', "7"]
    raw = view.telemetry_view(make_records(spark, payloads)).orderBy("sequence_number")
    got = [r.t for r in raw.select(F.to_json("raw_payload").alias("t")).collect()]
    assert [json.loads(t) for t in got] == [{"a": {"b": [1, 2.5]}, "a2": 2}, [1, 2], {"sensor_id": 20.5}, 7]

"""The cold-path parse, the strict JSON check and event time against the
plain-Python model, on hand-made payloads and on whole tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsegrid.functions.payload import JSON_NUMBER
from pulsegrid.operators import ingest, readings, view
from pulsegrid.sources import tables
from tests import model
from tests.helpers import close, make_records, records_rows, table_path

SAMPLE = '{"sensor_id": "s1", "temperature": 21.5, "humidity": 48.25, "air_quality_index": 87, "timestamp": "2024-01-01 00:00:07"}'

# Hand-made payloads covering each rule; none of them comes from a real device.
EDGE_PAYLOADS = [
    SAMPLE,
    '{"sensor_id": "s1", "temperature": 21.5, "battery": {"v": 3.7}}',
    '{"sensorId": "s2", "temperature": 1, "airQualityIndex": 5}',
    '{"sensor_id": null, "sensorId": "s3"}',
    '{"sensor_id": "s4", "temperature": null, "humidity": 2}',
    '{"sensor_id": "s5", "temperature": "2.5"}',
    '{"sensor_id": "s6", "air_quality_index": 7.9}',
    '{"sensor_id": "s6b", "air_quality_index": -7.9}',
    '{"sensor_id": "s7", "temperature": "hot"}',
    '{"sensor_id": "s7b", "temperature": "NaN"}',
    '{"sensor_id": "s7c", "temperature": " 2.5"}',
    '{"sensor_id": "s7d", "temperature": true}',
    '{"sensor_id": "s7e", "humidity": [1]}',
    '{"temperature": 1}',
    '{"sensor_id": {"a": 1}}',
    '{"sensor_id": ["x"]}',
    '{"sensor_id": "' + "x" * 60 + '"}',
    '{"sensor_id": "s8", "temperature": 1, "temperature": 2}',
    '{"sensor_id": "s9"} trailing',
    '{"sensor_id": "s9b"}}',
    '{"sensor_id": "s9c"}\x00',
    '42', '[1]', 'null', '"s"', '[]',
    '{bad', '', '   ', "{'sensor_id': 's'}",
    b'{"sensor_id": "s10", "x": "\xff\xfe"}',
    '{"sensor_id": "s11", "air_quality_index": 3000000000}',
    '{"sensor_id": "s12", "air_quality_index": "12.7"}',
    '{"sensor_id": "s13", "temperature": 2.8160e1, "humidity": -0.0}',
    '{"sensor_id": "s14", "timestamp": 1704067207000}',
    '{"sensor_id": "s15", "timestamp": {"t": 1}}',
    '{"sensor_id": "caf\\u00e9", "temperature": 1e2}',
    ' \n{"sensor_id": "s16"}\r\n',
    '{"sensor_id": "s17", "note": "line\nbreak"}',
    '﻿{"sensor_id": "s18"}',
    '{"sensor_id": "s19", "temperature": 01}',
    '1] [2',
    '{"a": 1}, {"b": 2}',
    '{"sensor_id": "s20", "temperature": 1e400}',
    '{"sensor_id": "s21", "temperature": "Infinity"}',
    '{"sensor_id": "{not an object}", "timestamp": "true"}',
    '{"sensor_id": true, "timestamp": false}',
    '{"sensor_id": "s22", "timestamp": ["2024-01-01 00:00:07"]}',
    '{"sensorId": {"a": 1}}',
    '{"sensor_id": "s23", "airQualityIndex": "x", "air_quality_index": 4}',
    '42abc',
    '01',
    '-',
]


def _spark_cold(df):
    parsed = readings.parse_payloads(df).collect()
    return {r.sequence_number: r for r in parsed}


def _compare_cold(spark_rows, raw_rows):
    mismatches = []
    for arrival, _pk, _shard, seq, data in raw_rows:
        err, reading = model.cold_parse(bytes(data))
        got = spark_rows[seq]
        if got.error_type != err:
            mismatches.append((seq, bytes(data)[:120], err, got.error_type))
            continue
        if reading is None:
            continue
        same = (
            got.sensor_id == reading["sensor_id"]
            and close(got.temperature, reading["temperature"])
            and close(got.humidity, reading["humidity"])
            and got.air_quality_index == reading["air_quality_index"]
            and got.timestamp == reading["timestamp"]
        )
        if not same:
            mismatches.append((seq, bytes(data)[:120], reading, got))
    return mismatches


def test_cold_parse_edge_cases(spark):
    df = make_records(spark, EDGE_PAYLOADS)
    raw = [(None, None, None, r.sequence_number, r.data) for r in df.collect()]
    assert _compare_cold(_spark_cold(df), raw) == []


def test_cold_parse_expected_values(spark):
    df = make_records(spark, EDGE_PAYLOADS)
    got = {r.sequence_number: r for r in readings.parse_payloads(df).collect()}
    by_payload = {p if isinstance(p, str) else p.decode("latin-1"): got[str(1000 + i)] for i, p in enumerate(EDGE_PAYLOADS)}
    assert by_payload['{"sensorId": "s2", "temperature": 1, "airQualityIndex": 5}'].air_quality_index == 5
    assert by_payload['{"sensor_id": "s4", "temperature": null, "humidity": 2}'].temperature == 0.0
    assert by_payload['{"sensor_id": "s6", "air_quality_index": 7.9}'].air_quality_index == 7
    assert by_payload['{"sensor_id": "s6b", "air_quality_index": -7.9}'].air_quality_index == -7
    assert by_payload['{"sensor_id": "s8", "temperature": 1, "temperature": 2}'].temperature == 2.0
    assert by_payload['{"sensor_id": "s7", "temperature": "hot"}'].error_type == "bad_measure"
    assert by_payload['42'].error_type == "not_object"
    assert by_payload['{bad'].error_type == "invalid_json"
    assert by_payload['{"sensor_id": "s9"} trailing'].error_type is None
    assert by_payload['{"temperature": 1}'].error_type == "missing_sensor_id"


def test_hot_fields_edge_cases(spark):
    df = make_records(spark, EDGE_PAYLOADS)
    got = {r.sequence_number: r for r in view.extract_typed_fields(df).collect()}
    for r in df.collect():
        expected = model.hot_fields(bytes(r.data))
        if expected is None:
            assert r.sequence_number not in got, bytes(r.data)
            continue
        row = got[r.sequence_number]
        for k, v in expected.items():
            if isinstance(v, float):
                assert close(row[k], v), (bytes(r.data), k)
            else:
                assert row[k] == v, (bytes(r.data), k, row[k], v)


def test_filter_valid_json_rules(spark):
    df = make_records(spark, EDGE_PAYLOADS)
    kept = {r.sequence_number for r in ingest.filter_valid_json(df).collect()}
    for r in df.collect():
        text = model.decode(bytes(r.data))
        ok = text is not None and model.single_value(text)[0]
        assert (r.sequence_number in kept) == ok, bytes(r.data)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_cold_parse_matches_model_on_tables(spark, data_root, which):
    root = f"{data_root}/{which}"
    df = tables.read_records(spark, table_path(root, "stream_records")).dropDuplicates(["shard_id", "sequence_number"])
    spark_rows = _spark_cold(df)
    raw = {(r[2], r[3]): r for r in records_rows(root)}
    mismatches = _compare_cold(spark_rows, list(raw.values()))
    assert mismatches[:5] == []


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_hot_fields_match_model_on_tables(spark, data_root, which):
    root = f"{data_root}/{which}"
    df = tables.read_records(spark, table_path(root, "stream_records")).dropDuplicates(["shard_id", "sequence_number"])
    got = {(r.shard_id, r.sequence_number): r for r in view.extract_typed_fields(df).collect()}
    bad = []
    for _a, _pk, shard, seq, data in {(r[2], r[3]): r for r in records_rows(root)}.values():
        expected = model.hot_fields(bytes(data))
        row = got.get((shard, seq))
        if expected is None or row is None:
            if (expected is None) != (row is None):
                bad.append((bytes(data)[:100], expected, row))
            continue
        for k, v in expected.items():
            ok = close(row[k], v) if isinstance(v, float) else row[k] == v
            if not ok:
                bad.append((bytes(data)[:100], k, row[k], v))
    assert bad[:5] == []


TIME_CASES = [
    ("2024-01-01 00:00:07", 1704067207000, "text"),
    (" \t2024-01-01 00:00:07 \t", 1704067207000, "text"),
    ("2024-01-01T00:00:07Z", 1704067207000, "iso"),
    ("2024-01-01T02:00:07+02:00", 1704067207000, "iso"),
    ("2024-01-01T00:00:07.123456789Z", 1704067207123, "iso"),
    ("2024-01-01T00:00Z", 1704067200000, "iso"),
    ("1704067207000", 1704067207000, "epoch_ms"),
    ("1704067207", 1704067207, "epoch_ms"),
    ("-5", -5, "epoch_ms"),
    ("2024-01-01T00:00:07", None, "fallback"),
    ("2024-01-01 00:00:07.5", None, "fallback"),
    ("2024-01-01", None, "fallback"),
    ("2024-02-30 00:00:00", None, "fallback"),
    ("2025-06-31 06:24:05", None, "fallback"),
    ("2024-01-01 24:00:00", None, "fallback"),
    ("2024-01-01 00:00:60", None, "fallback"),
    ("9223372036854775807", None, "fallback"),
    ("99999999999999999999", None, "fallback"),
    ("junk", None, "fallback"),
    ("", None, "fallback"),
    (None, None, "fallback"),
    ("2024-01-01T00:00:07+19:00", None, "fallback"),
]


def test_event_time_cases(spark):
    fallback = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    fb_ms = 1893456000000
    rows = [(str(i), t, fallback) for i, (t, _, _) in enumerate(TIME_CASES)]
    df = spark.createDataFrame(rows, "sequence_number string, timestamp string, approximate_arrival_timestamp timestamp")
    out = readings.resolve_event_time(df).select(
        "sequence_number", F.unix_millis("event_time").alias("ms"), "event_time_source"
    ).collect()
    got = {r.sequence_number: (r.ms, r.event_time_source) for r in out}
    for i, (text, ms, source) in enumerate(TIME_CASES):
        expected = (ms if ms is not None else fb_ms, source)
        assert got[str(i)] == expected, text
        assert model.event_time_ms(text, fb_ms) == expected, text


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_event_time_matches_model_on_tables(spark, data_root, which):
    root = f"{data_root}/{which}"
    df = tables.read_records(spark, table_path(root, "stream_records"))
    res = readings.readings_once(df).select(
        "shard_id", "sequence_number", "timestamp",
        F.unix_millis("approximate_arrival_timestamp").alias("fb"),
        F.unix_millis("event_time").alias("ms"), "event_time_source",
    ).collect()
    bad = [
        (r.timestamp, r.ms, r.event_time_source, model.event_time_ms(r.timestamp, r.fb))
        for r in res
        if model.event_time_ms(r.timestamp, r.fb) != (r.ms, r.event_time_source)
    ]
    assert bad[:5] == []


def test_fail_mode_stops_on_first_rejected_record(spark):
    df = make_records(spark, [SAMPLE, "{bad"])
    with pytest.raises(Exception, match="rejected record"):
        readings.parse_readings(df, on_error="fail").collect()
    assert readings.parse_readings(make_records(spark, [SAMPLE]), on_error="fail").count() == 1


def test_decode_keeps_text_exactly(spark):
    # Made-up payload bytes: a byte-order mark, a NUL, nothing at all and invalid UTF-8.
    payloads = ["﻿{}", "a\x00b", "", b"\xff\xfe"]
    got = {r.sequence_number: r.payload for r in ingest.decode_payload(make_records(spark, payloads)).collect()}
    assert got == {"1000": "﻿{}", "1001": "a\x00b", "1002": "", "1003": None}


def test_each_measure_is_matched_once(spark):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = readings.parse_readings(make_records(spark, [SAMPLE]))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count(JSON_NUMBER) == 3

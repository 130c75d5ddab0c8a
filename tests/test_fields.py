"""New payload keys become typed columns of the stored view."""

import json
import tempfile

from pulsegrid import schemas
from pulsegrid.plans import jobs
from pulsegrid.streaming import fields
from tests.helpers import make_records, records_rows


def values(rows):
    return {(r.sequence_number, r.field): (r.field_type, json.loads(r.value.toJson())) for r in rows.collect()}


def test_keys_that_appear_later(spark):
    work = tempfile.mkdtemp(prefix="fields-")
    # Payloads made up for this test.
    first = [
        '{"sensor_id": "a", "Battery": 3, "battery": 4.5, "odd \'key\\"": true}', '{"battery": null, "gone": null}', "[1]", "7",
        '{"shard_id": "x", "mixed": 1, "größe": "1", "größe": "2"}',
    ]
    make_records(spark, first).coalesce(1).write.parquet(f"{work}/landing/1")
    found = values(jobs.continue_fields(spark, f"{work}/landing/*", work))
    expected = {
        ("1000", "Battery"): ("number", 3), ("1000", "battery"): ("number", 4.5), ("1000", "odd 'key\""): ("boolean", True),
        ("1004", "shard_id"): ("string", "x"), ("1004", "mixed"): ("number", 1), ("1004", "größe"): ("string", "2"),
    }
    assert found == expected

    second = ['{"sensor_id": "b", "mixed": {"b": [1, null]}, "new": [2]}']
    make_records(spark, [*first, *second]).where("sequence_number = '1005'").coalesce(1).write.parquet(f"{work}/landing/2")
    expected |= {("1004", "mixed"): ("json", 1), ("1005", "mixed"): ("json", {"b": [1, None]}), ("1005", "new"): ("json", [2])}
    for _ in range(2):
        assert values(jobs.continue_fields(spark, f"{work}/landing/*", work)) == expected

    view = fields.grown_view(spark, f"{work}/view", fields.field_types(spark, f"{work}/fields"))
    stored = spark.createDataFrame([], schemas.VIEW_DDL).columns
    assert view.columns[: len(stored)] == stored and "payload_shard_id" in view.columns
    row = view.where("sequence_number = '1000'").first()
    assert (row["shard_id"], row["Battery"], row["battery"], row["new"]) == ("shardId-000000000000", 3.0, 4.5, None)


def test_no_new_keys(spark):
    work = tempfile.mkdtemp(prefix="fields-")
    make_records(spark, ['{"sensor_id": "a", "humidity": 1}']).write.parquet(f"{work}/landing/1")
    assert jobs.continue_fields(spark, f"{work}/landing/*", work).collect() == []


def test_values_match_plain_json(spark, odd):
    found = values(jobs.continue_fields(spark, f"{odd}/stream_records.parquet", tempfile.mkdtemp(prefix="fields-")))
    expected = {}
    for *_, number, data in records_rows(odd):
        try:
            payload = json.loads(bytes(data).decode())
        except ValueError:
            continue
        if isinstance(payload, dict):
            expected |= {(number, k): v for k, v in payload.items() if v is not None and k not in fields.KNOWN_KEYS}
    assert expected and {k: v for k, (_, v) in found.items()} == expected

"""Hot-path view: record metadata, exact-name typed fields and the raw payload.

Only records whose payload is exactly one JSON value enter the view. Fields
come from exact top-level keys (no aliases, no defaults); a non-object root
keeps the row with NULL fields. The whole payload stays available as a variant
so that keys added later can be queried by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.metrics import counted
from pulsegrid.functions.ordering import sequence_key
from pulsegrid.functions.payload import (
    decode_utf8,
    has_text_key_number,
    is_number_type,
    json_type,
    numbers_as_text,
    numeric_text,
    truncate_to_int,
    with_single_json_value,
)
from pulsegrid.schemas import METADATA_COLUMNS

# Length caps of the view's text columns.
SENSOR_ID_CHARS = 50
EVENT_TIMESTAMP_CHARS = 30

FIELD_COLUMNS = ["sensor_id", "event_timestamp", "temperature", "humidity", "air_quality_index"]


def _key_text(value: Column, key: str) -> Column:
    return F.try_variant_get(value, f"$.{key}", "string")


def _written_text(value: Column, key: str) -> Column:
    """Text of ``key`` with numbers as written; only payloads with such a number are parsed again."""
    payload = F.col("payload")
    again = F.try_parse_json(numbers_as_text(payload))
    return F.when(has_text_key_number(payload), _key_text(again, key)).otherwise(_key_text(value, key))


def _number(value: Column, key: str) -> Column:
    """``key`` as a double when its text is exactly a JSON number, else NULL.

    A number beyond the range of doubles is infinite; its text then reads like a
    string's, so the JSON type decides.
    """
    text = _key_text(value, key)
    endless = text.isin("Infinity", "-Infinity") & is_number_type(json_type(F.try_variant_get(value, f"$.{key}", "variant")))
    return F.when(endless, text.try_cast("double")).otherwise(numeric_text(text))


def _typed_fields(value: Column) -> list[Column]:
    """The five fields of the view. Callers end the projection with an observed
    count, so the fields are computed once per record even when a fan-out join
    consumes the rows (generated code would otherwise re-evaluate them per match)."""
    return [
        F.substring(_written_text(value, "sensor_id"), 1, SENSOR_ID_CHARS).alias("sensor_id"),
        F.substring(_written_text(value, "timestamp"), 1, EVENT_TIMESTAMP_CHARS).alias("event_timestamp"),
        _number(value, "temperature").alias("temperature"),
        _number(value, "humidity").alias("humidity"),
        truncate_to_int(_number(value, "air_quality_index")).alias("air_quality_index"),
    ]


def _valid(records: DataFrame) -> DataFrame:
    decoded = records.select(*METADATA_COLUMNS, decode_utf8(F.col("data")).alias("payload"))
    return with_single_json_value(decoded).where(F.col("_value").isNotNull())


def extract_typed_fields(records: DataFrame) -> DataFrame:
    """Metadata plus the five typed fields of every valid-JSON record."""
    valid = _valid(records)
    return counted(valid.select(*METADATA_COLUMNS, *_typed_fields(F.col("_value"))), "view_rows")


def keep_raw_payload(records: DataFrame) -> DataFrame:
    """``shard_id``, ``sequence_number`` and the parsed payload as a variant."""
    valid = _valid(records)
    return valid.select("shard_id", "sequence_number", F.col("_value").alias("raw_payload"))


def telemetry_view(records: DataFrame) -> DataFrame:
    """The hot table: metadata, typed fields and ``raw_payload``; batch or stream."""
    valid = _valid(records)
    out = valid.select(*METADATA_COLUMNS, *_typed_fields(F.col("_value")), F.col("_value").alias("raw_payload"))
    return counted(out, "view_rows")


def arrival_order(desc: bool = True) -> list[Column]:
    """Arrival time, then shard, then sequence number as an integer."""
    cols = [
        F.col("approximate_arrival_timestamp"),
        F.col("shard_id"),
        sequence_key(F.col("sequence_number")),
    ]
    return [c.desc() for c in cols] if desc else [c.asc() for c in cols]


def latest_readings(view: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest rows of the view by arrival; planned as a top-k, no full sort."""
    top = view.orderBy(*arrival_order()).limit(n)
    return top.select(*FIELD_COLUMNS, "approximate_arrival_timestamp")

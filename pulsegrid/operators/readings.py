"""Cold-path parse: payload to typed reading, with rejected records classified.

The parse accepts the camel-case aliases ``sensorId`` and
``airQualityIndex``, reads numbers given as strings, treats a missing or null
measure as 0 and ignores unknown keys and any text after the first JSON object.
A record that cannot become a reading gets an ``error_type``, the first of:

``invalid_utf8``       data is not valid UTF-8
``invalid_json``       no JSON value at the start of the text
``not_object``         the first value is not an object
``missing_sensor_id``  sensor id absent, null, an object or an array
``bad_measure``        a measure that is neither a number, a numeric string,
                       absent nor null, or an AQI outside the int range
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions import event_time as et
from pulsegrid.functions.payload import (
    JSON_NUMBER,
    SCALAR_START,
    decode_utf8,
    is_container_type,
    is_number_type,
    json_type,
    numbers_as_text,
    starts_with_object,
    truncate_to_int,
)
from pulsegrid.functions.metrics import counted
from pulsegrid.functions.ordering import utc_year
from pulsegrid.operators.ingest import copies_once
from pulsegrid.session import prepare_session

ERROR_TYPES = ("invalid_utf8", "invalid_json", "not_object", "missing_sensor_id", "bad_measure")

READING_COLUMNS = [
    "approximate_arrival_timestamp", "shard_id", "sequence_number", "sensor_id",
    "temperature", "humidity", "air_quality_index", "timestamp",
]


# The cold path's fields, all read as text; a measure may be a number or a
# string holding one, and a sensor id may be any scalar.
COLD_FIELDS = (
    "sensor_id string, sensorId string, temperature string, humidity string, "
    "air_quality_index string, airQualityIndex string, timestamp string, _corrupt_record string"
)
# Strict RFC 8259 reading: no single quotes, no NaN or Infinity tokens.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Texts that a string and a non-string value can share, besides those of objects and
# arrays. A number too large for a double reads back as "Infinity", quoted.
AMBIGUOUS_TEXTS = ("true", "false", "Infinity", "-Infinity", '"Infinity"', '"-Infinity"')


def _variant_type(payload: Column, key: Column) -> Column:
    """JSON type name of top-level ``key``; parses the payload again, so it is
    only evaluated for the rare values whose text is ambiguous."""
    value = F.try_variant_get(F.try_parse_json(payload), F.concat(F.lit("$."), key), "variant")
    return json_type(value)


def _measure(name: str) -> tuple[Column, Column]:
    """(double value, acceptable): absent or null is 0, a number or numeric string its value."""
    text, numeric = F.col(name), F.col(f"{name}_n")
    # The type is only known for ambiguous texts; of those, numbers are infinite.
    infinite = F.coalesce(is_number_type(F.col(f"{name}_t")), F.lit(False))
    value = (
        F.when(text.isNull(), F.lit(0.0))
        .when(numeric, text.try_cast("double"))
        .when(infinite, F.regexp_replace(text, '"', "").try_cast("double"))
    )
    return value, text.isNull() | numeric | infinite


def parse_payloads(records: DataFrame) -> DataFrame:
    """Every record with ``payload``, the parsed fields and ``error_type``.

    Nothing is dropped: accepted records have a NULL ``error_type``. The
    payload is read once with ``from_json`` into text fields; a value whose
    text could come from a string or from another JSON type (``{...}``,
    ``true``) is resolved by a second, variant parse of that record only.
    """
    prepare_session(records.sparkSession)
    keep = [F.col(c) for c in records.columns]
    decoded = records.select(*keep, decode_utf8(F.col("data")).alias("payload"))
    keep = keep + [F.col("payload")]
    p = F.col("payload")
    parsed = decoded.select(
        *keep, F.from_json(numbers_as_text(p), COLD_FIELDS, JSON_OPTIONS).alias("_j"), starts_with_object(p).alias("_is_object")
    )
    j = F.col("_j")
    is_object = F.col("_is_object")
    object_ok = is_object & j.isNotNull() & j["_corrupt_record"].isNull()
    other_value = p.isNotNull() & (F.try_parse_json(p).isNotNull() | p.rlike(SCALAR_START))
    texts = parsed.select(
        *keep,
        F.when(is_object, object_ok).otherwise(other_value).alias("_has_value"),
        object_ok.alias("_is_valid_object"),
        F.when(j["sensor_id"].isNotNull(), F.lit("sensor_id")).otherwise(F.lit("sensorId")).alias("_sid_key"),
        F.coalesce(j["sensor_id"], j["sensorId"]).alias("_sid"),
        j["temperature"].alias("_temp"),
        j["humidity"].alias("_hum"),
        F.when(j["air_quality_index"].isNotNull(), F.lit("air_quality_index"))
        .otherwise(F.lit("airQualityIndex")).alias("_aqi_key"),
        F.coalesce(j["air_quality_index"], j["airQualityIndex"]).alias("_aqi"),
        j["timestamp"].alias("_ts"),
    )

    def kind(text: str, key: Column) -> Column:
        t = F.col(text)
        return F.when(t.startswith("{") | t.startswith("[") | t.isin(*AMBIGUOUS_TEXTS), _variant_type(p, key))

    typed = texts.select(
        *keep, "_has_value", "_is_valid_object", "_sid", "_temp", "_hum", "_aqi", "_ts",
        kind("_sid", F.col("_sid_key")).alias("_sid_t"),
        kind("_temp", F.lit("temperature")).alias("_temp_t"),
        kind("_hum", F.lit("humidity")).alias("_hum_t"),
        kind("_aqi", F.col("_aqi_key")).alias("_aqi_t"),
        kind("_ts", F.lit("timestamp")).alias("_ts_t"),
        *(F.col(c).rlike(JSON_NUMBER).alias(f"{c}_n") for c in ("_temp", "_hum", "_aqi")),
    )
    sid_missing = F.col("_sid").isNull() | F.coalesce(is_container_type(F.col("_sid_t")), F.lit(False))
    temp, temp_ok = _measure("_temp")
    hum, hum_ok = _measure("_hum")
    aqi_d, aqi_ok = _measure("_aqi")
    ts_t = F.col("_ts_t")
    ts_is_text = ts_t.isNull() | (ts_t == "STRING") | is_number_type(ts_t)
    measured = typed.select(
        *keep, "_has_value", "_is_valid_object",
        temp.alias("_temp_d"), hum.alias("_hum_d"), aqi_d.alias("_aqi_d"),
        temp_ok.alias("_temp_ok"), hum_ok.alias("_hum_ok"), aqi_ok.alias("_aqi_ok"),
        sid_missing.alias("_sid_missing"),
        F.when(~sid_missing, F.col("_sid")).alias("sensor_id"),
        F.when(ts_is_text, F.col("_ts")).alias("timestamp"),
    )
    aqi = truncate_to_int(F.col("_aqi_d"))
    error = (
        F.when(F.col("payload").isNull(), F.lit("invalid_utf8"))
        .when(~F.col("_has_value"), F.lit("invalid_json"))
        .when(~F.col("_is_valid_object"), F.lit("not_object"))
        .when(F.col("_sid_missing"), F.lit("missing_sensor_id"))
        .when(~F.col("_temp_ok") | ~F.col("_hum_ok") | ~F.col("_aqi_ok") | aqi.isNull(), F.lit("bad_measure"))
    )
    out = measured.select(
        *keep,
        "sensor_id",
        F.col("_temp_d").alias("temperature"),
        F.col("_hum_d").alias("humidity"),
        aqi.alias("air_quality_index"),
        "timestamp",
        error.alias("error_type"),
    )
    return counted(out, "parsed_records", F.count("sensor_id").alias("accepted"))


def parse_readings(records: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Accepted records as typed readings.

    ``on_error="quarantine"`` drops rejected records here; route them with
    :func:`rejected_records`. ``on_error="fail"`` stops the job at the first
    rejected record instead.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    parsed = parse_payloads(records)
    err = F.col("error_type")
    if on_error == "fail":
        message = F.concat(
            F.lit("rejected record "), F.col("shard_id"), F.lit("/"),
            F.col("sequence_number"), F.lit(": "), err,
        )
        parsed = parsed.where(F.when(err.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))
    return parsed.where(err.isNull()).select(*READING_COLUMNS)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records the cold-path parse rejects, with error type and UTC arrival year."""
    parsed = parse_payloads(records)
    return parsed.where(F.col("error_type").isNotNull()).select(
        "error_type",
        utc_year(F.col("approximate_arrival_timestamp")).alias("year"),
        "shard_id",
        "sequence_number",
        "data",
        "approximate_arrival_timestamp",
    )


def resolve_event_time(readings: DataFrame, fallback: Column | None = None) -> DataFrame:
    """Add ``event_time`` (never NULL) and ``event_time_source``.

    ``fallback`` defaults to the record's arrival time, which a replay sees
    again unchanged; pass ``F.current_timestamp()`` for wall-clock behaviour.
    """
    return counted(et.with_event_time(readings, "timestamp", fallback), "timed_readings")


def readings_once(records: DataFrame, with_event_time: bool = True) -> DataFrame:
    """Accepted readings, each record once, optionally with event time.

    Parsing happens before de-duplication so the shuffle carries the narrow
    typed row, not the payload bytes; copies parse identically.
    """
    readings = dedup_narrow(parse_readings(records))
    if with_event_time:
        readings = resolve_event_time(readings)
    return readings


def dedup_narrow(df: DataFrame) -> DataFrame:
    """Each record once in a batch frame of parsed rows (streams de-duplicate by window)."""
    if df.isStreaming:
        return df
    return copies_once(df)


__all__ = [
    "ERROR_TYPES", "READING_COLUMNS", "parse_payloads", "parse_readings", "readings_once",
    "rejected_records", "resolve_event_time",
]

"""Declared schemas. Nothing is inferred from the data."""

from pyspark.sql import types as T

# Stream record envelope: metadata from the broker plus the payload bytes.
ENVELOPE = T.StructType([
    T.StructField("approximate_arrival_timestamp", T.TimestampType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("sequence_number", T.StringType()),
    T.StructField("data", T.BinaryType()),
])

METADATA_COLUMNS = ["approximate_arrival_timestamp", "partition_key", "shard_id", "sequence_number"]
RECORD_KEY = ["shard_id", "sequence_number"]

# The 1-minute window table; every column is required.
AGGREGATE = T.StructType([
    T.StructField("sensor_id", T.StringType(), False),
    T.StructField("avg_temperature", T.DoubleType(), False),
    T.StructField("avg_air_quality", T.DoubleType(), False),
    T.StructField("event_count", T.LongType(), False),
    T.StructField("event_time_millis", T.LongType(), False),
])
AGGREGATE_COLUMNS = [f.name for f in AGGREGATE.fields]
AGGREGATE_DDL = ", ".join(
    f"{f.name} {f.dataType.simpleString().upper()} NOT NULL" for f in AGGREGATE.fields
)

VIEW_REFRESHES = T.StructType([
    T.StructField("refresh_id", T.LongType()),
    T.StructField("database_name", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("refresh_type", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("last_refresh_time", T.TimestampType()),
])

SCAN_STATES = T.StructType([
    T.StructField("scan_time", T.TimestampType()),
    T.StructField("stream_name", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("sequence_number", T.StringType()),
    T.StructField("status", T.StringType()),
])

STREAM_METRICS = T.StructType([
    T.StructField("stream_name", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])

# Columns of the stored hot view, in table order.
VIEW_COLUMNS = METADATA_COLUMNS + [
    "sensor_id", "event_timestamp", "temperature", "humidity", "air_quality_index", "raw_payload",
]
VIEW_DDL = (
    "approximate_arrival_timestamp timestamp, partition_key string, shard_id string, sequence_number string, "
    "sensor_id string, event_timestamp string, temperature double, humidity double, air_quality_index int, "
    "raw_payload variant"
)

"""Batch plans: backfills, reports and the federated queries.

Every plan reads whole tables with declared schemas and leaves planning to
Catalyst; records are de-duplicated on ``(shard_id, sequence_number)`` after
they are narrowed, so shuffles carry typed rows rather than payload bytes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import audit, federation, freshness, ingest, lateness, monitoring, readings as cold, reports, view, windows
from pulsegrid.session import materialize, prepare_session
from pulsegrid.sinks import tables as sinks
from pulsegrid.sources import tables


def _records(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    cores = spark.sparkContext.defaultParallelism
    return tables.read_records(spark, tables.table_path(root, "stream_records"), min_partitions=cores)


def _aggregates(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_aggregates(spark, tables.table_path(root, "sensor_aggregates"))


def _readings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted readings with event time, each record once."""
    return cold.readings_once(_records(spark, root))


def _readings_table(spark: SparkSession, root: str) -> DataFrame:
    """Accepted readings written once, for plans that read them in several branches."""
    return materialize(_readings(spark, root), "readings")


def stored_view(spark: SparkSession, root: str) -> DataFrame:
    """The hot view as the hot path stores it: valid-JSON records, each once."""
    return view.telemetry_view(ingest.dedup_records(_records(spark, root)))


def _view_fields(spark: SparkSession, root: str) -> DataFrame:
    """The view's typed columns, each record once.

    The federated queries never read raw_payload, so it is not built; fields
    are extracted map-side and the narrow rows de-duplicated, so no payload
    bytes cross the shuffle.
    """
    return ingest.copies_once(view.extract_typed_fields(_records(spark, root)))


# Scans and record-level operators.

def read_records(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root)


def decode_payload(spark: SparkSession, root: str) -> DataFrame:
    return ingest.decode_payload(_records(spark, root))


def filter_valid_json(spark: SparkSession, root: str) -> DataFrame:
    return ingest.filter_valid_json(_records(spark, root))


def dedup_records(spark: SparkSession, root: str) -> DataFrame:
    return ingest.dedup_records(_records(spark, root))


def parse_readings(spark: SparkSession, root: str) -> DataFrame:
    return cold.dedup_narrow(cold.parse_readings(_records(spark, root)))


def route_errors_rows(spark: SparkSession, root: str) -> DataFrame:
    rejected = cold.rejected_records(_records(spark, root))
    return ingest.copies_once(rejected).select("error_type", "year", "shard_id", "sequence_number", "data")


def extract_typed_fields(spark: SparkSession, root: str) -> DataFrame:
    return view.extract_typed_fields(_records(spark, root))


def keep_raw_payload(spark: SparkSession, root: str) -> DataFrame:
    return view.keep_raw_payload(_records(spark, root))


def telemetry_view(spark: SparkSession, root: str) -> DataFrame:
    return view.telemetry_view(_records(spark, root))


def resolve_event_time(spark: SparkSession, root: str) -> DataFrame:
    return _readings(spark, root).select("shard_id", "sequence_number", "event_time")


# Aggregation.

def tumbling_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return windows.tumbling_aggregates(_readings(spark, root))


def to_aggregate_rows(spark: SparkSession, root: str) -> DataFrame:
    return windows.to_aggregate_rows(windows.tumbling_aggregates(_readings(spark, root)))


def sensor_averages(spark: SparkSession, root: str) -> DataFrame:
    return windows.sensor_averages(cold.readings_once(_records(spark, root), with_event_time=False))


def merge_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return windows.merge_aggregates(_aggregates(spark, root))


def hourly_sensor_rollup(spark: SparkSession, root: str) -> DataFrame:
    return windows.hourly_sensor_rollup(_aggregates(spark, root))


def open_windows_at_end(spark: SparkSession, root: str) -> DataFrame:
    return windows.open_windows_at_end(_readings(spark, root))


def drop_late_readings(spark: SparkSession, root: str) -> DataFrame:
    return lateness.drop_late_readings(_readings_table(spark, root))


def late_reading_report(spark: SparkSession, root: str) -> DataFrame:
    return lateness.late_reading_report(_readings_table(spark, root))


# Federated queries.

def join_live_history(spark: SparkSession, root: str) -> DataFrame:
    return federation.join_live_history(_view_fields(spark, root), _aggregates(spark, root))


def reading_deviations(spark: SparkSession, root: str) -> DataFrame:
    joined = federation.join_live_history(_view_fields(spark, root), _aggregates(spark, root))
    return federation.reading_deviations(joined)


def _recent_view(
    spark: SparkSession,
    root: str,
    n: int,
    sensors: DataFrame | None = None,
    horizon: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """The view's typed rows of the most recent arrivals, enough to hold the newest ``n``.

    Starts with the last ``horizon`` of arrivals before the newest one and
    widens it fourfold until it holds ``n`` view rows (of ``sensors`` when
    given) or covers everything. Every record left out arrived before every
    record kept, so the newest ``n`` are always inside. The arrival filter
    reaches the Parquet scan, where row-group statistics skip older data.
    """
    records = _records(spark, root)
    arrival = F.col("approximate_arrival_timestamp")
    last = records.agg(F.max(arrival)).first()[0]
    if last is None:
        return _view_fields(spark, root)
    while True:
        cutoff = last - horizon
        rows = ingest.copies_once(view.extract_typed_fields(records.where(arrival >= F.lit(cutoff))))
        if sensors is not None:
            rows = rows.where(F.col("sensor_id").isNotNull()).join(sensors, "sensor_id", "left_semi")
        if rows.limit(n).count() >= n or records.where(arrival < F.lit(cutoff)).limit(1).count() == 0:
            return rows
        horizon = horizon * 4


def latest_readings(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return view.latest_readings(_recent_view(spark, root, n), n)


def latest_deviations(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    aggregates = _aggregates(spark, root)
    sensors = aggregates.select("sensor_id").distinct()
    return federation.latest_deviations(_recent_view(spark, root, n, sensors), aggregates, n)


def scan_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """The first stored windows, read by name from the catalog."""
    sinks.publish_aggregates(spark, tables.table_path(root, "sensor_aggregates"), "pulsegrid_sensor_aggregates")
    return federation.scan_aggregates(spark.table("pulsegrid_sensor_aggregates"))


def reading_vs_consolidated_mean(spark: SparkSession, root: str) -> DataFrame:
    return federation.reading_vs_consolidated_mean(_view_fields(spark, root), _aggregates(spark, root))


def duplicate_window_audit(spark: SparkSession, root: str) -> DataFrame:
    return federation.duplicate_window_audit(_aggregates(spark, root))


def sensor_deviation_summary(spark: SparkSession, root: str) -> DataFrame:
    return federation.sensor_deviation_summary(_view_fields(spark, root), _aggregates(spark, root))


# Monitoring and audits.

def view_refresh_status(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    refreshes = tables.read_view_refreshes(spark, tables.table_path(root, "view_refreshes"))
    return monitoring.view_refresh_status(refreshes)


def refresh_reliability(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    refreshes = tables.read_view_refreshes(spark, tables.table_path(root, "view_refreshes"))
    return monitoring.refresh_reliability(refreshes)


def shard_scan_state(spark: SparkSession, root: str) -> DataFrame:
    scans = tables.read_scan_states(spark, tables.table_path(root, "scan_states"))
    return monitoring.shard_scan_state(_records(spark, root), scans)


def scan_position_regressions(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    scans = tables.read_scan_states(spark, tables.table_path(root, "scan_states"))
    return monitoring.scan_position_regressions(scans)


def scan_lag_history(spark: SparkSession, root: str) -> DataFrame:
    scans = tables.read_scan_states(spark, tables.table_path(root, "scan_states"))
    return audit.scan_lag_history(scans, _records(spark, root))


def view_freshness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per shard, how long records waited until a refresh of the view read them."""
    scans = tables.read_scan_states(spark, tables.table_path(root, "scan_states"))
    return freshness.view_freshness(_records(spark, root), scans)


def throughput_alarms(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    metrics = tables.read_stream_metrics(spark, tables.table_path(root, "stream_metrics"))
    return monitoring.throughput_alarms(metrics)


def metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    metrics = tables.read_stream_metrics(spark, tables.table_path(root, "stream_metrics"))
    return monitoring.metric_rollup(metrics)


def shard_load_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return audit.shard_load_per_minute(_records(spark, root))


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    return audit.redelivery_report(_records(spark, root))


def ingest_latency_profile(spark: SparkSession, root: str) -> DataFrame:
    return audit.ingest_latency_profile(_readings(spark, root))


def window_revision_report(spark: SparkSession, root: str) -> DataFrame:
    stored = tables.read_aggregates(spark, tables.table_path(root, "live_aggregates"))
    return reports.window_revision_report(stored, _readings(spark, root))


def air_quality_episodes(spark: SparkSession, root: str) -> DataFrame:
    return reports.air_quality_episodes(windows.tumbling_aggregates(_readings(spark, root)))


def sensor_silence_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.sensor_silence_report(cold.parse_readings(_records(spark, root)))


def rejected_record_summary(spark: SparkSession, root: str) -> DataFrame:
    # Only what the summary counts is shuffled, never the payloads.
    rejected = cold.rejected_records(_records(spark, root)).select(
        "error_type", "shard_id", "sequence_number", "approximate_arrival_timestamp"
    )
    rejected = ingest.copies_once(rejected)
    return audit.rejected_record_summary(rejected)


def parser_agreement_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.parser_agreement_audit(_records(spark, root))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return audit.schema_drift_report(_records(spark, root))


def sensor_health_report(spark: SparkSession, root: str) -> DataFrame:
    return audit.sensor_health_report(_readings(spark, root))


def event_time_source_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.event_time_source_counts(_readings(spark, root))


__all__ = [name for name in dir() if not name.startswith("_") and name not in (
    "dt",
    "annotations", "DataFrame", "SparkSession", "F", "audit", "federation", "freshness", "ingest", "lateness",
    "monitoring", "cold", "reports", "sinks", "view", "windows", "prepare_session", "materialize", "tables",
)]

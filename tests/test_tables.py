"""Catalog tables and the refresh log as the monitoring reports read it."""

import os
import tempfile

from pulsegrid import schemas
from pulsegrid.operators import monitoring
from pulsegrid.sinks import tables as sinks
from pulsegrid.sources import tables
from pulsegrid.streaming import hot_path
from tests.test_streaming import _land


def test_ensure_table_by_name_is_idempotent(spark):
    location = os.path.join(tempfile.mkdtemp(prefix="catalog-"), "sensor_aggregates")
    first = sinks.ensure_aggregate_table(spark, location=location, name="telemetry_test.sensor_aggregates")
    assert first.count() == 0
    assert first.columns == schemas.AGGREGATE_COLUMNS
    spark.createDataFrame([("s", 1.0, 2.0, 3, 60000)], schemas.AGGREGATE).write.mode("append").parquet(location)
    spark.catalog.refreshTable("telemetry_test.sensor_aggregates")
    again = sinks.ensure_aggregate_table(spark, location=location, name="telemetry_test.sensor_aggregates")
    assert [tuple(r) for r in again.collect()] == [("s", 1.0, 2.0, 3, 60000)]


def test_refresh_log_feeds_monitoring(spark):
    work = tempfile.mkdtemp(prefix="refresh-log-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    _land(spark, landing, "a", [1000, 2000], start_seq=0)
    for _ in range(2):
        hot_path.refresh_view(
            spark, tables.read_records(spark, landing, streaming=True), f"{work}/v", f"{work}/c", f"{work}/log",
            name="live_readings_test",
        )
    log = hot_path.read_refresh_log(spark, f"{work}/log")
    status = monitoring.view_refresh_status(log, name="live_readings_test").collect()
    assert len(status) == 1 and status[0].state == "Success"
    assert status[0].last_refresh_time == max(r.last_refresh_time for r in log.collect())
    reliability = monitoring.refresh_reliability(log).collect()[0]
    assert (reliability.attempts, reliability.succeeded, reliability.failed) == (2, 2, 0)
    assert reliability.longest_gap_seconds is not None and reliability.longest_gap_seconds > 0


def test_quarantine_and_archive_folder_layout(spark, sf001):
    from pulsegrid.operators import ingest, readings

    work = tempfile.mkdtemp(prefix="layout-")
    records = tables.read_records(spark, f"{sf001}/stream_records.parquet")
    once = ingest.dedup_records(records)
    sinks.route_errors(readings.rejected_records(once), f"{work}/quarantine")
    sinks.archive_raw(once, f"{work}/archive")
    kinds = sorted(d for d in os.listdir(f"{work}/quarantine") if not d.startswith(("_", ".")))
    assert kinds and all(d.startswith("error_type=") for d in kinds)
    assert set(kinds) <= {f"error_type={e}" for e in readings.ERROR_TYPES}
    for d in kinds:
        assert all(y.startswith("year=") for y in os.listdir(f"{work}/quarantine/{d}") if not y.startswith(("_", ".")))
    years = [d for d in os.listdir(f"{work}/archive") if not d.startswith(("_", "."))]
    assert years == ["year=2025"]
    files = [f for f in os.listdir(f"{work}/archive/year=2025") if f.endswith(".parquet")]
    assert files and all(".gz." in f for f in files)


def test_failed_refresh_is_logged(spark):
    work = tempfile.mkdtemp(prefix="refresh-fail-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    # A made-up landing file that is not Parquet, so the refresh fails.
    with open(f"{landing}/broken.parquet", "wb") as f:
        f.write(b"not a parquet file")
    try:
        hot_path.refresh_view(
            spark, tables.read_records(spark, landing, streaming=True), f"{work}/v", f"{work}/c", f"{work}/log",
            name="live_readings_broken",
        )
        raised = False
    except Exception:
        raised = True
    assert raised
    log = hot_path.read_refresh_log(spark, f"{work}/log").collect()
    assert [(r.name, r.state) for r in log] == [("live_readings_broken", "Failed")]

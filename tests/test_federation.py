"""Live readings against stored windows: a hand-worked case and the top-k
rewrite against the literal join-sort-limit plan on whole tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pulsegrid.operators.view import arrival_order
from pulsegrid.plans import batch
from pulsegrid.schemas import AGGREGATE
from tests.helpers import close

VIEW_SCHEMA = (
    "approximate_arrival_timestamp timestamp, partition_key string, shard_id string, sequence_number string, "
    "sensor_id string, event_timestamp string, temperature double, humidity double, air_quality_index int"
)


@pytest.fixture()
def small(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    view = spark.createDataFrame([
        (t, "a", "shardId-0", "1", "a", "2024-01-01 00:00:07", 21.5, 50.0, 100),
        (t + dt.timedelta(seconds=5), "b", "shardId-0", "2", "b", "2024-01-01 00:00:12", 30.0, 50.0, 50),
        (t + dt.timedelta(seconds=6), "x", "shardId-0", "3", None, None, None, None, None),
    ], VIEW_SCHEMA)
    aggs = spark.createDataFrame([
        ("a", 20.25, 90.25, 4, 60000),
        ("a", 24.0, 110.0, 1, 120000),
    ], AGGREGATE)
    return view, aggs


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_latest_readings_equals_full_sort(spark, data_root, which):
    root = f"{data_root}/{which}"
    view = batch.stored_view(spark, root)
    full = view.orderBy(*arrival_order()).select(
        "sensor_id", "event_timestamp", "temperature", "humidity", "air_quality_index", "approximate_arrival_timestamp"
    ).collect()[:10]
    assert batch.latest_readings(spark, root).collect() == full


def test_join_fanout_counts(spark, sf001):
    view = batch.stored_view(spark, sf001)
    aggs = spark.read.parquet(f"{sf001}/sensor_aggregates.parquet")
    per_sensor_windows = {r.sensor_id: r.n for r in aggs.groupBy("sensor_id").agg(F.count("*").alias("n")).collect()}
    readings = view.where("sensor_id is not null").groupBy("sensor_id").count().collect()
    expected = sum(r["count"] * per_sensor_windows.get(r.sensor_id, 0) for r in readings)
    assert batch.join_live_history(spark, sf001).count() == expected


def test_deviation_summary_matches_rows(spark, sf001):
    rows = batch.reading_vs_consolidated_mean(spark, sf001).collect()
    summary = {r.sensor_id: r for r in batch.sensor_deviation_summary(spark, sf001).collect()}
    counts = {}
    for r in rows:
        counts[r.sensor_id] = counts.get(r.sensor_id, 0) + 1
    assert {k: v.readings for k, v in summary.items()} == counts


def test_recent_window_widens_until_enough(spark, data_root):
    root = f"{data_root}/sf0.001"
    view = batch.stored_view(spark, root)
    full = view.orderBy(*arrival_order()).select(
        "sensor_id", "event_timestamp", "temperature", "humidity", "air_quality_index", "approximate_arrival_timestamp"
    ).collect()
    for n in (700, 5000):
        assert batch.latest_readings(spark, root, n=n).collect() == full[:n]

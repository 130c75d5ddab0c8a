"""Monitoring over the refresh log, shard read positions and stream metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.ordering import MINUTE_MS, bucket_start, sequence_key

VIEW_KEY = ["database_name", "schema_name", "name"]
THROUGHPUT_METRICS = ("write_throughput_exceeded", "read_throughput_exceeded")


def view_refresh_status(refreshes: DataFrame, name: str | None = "live_readings_s00") -> DataFrame:
    """Each view's latest refresh: the row with the latest time, ties by greater id.

    A view whose rows all lack a time shows its greatest ``refresh_id``. With
    ``name=None`` every view is listed.
    """
    rows = refreshes if name is None else refreshes.where(F.col("name") == F.lit(name))
    t = F.col("last_refresh_time")
    rank = F.struct(t.isNotNull().alias("timed"), t.alias("t"), F.col("refresh_id").alias("id"))
    latest = F.max_by(F.struct("refresh_type", "state", "last_refresh_time"), rank)
    return rows.groupBy(*VIEW_KEY).agg(latest.alias("_r")).select(
        *VIEW_KEY, "_r.refresh_type", "_r.state", "_r.last_refresh_time"
    )


def refresh_reliability(refreshes: DataFrame) -> DataFrame:
    """Per view: attempts by outcome, last success and the longest gap between successes."""
    # Rows with the same refresh_id are exact copies.
    attempts = refreshes.distinct()
    state = F.col("state")
    counts = attempts.groupBy(*VIEW_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(state == "Success", 1)).alias("succeeded"),
        F.count(F.when(state == "Failed", 1)).alias("failed"),
        F.count(F.when(state == "Started", 1)).alias("started"),
        F.count(F.when(state.isNull(), 1)).alias("unknown"),
        F.max(F.when(state == "Success", F.col("last_refresh_time"))).alias("last_success"),
    )
    successes = (
        attempts.where((state == "Success") & F.col("last_refresh_time").isNotNull())
        .select(*VIEW_KEY, F.unix_micros("last_refresh_time").alias("_t"))
        .distinct()
    )
    previous = F.lag("_t").over(Window.partitionBy(*VIEW_KEY).orderBy("_t"))
    gaps = (
        successes.withColumn("_gap", (F.col("_t") - previous) / F.lit(1_000_000.0))
        .groupBy(*VIEW_KEY)
        .agg(F.max("_gap").alias("longest_gap_seconds"))
    )
    return counts.join(gaps, VIEW_KEY, "left").select(
        *VIEW_KEY, "attempts", "succeeded", "failed", "started", "unknown", "last_success",
        "longest_gap_seconds",
    )


def _ge_sequence(a, b):
    """a >= b for decimal sequence numbers compared as integers."""
    ka, kb = sequence_key(a), sequence_key(b)
    return (ka.digits > kb.digits) | ((ka.digits == kb.digits) & (ka.value >= kb.value))


def shard_scan_state(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Per shard: the view's last read position against the newest record."""
    source = records.groupBy("shard_id").agg(
        F.max_by("sequence_number", sequence_key(F.col("sequence_number"))).alias("source_sequence_number")
    )
    rank = F.struct(F.col("scan_time"), sequence_key(F.col("sequence_number")))
    latest = scans.groupBy("shard_id").agg(
        F.max_by(F.struct("stream_name", "sequence_number"), rank).alias("_s")
    ).select("shard_id", "_s.stream_name", "_s.sequence_number")
    both = source.join(latest, "shard_id", "full_outer")
    pos, src = F.col("sequence_number"), F.col("source_sequence_number")
    caught_up = pos.isNotNull() & (src.isNull() | _ge_sequence(pos, src))
    return both.select(
        "stream_name", "shard_id", "sequence_number", "source_sequence_number",
        F.when(caught_up, F.lit("caught_up")).otherwise(F.lit("behind")).alias("status"),
    )


def scan_position_regressions(scans: DataFrame) -> DataFrame:
    """Recorded read positions that move backwards within a shard.

    Scans of a shard are taken in time order (ties by position); a row whose
    position is below the greatest position recorded before it is a
    regression: the view was reset or a stale reader reported. ``previous_max``
    is that earlier greatest position. A missing position after a recorded
    one counts as a regression too. The window runs over the scan log of one
    shard, one row per refresh.
    """
    once = scans.select("scan_time", "stream_name", "shard_id", "sequence_number").distinct()
    key = sequence_key(F.col("sequence_number"))
    keyed = once.withColumn("_key", key)
    earlier = (
        Window.partitionBy("shard_id")
        .orderBy("scan_time", "_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    best = F.max(F.struct(F.col("_key").alias("k"), F.col("sequence_number").alias("s"))).over(earlier)
    marked = keyed.withColumn("_best", best)
    best_key = F.col("_best.k")
    pk = F.col("_key")
    has_best = F.col("_best").isNotNull() & F.col("_best.s").isNotNull()
    below = F.col("sequence_number").isNull() | (pk.digits < best_key.digits) | (
        (pk.digits == best_key.digits) & (pk.value < best_key.value)
    )
    return marked.where(has_best & below).select(
        "scan_time", "stream_name", "shard_id", "sequence_number",
        F.col("_best.s").alias("previous_max"),
    )


def throughput_alarms(metrics: DataFrame, period_ms: int = 60_000, threshold: float = 0.0) -> DataFrame:
    """Per stream, throughput-exceeded metric and period: the sum and whether it alarms."""
    points = metrics.where(F.col("metric_name").isin(*THROUGHPUT_METRICS))
    summed = points.groupBy(
        "stream_name", "metric_name", bucket_start(F.col("ts"), period_ms).alias("period_start")
    ).agg(F.sum("value").alias("total"))
    return summed.withColumn("alarm", F.col("total") > F.lit(threshold))


def metric_rollup(metrics: DataFrame) -> DataFrame:
    """One-minute statistics per stream and metric."""
    return metrics.groupBy(
        "stream_name", "metric_name", bucket_start(F.col("ts"), MINUTE_MS).alias("minute_start")
    ).agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("value").alias("total"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        F.avg("value").alias("mean"),
    )

# The same results stated in SQL (DuckDB), over the tables registered as views under their names.

LATEST_REFRESH_SQL = """
SELECT database_name, schema_name, name,
       arg_max(refresh_type, (last_refresh_time IS NOT NULL, coalesce(last_refresh_time, TIMESTAMPTZ '1970-01-01'), refresh_id)) AS refresh_type,
       arg_max(state, (last_refresh_time IS NOT NULL, coalesce(last_refresh_time, TIMESTAMPTZ '1970-01-01'), refresh_id)) AS state,
       arg_max(last_refresh_time, (last_refresh_time IS NOT NULL, coalesce(last_refresh_time, TIMESTAMPTZ '1970-01-01'), refresh_id)) AS last_refresh_time
FROM view_refreshes
WHERE name = 'live_readings_s00'
GROUP BY database_name, schema_name, name
"""

REFRESH_RELIABILITY_SQL = """
WITH attempts AS (
    SELECT * FROM view_refreshes QUALIFY row_number() OVER (PARTITION BY refresh_id) = 1
), successes AS (
    SELECT DISTINCT database_name, schema_name, name, last_refresh_time AS t
    FROM attempts WHERE state = 'Success' AND last_refresh_time IS NOT NULL
), gaps AS (
    SELECT database_name, schema_name, name,
           max(epoch_us(t) - epoch_us(prev)) / 1e6 AS longest_gap_seconds
    FROM (SELECT *, lag(t) OVER (PARTITION BY database_name, schema_name, name ORDER BY t) AS prev FROM successes)
    GROUP BY ALL
)
SELECT a.database_name, a.schema_name, a.name,
       count(*) AS attempts,
       count(*) FILTER (WHERE state = 'Success') AS succeeded,
       count(*) FILTER (WHERE state = 'Failed') AS failed,
       count(*) FILTER (WHERE state = 'Started') AS started,
       count(*) FILTER (WHERE state IS NULL) AS unknown,
       max(last_refresh_time) FILTER (WHERE state = 'Success') AS last_success,
       any_value(g.longest_gap_seconds) AS longest_gap_seconds
FROM attempts a
LEFT JOIN gaps g USING (database_name, schema_name, name)
GROUP BY a.database_name, a.schema_name, a.name
"""

SHARD_POSITIONS_SQL = """
WITH src AS (
    SELECT shard_id, arg_max(sequence_number, lpad(sequence_number, 80, '0')) AS source_sequence_number
    FROM stream_records GROUP BY shard_id
), scans AS (
    SELECT shard_id,
           arg_max(stream_name, (scan_time, coalesce(lpad(sequence_number, 80, '0'), ''))) AS stream_name,
           arg_max(sequence_number, (scan_time, coalesce(lpad(sequence_number, 80, '0'), ''))) AS sequence_number
    FROM scan_states GROUP BY shard_id
)
SELECT s.stream_name, coalesce(src.shard_id, s.shard_id) AS shard_id, s.sequence_number, src.source_sequence_number,
       CASE WHEN s.sequence_number IS NOT NULL
                 AND (src.source_sequence_number IS NULL
                      OR lpad(s.sequence_number, 80, '0') >= lpad(src.source_sequence_number, 80, '0'))
            THEN 'caught_up' ELSE 'behind' END AS status
FROM src FULL OUTER JOIN scans s ON src.shard_id = s.shard_id
"""

THROUGHPUT_ALARMS_SQL = """
SELECT stream_name, metric_name,
       make_timestamptz((epoch_ms(ts) // 60000) * 60000 * 1000) AS period_start,
       sum(value) AS total,
       sum(value) > 0 AS alarm
FROM stream_metrics
WHERE metric_name IN ('write_throughput_exceeded', 'read_throughput_exceeded')
GROUP BY 1, 2, 3
"""

METRIC_ROLLUP_SQL = """
SELECT stream_name, metric_name,
       make_timestamptz((epoch_ms(ts) // 60000) * 60000 * 1000) AS minute_start,
       count(*) AS points, sum(value) AS total, min(value) AS minimum, max(value) AS maximum, avg(value) AS mean
FROM stream_metrics
GROUP BY 1, 2, 3
"""

"""Jobs that write: streaming runs, backfills and sinks, each returning what it wrote.

Outputs and checkpoints live in a fresh folder under the cluster's
``spark.checkpoint.dir`` (one per run), so runs never collide. Streaming jobs
run with ``availableNow``: they process what has arrived and stop, the way an
on-demand refresh or a scheduled job does; a continuous deployment passes an
interval trigger to the same functions.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from pulsegrid.functions.ordering import utc_year
from pulsegrid.operators import ingest, readings as cold, reports, tap, windows
from pulsegrid.schemas import RECORD_KEY
from pulsegrid.session import prepare_session, run_folder
from pulsegrid.sinks import tables as sinks
from pulsegrid.sources import tables
from pulsegrid.streaming import cold_path, corrections, fields, hot_path, progress


# Each file of the archive is flushed after about this many bytes, or after 60 seconds in a continuous job.
FLUSH_BYTES = 5 << 20


def _source(spark: SparkSession, root: str, streaming: bool = True, max_bytes: int | None = None) -> DataFrame:
    prepare_session(spark)
    cores = spark.sparkContext.defaultParallelism
    path = tables.table_path(root, "stream_records")
    return tables.read_records(spark, path, streaming=streaming, max_bytes_per_trigger=max_bytes, min_partitions=cores)


def watermarked_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Stream the records through the watermarked window aggregation; the emitted windows."""
    work = run_folder(spark, "watermarked")
    aggregates = cold_path.watermarked_aggregates(_source(spark, root))
    sinks.append_aggregates(aggregates, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return tables.read_aggregates(spark, f"{work}/table")


def append_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Append closed windows to a new, empty table; the table afterwards."""
    work = run_folder(spark, "append")
    target = f"{work}/sensor_aggregates"
    sinks.ensure_aggregate_table(spark, location=target)
    aggregates = cold_path.watermarked_aggregates(_source(spark, root))
    sinks.append_aggregates(aggregates, target, f"{work}/checkpoint").awaitTermination()
    return tables.read_aggregates(spark, target)


def cold_path_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole cold path over the record stream; the aggregate table afterwards."""
    work = run_folder(spark, "cold-path")
    target = f"{work}/sensor_aggregates"
    sinks.ensure_aggregate_table(spark, location=target)
    started = cold_path.run_cold_path(
        _source(spark, root), target, f"{work}/quarantine", f"{work}/checkpoints",
        trigger="availableNow",
    )
    cold_path.await_all(started)
    cold_path.print_aggregates(spark, target, f"{work}/checkpoints/console").awaitTermination()
    return tables.read_aggregates(spark, target)


def continue_aggregation(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Run the cold path over what landed since its last run in ``work``; the table afterwards.

    Read positions and open windows are saved in ``work``, so a window that was open when
    the last run ended is completed by this one.
    """
    prepare_session(spark)
    records = tables.read_records(spark, landing, streaming=True)
    target = f"{work}/sensor_aggregates"
    cold_path.await_all(cold_path.run_cold_path(records, target, f"{work}/quarantine", f"{work}/checkpoints", trigger="availableNow"))
    return tables.read_aggregates(spark, target)


def resume_aggregation(spark: SparkSession, root: str) -> DataFrame:
    """Run the cold path, stop, and restart it on the same saved state; the table afterwards."""
    work = run_folder(spark, "resume")
    for _ in range(2):
        out = continue_aggregation(spark, tables.table_path(root, "stream_records"), work)
    return out


def continue_corrections(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Store and correct windows for what landed since the last run in ``work``; all windows corrected so far."""
    prepare_session(spark)
    records = tables.read_records(spark, landing, streaming=True)
    corrections.correct_windows(records, f"{work}/sensor_aggregates", f"{work}/corrections").awaitTermination()
    return corrections.late_corrections(spark, f"{work}/corrections")


def continue_view(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Refresh the view in ``work`` with the records that landed since its last refresh; the view afterwards."""
    prepare_session(spark)
    records = tables.read_records(spark, landing, streaming=True)
    return hot_path.refresh_view(spark, records, f"{work}/view", f"{work}/checkpoint", f"{work}/refresh_log")


def continue_fields(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Refresh the view in ``work``, give new payload keys a column, and list those columns' values."""
    continue_view(spark, landing, work)
    fields.note_fields(spark, f"{work}/view", f"{work}/fields", f"{work}/fields_checkpoint").awaitTermination()
    types = fields.field_types(spark, f"{work}/fields")
    return fields.field_values(fields.grown_view(spark, f"{work}/view", types), types)


def route_errors(spark: SparkSession, root: str) -> DataFrame:
    """File rejected records by error type and year from the stream; the filed rows."""
    work = run_folder(spark, "quarantine")
    rejected = ingest.dedup_records(cold.rejected_records(_source(spark, root)))
    sinks.route_errors(rejected, f"{work}/quarantine", f"{work}/checkpoint").awaitTermination()
    return sinks.read_quarantine(spark, f"{work}/quarantine").select(
        "error_type", "year", "shard_id", "sequence_number", "data"
    )


def hot_path_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest each record once into the stored view; the view after one refresh."""
    work = run_folder(spark, "hot-path")
    return hot_path.refresh_view(
        spark, _source(spark, root), f"{work}/view", f"{work}/checkpoint", f"{work}/refresh_log"
    )


def refresh_view(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the stored view twice on the same input; the second run adds nothing."""
    work = run_folder(spark, "refresh")
    for _ in range(2):
        out = hot_path.refresh_view(
            spark, _source(spark, root), f"{work}/view", f"{work}/checkpoint", f"{work}/refresh_log"
        )
    return out


def archive_raw(spark: SparkSession, root: str) -> DataFrame:
    """Archive each record's payload from the stream, a few megabytes to a file; the archive read back.

    De-duplication deals the records to ``spark.sql.shuffle.partitions`` tasks, each with a
    file of its own. A step takes in enough for all of them, so that a backlog needs few steps.
    """
    work = run_folder(spark, "archive")
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    once = ingest.dedup_records(_source(spark, root, max_bytes=writers * FLUSH_BYTES))
    sinks.archive_raw(once, f"{work}/archive", f"{work}/checkpoint").awaitTermination()
    return sinks.read_archive(spark, f"{work}/archive")


def archive_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Window averages rebuilt from the compressed archive alone.

    The archive keeps no arrival time, so readings whose event time would
    fall back to it are left out.
    """
    work = run_folder(spark, "archive-backfill")
    once = ingest.dedup_records(_source(spark, root, streaming=False))
    sinks.archive_raw(once, f"{work}/archive")
    archived = sinks.read_archive(spark, f"{work}/archive").select(
        F.lit(None).cast("timestamp").alias("approximate_arrival_timestamp"),
        F.lit(None).cast("string").alias("shard_id"),
        F.lit(None).cast("string").alias("sequence_number"),
        "data",
    )
    readings = cold.resolve_event_time(cold.parse_readings(archived))
    dated = readings.where(F.col("event_time_source") != "fallback")
    return windows.tumbling_aggregates(dated)


def aggregate_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Recompute every window in batch and write it, replacing covered windows; run twice."""
    work = run_folder(spark, "backfill")
    target = f"{work}/sensor_aggregates"
    for _ in range(2):
        backfill_windows(spark, _source(spark, root, streaming=False), target)
    return tables.read_aggregates(spark, target)


def backfill_windows(spark: SparkSession, records: DataFrame, target: str) -> None:
    """Write the windows of ``records`` into the table at ``target``.

    Stored rows of windows the backfill covers are replaced; other rows stay. If a
    stream appends to the table, windows still open at the end of the records are left
    to it: stored now, they would hide what it appends when they close.
    """
    if tables.path_exists(spark, f"{target}/_spark_metadata"):
        return repair_windows(spark, records, target)
    sinks.ensure_aggregate_table(spark, location=target)
    fresh = windows.tumbling_aggregates(cold.readings_once(records))
    sinks.revise_aggregates(windows.to_aggregate_rows(fresh), target)


def repair_windows(spark: SparkSession, records: DataFrame, target: str) -> None:
    """Replace every closed window of ``records`` in the table at ``target`` by a recomputed one.

    Windows still open at the end of the records stay with the stream.
    """
    closed = windows.closed_windows_at_end(cold.readings_once(records))
    sinks.revise_aggregates(windows.to_aggregate_rows(closed), target)


def aggregate_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """Correct the windows that a stream stored wrongly or lost; the table afterwards."""
    work = run_folder(spark, "repair")
    target = f"{work}/sensor_aggregates"
    streamed = tables.stream_aggregates(spark, tables.table_path(root, "live_aggregates"))
    sinks.append_aggregates(streamed, target, f"{work}/checkpoint").awaitTermination()
    repair_windows(spark, _source(spark, root, streaming=False), target)
    return tables.read_aggregates(spark, target)


def aggregate_compaction_job(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite a table that streams appended to, as one row per window in few files; the table afterwards.

    The second run finds nothing to do.
    """
    work = run_folder(spark, "compaction")
    target = f"{work}/sensor_aggregates"
    streamed = [tables.stream_aggregates(spark, tables.table_path(root, name)) for name in ("sensor_aggregates", "live_aggregates")]
    sinks.append_aggregates(streamed[0].unionByName(streamed[1]), target, f"{work}/checkpoint").awaitTermination()
    while sinks.compact_aggregates(spark, target):
        pass
    return tables.read_aggregates(spark, target)


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per output and arrival year, the records that archive, view and quarantine were due and what they hold.

    The three streams run at the same time, so that one keeps the cores busy while another commits.
    """
    records = _source(spark, root, streaming=False)
    year = utc_year(F.col("approximate_arrival_timestamp")).alias("year")
    due = {
        "archive": records.select(*RECORD_KEY, year),
        "view": ingest.filter_valid_json(records).select(*RECORD_KEY, year),
        "quarantine": cold.rejected_records(records).select(*RECORD_KEY, "year"),
    }
    with ThreadPoolExecutor(3) as pool:
        archive, view, quarantine = pool.map(lambda job: job(spark, root), [archive_raw, hot_path_job, route_errors])
    stored = {"archive": archive.select("year"), "view": view.select(year), "quarantine": quarantine.select("year")}
    return reports.delivery_reconciliation({name: ingest.copies_once(rows) for name, rows in due.items()}, stored)


def ensure_aggregate_table(spark: SparkSession, root: str) -> DataFrame:
    """Ensure the table where it already exists: it is left as it is and read."""
    prepare_session(spark)
    return sinks.ensure_aggregate_table(spark, location=tables.table_path(root, "sensor_aggregates"))


def debug_tap(spark: SparkSession, root: str) -> DataFrame:
    """Window averages with every row printed and a named count of parsed readings."""
    readings = cold.readings_once(_source(spark, root, streaming=False))
    readings = readings.observe("parsed_readings", F.count(F.lit(1)).alias("rows"))
    return tap.debug_tap(windows.tumbling_aggregates(readings))


OUTPUTS = ["view", "aggregates", "archive"]


def feed_outputs(spark: SparkSession, landing: str, work: str, outputs: list[str] = OUTPUTS) -> None:
    """Feed the hot view, the aggregate table and the archive from what landed since their last runs in ``work``.

    Each output is its own query with its own checkpoint, so a slow or stopped one never
    holds up the others. Their progress is logged at every commit.
    """
    prepare_session(spark)
    records = tables.read_records(spark, landing, streaming=True)
    source = {name: progress.watched(records, name) for name in outputs}
    start = {
        "view": lambda r: hot_path.start_view(r, f"{work}/view", f"{work}/checkpoints/view"),
        "aggregates": lambda r: sinks.append_aggregates(cold_path.watermarked_aggregates(r), f"{work}/aggregates", f"{work}/checkpoints/aggregates"),
        "archive": lambda r: sinks.archive_raw(ingest.dedup_records(r), f"{work}/archive", f"{work}/checkpoints/archive"),
    }
    with progress.ProgressLog(spark, f"{work}/progress") as log:
        log.wait([start[name](rows) for name, rows in source.items()])


def run_dual_path(spark: SparkSession, root: str) -> DataFrame:
    """Feed all outputs from one stream. One row per output with the rows it holds."""
    work = run_folder(spark, "dual-path")
    feed_outputs(spark, tables.table_path(root, "stream_records"), work)
    outputs = [
        ("hot_view", hot_path.read_view(spark, f"{work}/view")),
        ("aggregates", tables.read_aggregates(spark, f"{work}/aggregates")),
        ("archive", sinks.read_archive(spark, f"{work}/archive")),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("output"), "rows") for n, df in outputs]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def output_progress_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each output has read the stream after a run of all of them."""
    work = run_folder(spark, "output-progress")
    landing = tables.table_path(root, "stream_records")
    feed_outputs(spark, landing, work)
    return progress.output_progress(progress.read_log(spark, f"{work}/progress"), tables.read_records(spark, landing), OUTPUTS)


__all__ = [
    "aggregate_backfill_job", "aggregate_compaction_job", "aggregate_repair_job", "append_aggregates", "archive_backfill", "archive_raw", "cold_path_job",
    "continue_aggregation", "continue_corrections", "continue_fields", "continue_view", "debug_tap", "delivery_reconciliation", "ensure_aggregate_table", "feed_outputs", "hot_path_job",
    "output_progress_report", "refresh_view", "resume_aggregation",
    "route_errors", "run_dual_path", "watermarked_aggregates",
]



"""Table sinks with exactly-once semantics through checkpointed file sinks.

A streaming file sink commits each micro-batch through its ``_spark_metadata``
log together with the source offsets in the checkpoint, so a restarted query
never writes a batch twice and readers of the table root never see a partial
commit. Keep one stream per table and never mix batch appends into it: batch
jobs correct the aggregate table with :func:`revise_aggregates`.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegrid import schemas
from pulsegrid.functions.ordering import utc_year
from pulsegrid.operators.windows import one_row_per_window
from pulsegrid.sources.tables import (
    COMPACTED,
    EARLIER,
    REVISIONS,
    WINDOW_KEY,
    aggregate_layers,
    aggregates_sql,
    appended_files,
    committed_folders,
    newest_compaction,
    path_exists,
    read_aggregates,
    subfolders,
    write_once,
)

ARCHIVE_SCHEMA = "data binary, year int"
QUARANTINE_SCHEMA = (
    "shard_id string, sequence_number string, data binary, approximate_arrival_timestamp timestamp, "
    "error_type string, year int"
)


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def ensure_aggregate_table(spark: SparkSession, location: str | None = None, name: str | None = None) -> DataFrame:
    """Create the five-column aggregate table if it is missing; never touch an existing one.

    ``name`` registers the table in the catalog (``db.table`` creates the
    database when needed); ``location`` is where its files live. Returns the
    table's rows afterwards.
    """
    if name is None and location is None:
        raise ValueError("give a table name, a location or both")
    if name is not None:
        if "." in name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schemas.AGGREGATE_DDL}) USING parquet{where}")
        return spark.table(name).select(*schemas.AGGREGATE_COLUMNS)
    if not path_exists(spark, location):
        spark.createDataFrame([], schemas.AGGREGATE).write.mode("errorifexists").parquet(location)
    return read_aggregates(spark, location)


def _keep_earlier_rows(spark: SparkSession, target: str) -> None:
    """Copy the rows of a table that no stream has written to yet.

    Once a stream writes, its log alone says which files of the folder count;
    readers find the earlier rows in the copy.
    """
    if not path_exists(spark, target) or path_exists(spark, f"{target}/_spark_metadata"):
        return
    rows = appended_files(spark, target, newest_compaction(spark, target))
    if not committed_folders(spark, f"{target}/{EARLIER}") and not rows.isEmpty():
        rows.write.parquet(f"{target}/{EARLIER}/copy-{uuid.uuid4().hex[:12]}")


def revise_aggregates(windows: DataFrame, target: str) -> None:
    """Replace windows of the aggregate table by recomputed ones, one row for each window.

    The rows go to a new folder of the table and count from the moment it is
    complete, so readers never see half a revision, an interrupted one changes
    nothing, and a stream can append all the while. Only the given windows are
    written. Earlier files stay; other windows keep the rows they have.
    """
    spark = windows.sparkSession
    folder = f"{target}/{REVISIONS}"
    taken = [int(path.rsplit("=", 1)[1]) for path in subfolders(spark, folder)]
    windows.select(*schemas.AGGREGATE_COLUMNS).write.parquet(f"{folder}/revision={max(taken, default=0) + 1}")


# Files changed this long before the newest one are told apart by their time alone,
# later ones by name, since clocks of storage servers may differ.
CLOCK_SLACK_MS = 3_600_000


def publish_aggregates(spark: SparkSession, target: str, name: str) -> None:
    """Make the table at ``target`` readable as ``name`` in the catalog, revisions and compactions included.

    Publish it again after each of those; readers see the view before or after. Rows
    that a stream appends need nothing. The table must hold a file.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {aggregates_sql(spark, target)}")


def compact_aggregates(spark: SparkSession, target: str) -> bool:
    """Rewrite the aggregate table as one row per window in few sorted files.

    Returns whether there was anything to rewrite. The rows go to a new folder of the
    table. They count from the moment its description is in place, which is one atomic
    rename: readers see the table before or after, and an interrupted rewrite changes
    nothing. A stream and revisions can go on meanwhile; what they add later is read on
    top. If two rewrites end at once, one of them fails. The files that were
    taken in stay, unread.

    Rows equal in all columns are replays and count once, also across rewrites if the
    window had a single row. A partial result that is appended again after it was merged
    with others counts again.
    """
    done = newest_compaction(spark, target)
    files = appended_files(spark, target, done)
    layers = aggregate_layers(spark, target, files, done)
    if not layers.revisions and not layers.earlier and files.isEmpty():
        return False
    rows = one_row_per_window(layers.appended).withColumn("revision", F.lit(None).cast("long"))
    if layers.revised is not None:
        rows = rows.unionByName(layers.revised)
    folder = f"{target}/{COMPACTED}"
    data = f"{folder}/data-{uuid.uuid4().hex[:12]}"
    rows.hint("rebalance").sortWithinPartitions(*WINDOW_KEY).write.parquet(data)

    since, names = (done.since, done.files) if done else (0, {})
    changed = files.select(F.col("_metadata.file_name").alias("name"), F.unix_millis("_metadata.file_modification_time").alias("ms"))
    newest = changed.agg(F.max("ms")).first()[0]
    if newest is not None:
        since = max(since, newest - CLOCK_SLACK_MS)
        late = {r.name: r.ms for r in changed.where(F.col("ms") > since).distinct().collect()}
        names = {name: ms for name, ms in {**names, **late}.items() if ms > since}
    described = {
        "data": data, "revision": max([done.revision if done else 0, *layers.revisions]), "since": since, "files": names,
        "earlier": [*(done.earlier if done else []), *layers.earlier],
    }
    write_once(spark, f"{folder}/{done.version + 1 if done else 1}.json", json.dumps(described))
    return True


def append_aggregates(
    aggregates: DataFrame, target: str, checkpoint: str, trigger: str | None = "availableNow"
) -> StreamingQuery:
    """Append closed windows to the Parquet table at ``target``, each once.

    ``aggregates`` must be a streaming DataFrame in append mode (windows are
    final when emitted). ``trigger`` is ``"availableNow"`` for a run over what
    has arrived, or an interval such as ``"60 seconds"`` for a continuous job.
    Rows that the table held before stay in it.
    """
    _keep_earlier_rows(aggregates.sparkSession, target)
    writer = (
        aggregates.select(*schemas.AGGREGATE_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    return _trigger(writer, trigger).start()


def archive_frame(records: DataFrame) -> DataFrame:
    """Payload bytes with the UTC year of arrival, the archive's layout."""
    return records.select("data", utc_year(F.col("approximate_arrival_timestamp")).alias("year"))


def archive_raw(records: DataFrame, path: str, checkpoint: str | None = None,
                trigger: str | None = "availableNow") -> StreamingQuery | None:
    """Store payloads unchanged, gzip-compressed, in ``year=YYYY`` folders.

    Payloads are arbitrary bytes (invalid UTF-8, NUL, new lines), so they are
    kept as a binary column in gzip-compressed Parquet files rather than as
    lines of text. A stream flushes once per trigger (every 60 seconds in a
    continuous job); a batch writes once.
    """
    frame = archive_frame(records)
    if not records.isStreaming:
        frame.write.mode("append").option("compression", "gzip").partitionBy("year").parquet(path)
        return None
    writer = (
        frame.writeStream.format("parquet")
        .option("compression", "gzip")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .partitionBy("year")
    )
    return _trigger(writer, trigger).start()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive back: one row per archived record, ``year`` from the folder name."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select("year", "data")


def route_errors(rejected: DataFrame, path: str, checkpoint: str | None = None,
                 trigger: str | None = "availableNow") -> StreamingQuery | None:
    """File rejected records unchanged under ``error_type=.../year=...`` folders."""
    frame = rejected.select(
        "shard_id", "sequence_number", "data", "approximate_arrival_timestamp", "error_type", "year"
    )
    if not rejected.isStreaming:
        frame.write.mode("append").partitionBy("error_type", "year").parquet(path)
        return None
    writer = (
        frame.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .partitionBy("error_type", "year")
    )
    return _trigger(writer, trigger).start()


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)

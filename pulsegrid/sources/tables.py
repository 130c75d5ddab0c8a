"""Scans with declared schemas, batch or streaming.

The stream is landed as Parquet files of envelopes, so one reader serves both
a backfill (``spark.read``) and a continuous job (``spark.readStream``). Column
pruning and filters reach the Parquet scan because nothing here is eager.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid import schemas


# Folders inside the aggregate table, hidden from plain scans of it: windows that
# batch jobs recomputed, rows that were there before a stream took over, and rewrites
# of the table with a numbered description of what each took in.
REVISIONS = "_revisions"
EARLIER = "_earlier"
COMPACTED = "_compacted"
COMPACTION_SCHEMA = "data string, revision bigint, since bigint, files map<string, bigint>, earlier array<string>"

WINDOW_KEY = ["sensor_id", "event_time_millis"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one step. It is an error if the file exists."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, target = _file_system(spark, path)
    waiting = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:12]}.tmp")
    out = fs.create(waiting, False)
    out.write(bytearray(text.encode()))
    out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(waiting, target, gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0))


def replace_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, in place of one with that name."""
    fs, target = _file_system(spark, path)
    out = fs.create(target, True)
    out.write(bytearray(text.encode()))
    out.close()


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _stream_source_path(spark: SparkSession, path: str) -> str:
    # The file stream source needs a directory or a glob; a single file is
    # turned into a glob that matches only itself.
    if any(ch in path for ch in "*?[{"):
        return path
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """Spread ``df`` over ``min_partitions`` tasks when its scan yields fewer.

    A landing folder splits into many tasks and is returned as it is. A single
    Parquet row group is read by one task; spread, its payloads are parsed on
    every core. Records are spread by ``(shard_id, sequence_number)``, which puts
    the copies of a record in one task.
    """
    if df.rdd.getNumPartitions() >= min_partitions:
        return df
    if all(c in df.columns for c in schemas.RECORD_KEY):
        return df.repartition(min_partitions, *schemas.RECORD_KEY)
    return df.repartition(min_partitions)


def read_records(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Read stream records with the declared envelope schema.

    Every row comes back unchanged, repeats included. With ``streaming`` the
    same rows arrive as micro-batches, at most ``max_files_per_trigger`` files or
    about ``max_bytes_per_trigger`` bytes at a time (one file at least). A batch read is spread over ``min_partitions`` tasks if one is
    given, see :func:`spread`.
    """
    if not streaming:
        records = spark.read.schema(schemas.ENVELOPE).parquet(path)
        return records if min_partitions is None else spread(records, min_partitions)
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(_stream_source_path(spark, path))


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly under ``path``; none if it does not exist."""
    fs, hpath = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Folders directly under ``path``; none if it does not exist."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(hpath) if status.isDirectory())


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders under ``path`` whose write is complete."""
    return [folder for folder in subfolders(spark, path) if path_exists(spark, f"{folder}/_SUCCESS")]


def stream_aggregates(spark: SparkSession, path: str) -> DataFrame:
    """Stored windows as a stream, in the order their files were written."""
    return spark.readStream.schema(schemas.AGGREGATE).parquet(_stream_source_path(spark, path))


class Compaction(NamedTuple):
    """What the newest rewrite of the aggregate table took in.

    ``data`` holds its rows, with the ``revision`` that set a window, if one did. It
    covers revisions up to ``revision``, the copies in ``earlier``, all appended files
    changed up to ``since`` (epoch milliseconds), and the later ones named in ``files``
    with their own times.
    """

    version: int
    data: str
    revision: int
    since: int
    files: dict[str, int]
    earlier: list[str]


class AggregateLayers(NamedTuple):
    """The aggregate table in parts: rows as appended, and windows that batch jobs set, with their revision."""

    appended: DataFrame
    revised: DataFrame | None
    revisions: list[int]
    earlier: list[str]


def newest_compaction(spark: SparkSession, path: str) -> Compaction | None:
    versions = [int(name.split(".")[0]) for name in file_names(spark, f"{path}/{COMPACTED}") if re.fullmatch(r"[0-9]+\.json", name)]
    if not versions:
        return None
    written = spark.read.schema(COMPACTION_SCHEMA).json(f"{path}/{COMPACTED}/{max(versions)}.json").first()
    return Compaction(max(versions), *written)


def _not_compacted(done: Compaction | None) -> Column:
    """Whether a row's file was appended after a compaction. Spark skips the other files without opening them."""
    if done is None:
        return F.lit(True)
    later = F.col("_metadata.file_modification_time") > F.timestamp_millis(F.lit(done.since))
    return later & ~F.col("_metadata.file_name").isin(list(done.files)) if done.files else later


def revision_numbers(spark: SparkSession, path: str, after: int = 0) -> list[int]:
    """Committed revisions of the aggregate table that are newer than ``after``."""
    numbers = (int(folder.rsplit("=", 1)[1]) for folder in committed_folders(spark, f"{path}/{REVISIONS}"))
    return sorted(n for n in numbers if n > after)


def appended_files(spark: SparkSession, path: str, done: Compaction | None) -> DataFrame:
    """The rows of files that no compaction has taken in, as the table's folder holds them now."""
    return spark.read.schema(schemas.AGGREGATE).parquet(path).where(_not_compacted(done))


def aggregate_layers(spark: SparkSession, path: str, appended: DataFrame, done: Compaction | None) -> AggregateLayers:
    """All parts of the table, given its appended rows."""
    earlier = []
    if path_exists(spark, f"{path}/_spark_metadata"):
        earlier = [f for f in committed_folders(spark, f"{path}/{EARLIER}") if done is None or f not in done.earlier]
    if earlier:
        appended = appended.unionByName(spark.read.schema(schemas.AGGREGATE).parquet(*earlier))
    with_revision = f"{schemas.AGGREGATE_DDL}, revision bigint"
    revised = []
    if done is not None:
        stored = spark.read.schema(with_revision).parquet(done.data)
        appended = appended.unionByName(stored.where("revision is null").drop("revision"))
        revised.append(stored.where("revision is not null"))
    numbers = revision_numbers(spark, path, done.revision if done else 0)
    if numbers:
        folder = f"{path}/{REVISIONS}"
        revised.append(spark.read.schema(with_revision).option("basePath", folder).parquet(*(f"{folder}/revision={n}" for n in numbers)))
    if not revised:
        return AggregateLayers(appended, None, numbers, earlier)
    newest = F.max_by(F.struct("avg_temperature", "avg_air_quality", "event_count", "revision"), "revision")
    windows = reduce(DataFrame.unionByName, revised).groupBy("sensor_id", "event_time_millis").agg(newest.alias("newest"))
    windows = windows.select("sensor_id", "newest.*", "event_time_millis").select(*schemas.AGGREGATE_COLUMNS, "revision")
    untouched = appended.join(windows.select(*WINDOW_KEY), WINDOW_KEY, "left_anti").select(*schemas.AGGREGATE_COLUMNS)
    return AggregateLayers(untouched, windows, numbers, earlier)


def read_aggregates(spark: SparkSession, path: str) -> DataFrame:
    """The aggregate table: appended rows, with the windows that batch jobs revised.

    A revision (see :func:`pulsegrid.sinks.tables.revise_aggregates`) holds one
    row per window. The newest one that has a window replaces all that was
    appended for it, before or after. A compaction (see
    :func:`pulsegrid.sinks.tables.compact_aggregates`) stands for all files it took in.
    Only committed ones count, so a reader sees the table before or after such a
    change, never in between.
    """
    if _is_file(spark, path):
        return spark.read.schema(schemas.AGGREGATE).parquet(path)
    done = newest_compaction(spark, path)
    layers = aggregate_layers(spark, path, appended_files(spark, path, done), done)
    if layers.revised is None:
        return layers.appended
    return layers.appended.unionByName(layers.revised.drop("revision"))


def aggregates_sql(spark: SparkSession, path: str) -> str:
    """The query that :func:`read_aggregates` runs, as text for a view in the catalog.

    Rows that a stream appends later are found when the view is read. Revisions and
    compactions of that later time are not: they need a new view.
    """
    columns = ", ".join(schemas.AGGREGATE_COLUMNS)

    def rows(folder: str, more: str = "", where: str = "") -> str:
        return f"SELECT {columns}{more} FROM parquet.`{folder.replace('`', '``')}`{where and ' WHERE ' + where}"

    if _is_file(spark, path):
        return rows(path)
    done = newest_compaction(spark, path)
    later = ""
    if done is not None:
        later = f"_metadata.file_modification_time > timestamp_millis({done.since})"
        if done.files:
            names = ", ".join(f"'{name}'" for name in done.files)
            later += f" AND _metadata.file_name NOT IN ({names})"
    appended, revised = [rows(path, where=later)], []
    if path_exists(spark, f"{path}/_spark_metadata"):
        appended += [rows(f) for f in committed_folders(spark, f"{path}/{EARLIER}") if done is None or f not in done.earlier]
    if done is not None:
        appended.append(rows(done.data, where="revision IS NULL"))
        revised.append(rows(done.data, ", revision", "revision IS NOT NULL"))
    revised += [rows(f"{path}/{REVISIONS}/revision={n}", f", {n}L AS revision") for n in revision_numbers(spark, path, done.revision if done else 0)]
    appended_sql = " UNION ALL ".join(appended)
    if not revised:
        return appended_sql
    return f"""
        WITH appended AS ({appended_sql}),
        revised AS (
            SELECT sensor_id, event_time_millis, max_by(struct(avg_temperature, avg_air_quality, event_count), revision) AS newest
            FROM ({" UNION ALL ".join(revised)}) GROUP BY sensor_id, event_time_millis
        )
        SELECT {columns} FROM appended LEFT ANTI JOIN revised USING (sensor_id, event_time_millis)
        UNION ALL SELECT sensor_id, newest.avg_temperature, newest.avg_air_quality, newest.event_count, event_time_millis FROM revised
    """


def read_view_refreshes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.VIEW_REFRESHES).parquet(path)


def read_scan_states(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SCAN_STATES).parquet(path)


def read_stream_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.STREAM_METRICS).parquet(path)

"""A log of how far each output of a stream has read it.

Every output counts the rows it takes in with an observed metric. After each commit a
listener files that batch's counts under the output's name and the batch's number, so a
batch that runs again replaces its own entry. The log lives beside the checkpoints and
goes on after a restart.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

from pulsegrid.sources.tables import path_exists, replace_file

METRIC = "read_by_"
LOG_SCHEMA = "output string, batch long, rows long, read_to_micros long"


def watched(records: DataFrame, output: str) -> DataFrame:
    """The stream ``records`` as ``output`` reads it, with its rows counted."""
    read_to = F.max(F.unix_micros("approximate_arrival_timestamp"))
    return records.observe(f"{METRIC}{output}", F.count(F.lit(1)).alias("rows"), read_to.alias("read_to_micros"))


class ProgressLog(StreamingQueryListener):
    """Files the counts of all watched streams of a session in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.ended: dict[str, threading.Event] = {}

    def __enter__(self) -> ProgressLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        self.ended.setdefault(str(event.runId), threading.Event())

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        for name, counts in progress.observedMetrics.items():
            if name.startswith(METRIC) and counts.rows:
                output = name.removeprefix(METRIC)
                entry = {"output": output, "batch": progress.batchId, **counts.asDict()}
                replace_file(self.spark, f"{self.folder}/{output}-{progress.batchId}.json", json.dumps(entry))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.setdefault(str(event.runId), threading.Event()).set()

    def wait(self, queries: list[StreamingQuery], seconds: float = 60) -> None:
        """Wait until the queries have ended and all their commits are filed."""
        for query in queries:
            query.awaitTermination()
            self.ended.setdefault(str(query.runId), threading.Event()).wait(seconds)


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per output and committed batch that read anything."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).json(folder)


def output_progress(log: DataFrame, records: DataFrame, outputs: list[str]) -> DataFrame:
    """Per output: rows of ``records`` read in committed batches, rows still waiting, and the newest arrival read."""
    spark = log.sparkSession
    total = records.agg(F.count(F.lit(1)).alias("total"))
    read = log.groupBy("output").agg(F.sum("rows").alias("rows"), F.timestamp_micros(F.max("read_to_micros")).alias("read_to"))
    rows_read = F.coalesce("rows", F.lit(0))
    named = spark.createDataFrame([(o,) for o in outputs], "output string").join(read, "output", "left")
    return named.select("output", rows_read.alias("rows_read"), (total.scalar() - rows_read).alias("rows_waiting"), "read_to")

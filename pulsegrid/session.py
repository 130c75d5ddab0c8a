"""Session settings the operators rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every pulsegrid plan needs. Repeated keys inside a JSON object keep
# their last occurrence, as the payload rules require, instead of failing the parse.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that help at scale but that a caller may override. Streaming state
# (24 hours of record keys for de-duplication, open windows per sensor) lives
# in RocksDB, on local disk, instead of the executors' heap. Counting its rows would
# cost a second look-up for every record.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # The JVM only interprets methods of more bytes than this. Spark then builds smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Whether a batch query deletes its shuffle files when it ends, not when they are garbage-collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the parsers need; leave a caller's tuning alone."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh temporary folder, registered as its checkpoint directory.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="pulsegrid-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of a job."""
    root = shared_root(spark)
    if root.startswith("file:"):
        local = root[len("file:"):]
        path = os.path.join(local, "pulsegrid", f"{name}-{uuid.uuid4().hex[:12]}")
        os.makedirs(path, exist_ok=True)
        return path
    return f"{root.rstrip('/')}/pulsegrid/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as Parquet in a new run folder and return it read back.

    Used where a plan reads the same expensive intermediate in several
    branches: the work runs once, and the lineage is cut at a table in the
    shared checkpoint folder, so a lost executor costs a re-read, not a
    re-parse. What the work shuffled leaves the local disks as soon as the table is there.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)

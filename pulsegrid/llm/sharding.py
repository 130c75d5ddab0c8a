"""Cut a corpus into shards that all hold the same mixture of sources.

Rows are shuffled within their source, and the k-th of a source's n rows gets
the fractional rank (k - 1/2) / n. Sorted by that rank, the sources interleave in
proportion, so any run of the order, and with it every shard, matches the whole.
All of it is DataFrame code. Ranks come from counts of fine buckets and from
positions inside a bucket, so no task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm.common import read_documents
from pulsegrid.session import materialize

SHARDS = 40
SEED = 17

# Rows that one bucket holds on average: what a task sorts at once.
BUCKET_ROWS = 20_000


def _numbered(rows: DataFrame, group: list[str], bucket: str, order: list[str], name: str) -> DataFrame:
    """Number rows from 0 within ``group``, buckets in order and rows in order within each bucket."""
    counts = rows.groupBy(*group, bucket).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    within = F.row_number().over(Window.partitionBy(*group, bucket).orderBy(*order)) - 1
    return rows.withColumn(name, within.cast("long")).join(offsets, [*group, bucket]).withColumn(name, F.col(name) + F.col("_before")).drop("_before")


def assign_shards(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", shards: int = SHARDS, seed: int = SEED
) -> DataFrame:
    """``(key, size, text_crc32, shard, slot)`` for each row of ``docs``.

    Shards differ by at most one row, and each holds every source's share of
    the rows to within a few. ``slot`` counts from 0 in each shard. ``size`` is
    the text's UTF-8 bytes plus 16 for its header. Null texts count as empty,
    null sources are a source of their own, and the order depends only on key,
    text and seed; rows equal in both are interchangeable.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("source"),
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("crc"),
    )
    rows = materialize(rows.withColumn("mix", F.xxhash64("key", "crc", F.lit(seed))), "rows")
    total = rows.count()
    buckets = total // BUCKET_ROWS + 1

    def bucket(part: Column) -> Column:
        return F.least(F.floor(part * buckets), F.lit(buckets - 1)).cast("long")

    spread = F.shiftrightunsigned("mix", 11) / F.lit(float(1 << 53))
    order = ["mix", "key", "crc"]
    # Hash order within a bucket follows the unsigned value that the buckets are cut by.
    ranked = _numbered(
        rows.withColumn("spread", spread).withColumn("bucket", bucket(F.col("spread"))), ["source"], "bucket", ["spread", *order], "rank"
    )
    sizes = rows.groupBy("source").agg(F.count("*").alias("n"))
    ranked = ranked.drop("bucket").join(sizes, "source").withColumn("part", (F.col("rank") + 0.5) / F.col("n"))
    placed = ranked.withColumn("bucket", bucket(F.col("part"))).withColumn("one", F.lit(1))
    placed = _numbered(placed, ["one"], "bucket", ["part", "source", *order], "place")
    # Shard s starts at place ceil(s * total / shards).
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        F.col("key").alias(key), "size", F.col("crc").alias("text_crc32"), F.col("shard").cast("int"), (F.col("place") - start).alias("slot")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard and its place there; shards hold equal numbers of rows."""
    shards = assign_shards(read_documents(spark, root))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

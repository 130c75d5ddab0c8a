"""How long records wait until a refresh of the hot view reads them.

A refresh records its read position in each shard. A record is read by the first
refresh whose position reaches it: the earliest among all positions at or above its
own sequence number. That is a running minimum over a shard's records and positions,
from the highest sequence number down. They are range-partitioned on that order, so a
busy shard spreads over many tasks:

1. each partition's earliest refresh of each shard, a row or few per partition;
2. a running minimum over those gives what the partitions above have;
3. a running minimum inside each partition finishes the lookup.

No record is ever paired with several positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.ordering import MINUTE_MS, sequence_key
from pulsegrid.session import materialize


def first_reads(records: DataFrame, scans: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(shard_id, sequence_number, approximate_arrival_timestamp, read_time)``: each record once.

    ``read_time`` is NULL while no scan has reached the record. Positions need not rise
    with time, and repeated or NULL ones change nothing.
    """
    spark = records.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = ["shard_id", "sequence_number", "approximate_arrival_timestamp"]
    once = records.select(*columns).distinct().withColumn("_read", F.lit(None).cast("timestamp"))
    positions = scans.where(F.col("sequence_number").isNotNull()).groupBy("shard_id", "sequence_number").agg(F.min("scan_time").alias("_read"))
    # From the highest number down; a position comes before the record it stands on.
    both = once.unionByName(positions, allowMissingColumns=True).withColumn("_key", sequence_key(F.col("sequence_number")))
    down = ["shard_id", F.desc("_key"), F.desc_nulls_last("_read")]
    ranged = materialize(both.repartitionByRange(n, *down).withColumn("_part", F.spark_partition_id()), "first-reads")
    above = Window.partitionBy("shard_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("shard_id", "_part").agg(F.min("_read").alias("_least"))
    parts = parts.select("shard_id", "_part", F.min("_least").over(above).alias("_above"))
    inside = Window.partitionBy("shard_id", "_part").orderBy(*down[1:]).rowsBetween(Window.unboundedPreceding, 0)
    read = ranged.withColumn("_inside", F.min("_read").over(inside)).join(parts, ["shard_id", "_part"])
    # Positions have no arrival.
    return read.where(F.col("approximate_arrival_timestamp").isNotNull()).select(*columns, F.least("_inside", "_above").alias("read_time"))


def view_freshness(records: DataFrame, scans: DataFrame, target_ms: int = MINUTE_MS, partitions: int | None = None) -> DataFrame:
    """Per shard: records, how many are unread or were read within ``target_ms`` of their arrival, and the mean and longest wait."""
    read = first_reads(records, scans, partitions)
    delay = (F.unix_micros("read_time") - F.unix_micros("approximate_arrival_timestamp")) / 1000
    return read.withColumn("_delay", delay).groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("read_time").isNull(), 1)).alias("unread"),
        F.count(F.when(F.col("_delay") <= target_ms, 1)).alias("on_time"),
        F.avg("_delay").alias("mean_delay_ms"),
        F.max("_delay").alias("max_delay_ms"),
    )


# The same result stated in SQL (DuckDB), over the tables registered as views under their names.

VIEW_FRESHNESS_SQL = """
WITH records AS (
    SELECT DISTINCT shard_id, sequence_number, approximate_arrival_timestamp AS arrival FROM stream_records
), reads AS (
    SELECT r.shard_id, r.sequence_number, r.arrival, min(s.scan_time) AS read_time
    FROM records r LEFT JOIN scan_states s
      ON s.shard_id = r.shard_id AND lpad(s.sequence_number, 80, '0') >= lpad(r.sequence_number, 80, '0')
    GROUP BY ALL
)
SELECT shard_id, count(*) AS records, count(*) FILTER (read_time IS NULL) AS unread,
       count(*) FILTER (epoch_us(read_time) - epoch_us(arrival) <= 60000000) AS on_time,
       avg((epoch_us(read_time) - epoch_us(arrival)) / 1000) AS mean_delay_ms,
       max((epoch_us(read_time) - epoch_us(arrival)) / 1000) AS max_delay_ms
FROM reads GROUP BY shard_id
"""

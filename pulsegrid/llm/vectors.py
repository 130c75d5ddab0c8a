"""Helpers for tables of vectors: usable rows, numpy views, and searches of an index in blocks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Query rows that are searched for at once, and blocks of them that one task takes.
BLOCK_QUERIES = 2048
TASK_BLOCKS = 32


def finite(vector: str) -> Column:
    """Whether a vector is neither null nor empty, and holds numbers alone."""
    number = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & number, F.lit(False))


def usable(rows: DataFrame, key: str, vector: str, **others: str | Column) -> DataFrame:
    """``(id, v, ...)`` of the rows with a key and a finite vector of the length that the smallest key's has."""
    found = rows.select(F.col(key).alias("id"), F.col(vector).alias("v"), *(F.col(c).alias(n) if isinstance(c, str) else c.alias(n) for n, c in others.items()))
    found = found.where(F.col("id").isNotNull() & finite("v"))
    length = found.agg(F.min_by(F.size("v"), "id")).first()[0]
    return found.where(F.size("v") == (length or 0))


def scaled(vector: str, scale: int) -> Column:
    """The vector's components as whole numbers, floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    """Vectors of equal length, one in each row."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return values.reshape(len(flat), -1) if len(flat) else np.zeros((0, 0), kind)


def blocks_of(queries: DataFrame, pack: Callable[[pa.Table], object], size: int = BLOCK_QUERIES) -> tuple[DataFrame, int]:
    """``(block, data)``: queries, dealt by a hash of their ids, as packed blocks of about ``size``; and how many."""
    count = queries.count() // size + 1

    def packed(table: pa.Table) -> pa.Table:
        return pa.table({"block": table["block"][:1], "data": pa.array([pickle.dumps(pack(table.drop_columns("block")))], pa.binary())})

    dealt = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    return dealt.groupBy("block").applyInArrow(packed, "block int, data binary"), count


def search_shards(
    index: DataFrame, shards: int, queries: DataFrame, blocks: int, search: Callable[[object, object], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """What ``search`` finds for every block of queries in every shard of an index.

    ``index`` has ``(shard, data)`` and ``queries`` ``(block, data)``, both numbered from
    0. A task reads one shard and then its blocks, one at a time; with many blocks, a
    shard goes to several tasks.
    """
    copies = -(-blocks // TASK_BLOCKS)
    stored = index.select(F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"), "shard", F.lit(-1).alias("block"), "data")
    asked = queries.select(
        F.floor(F.col("block") / TASK_BLOCKS).cast("int").alias("copy"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "block", "data"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["data"]):
                if block < 0:
                    held = pickle.loads(data.as_py())
                elif held is not None and (found := search(held, pickle.loads(data.as_py()))) is not None:
                    yield found

    both = stored.unionByName(asked).withColumn("task", F.col("shard") * copies + F.col("copy"))
    dealt = both.repartitionById(shards * copies, "task").sortWithinPartitions("task", "block")
    return dealt.select("task", "block", "data").mapInArrow(run, schema)

"""Nearest neighbours of vectors, from a navigable small-world graph for each shard of them.

Equal vectors are stored once, with the smallest ids that have them. Shards take
distinct vectors by a hash; each becomes one row of a table: vectors, ids and the
graph's flat neighbour arrays. Queries go to all shards in blocks, and the shards'
answers are merged. Distances are measured again on the original vectors.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm import small_worlds
from pulsegrid.llm.common import read_documents
from pulsegrid.llm.vectors import blocks_of, matrix, search_shards, usable
from pulsegrid.session import materialize

NEIGHBOURS = 10

# Distinct vectors in a shard. Larger shards take longer to build in one task, but
# there are fewer of them to search.
SHARD_VECTORS = 1 << 13

# One query out of this many rows.
QUERY_STEP = 100


def distinct_vectors(rows: DataFrame, most: int) -> DataFrame:
    """``(v, ids)``: each vector once, with the ``most`` smallest ids that have it.

    Ranks are cut before rows are shuffled too, so a vector that a third of all rows
    share sends few of them.
    """
    rank = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    first = rows.groupBy("v", "id").agg(F.lit(1).alias("one")).withColumn("rank", rank).where(F.col("rank") <= most)
    return first.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))


def build_index(rows: DataFrame, most: int, shard_vectors: int = SHARD_VECTORS) -> tuple[DataFrame, int]:
    """``(shard, data)`` over ``(id, v)`` rows, and the number of shards."""
    distinct = materialize(distinct_vectors(rows, most), "distinct-vectors")
    shards = distinct.count() // shard_vectors + 1

    def graph(table: pa.Table) -> pa.Table:
        ids, vectors = table["ids"].to_pylist(), matrix(table["v"])
        order = np.array(sorted(range(len(ids)), key=lambda i: ids[i][0]))
        order = np.random.default_rng(len(ids)).permutation(order)
        vectors = vectors[order]
        data = [ids[i] for i in order], vectors, small_worlds.build(vectors.astype(np.float32))
        return pa.table({"shard": table["shard"][:1], "data": pa.array([pickle.dumps(data)], pa.binary())})

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int")).repartitionByRange(shards, "shard")
    return materialize(dealt.groupBy("shard").applyInArrow(graph, "shard int, data binary"), "vector-graphs"), shards


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, key: str = "vec_id", vector: str = "embedding", shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows of ``vectors`` found for each query, by Euclidean distance.

    Rows with the query's own id are left out; ties go to the smaller id, ranks start
    at 1, and there are fewer than ``k`` if ``vectors`` has no more. Null ids and vectors
    that are null, empty, zero, of another length or hold null or non-finite numbers
    take no part. Repeated rows count once; an id with several vectors is as near as
    its nearest one. Empty tables give no rows.
    """
    rows, asked = (usable(t, key, vector).where(F.exists("v", lambda x: x != 0)) for t in (vectors, queries))
    index, shards = build_index(rows, k + 1, shard_vectors)
    blocks, count = blocks_of(asked, lambda t: (t["id"].combine_chunks(), matrix(t["v"])))
    kind = rows.schema["id"].dataType
    view = max(small_worlds.VIEW, 2 * k + 2)

    def search(shard: tuple, block: tuple) -> pa.RecordBatch | None:
        (ids, stored, levels), (own, to) = shard, block
        if stored.shape[1] != to.shape[1]:
            return None
        found = small_worlds.nearest(stored.astype(np.float32), levels, to.astype(np.float32), view)
        out = [], [], []
        for query, wanted, numbers in zip(own.to_pylist(), to, found):
            numbers = numbers[numbers != small_worlds.NONE]
            apart = np.sqrt(np.square(stored[numbers] - wanted).sum(axis=1))
            # One of the vectors may be the query's own; all at the last distance count.
            near = np.flatnonzero(apart <= np.sort(apart)[: k + 1][-1])
            best = sorted((apart[i], other) for i in near for other in ids[numbers[i]] if other != query)[:k]
            out[0].extend([query] * len(best))
            out[1].extend(other for _, other in best)
            out[2].extend(score for score, _ in best)
        return pa.record_batch([pa.array(out[0], own.type), pa.array(out[1], own.type), pa.array(out[2], pa.float64())], names=["query_id", "vec_id", "score"])

    name = kind.simpleString()
    found = search_shards(index, shards, blocks, count, search, f"query_id {name}, vec_id {name}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    nearest = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return nearest.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = read_documents(spark, root, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % QUERY_STEP == 0))

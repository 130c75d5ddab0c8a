"""Compress vectors to one code for each of their parts, with codebooks refined in exact integers.

Components become integers, and vectors are cut into parts. Each part position has a
codebook, refined in rounds: every part goes to its nearest entry, then every entry
moves to the mean of its parts.

Parts are stored in flat blocks, sorted along a Hilbert curve so that a block holds
neighbours. A block keeps the box around its parts and their sum. In each round the
distances between a box and the entries leave a short list that must hold the nearest
entry of every part in the block. Only that list is compared with the parts; if it has
one entry, the block's sum is enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.common import read_documents
from pulsegrid.llm.vectors import matrix, scaled, usable
from pulsegrid.session import materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

BLOCK_PARTS = 256

# Integers up to this size are exact as doubles, whose products are faster.
EXACT = 1 << 53


def hilbert_keys(values: np.ndarray, low: int, high: int) -> np.ndarray:
    """Place of each row of integers along a Hilbert curve through the cube from ``low`` to ``high``.

    The curve is as fine as 63 bits allow; dimensions beyond the 63rd are not used.
    """
    dims = min(values.shape[1], 63)
    bits = 63 // dims
    shift = max(0, (high - low).bit_length() - bits)
    x = ((values[:, :dims] - low) >> shift).T.copy()
    # From the highest bit down, each dimension's bit says how the lower bits of the
    # first dimension are turned: flipped, or exchanged with its own.
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(dims):
            upper = (x[i] >> bit) & 1 == 1
            change = np.where(upper, below, (x[0] ^ x[i]) & below)
            x[0] ^= change
            x[i] ^= np.where(upper, 0, change) if i else 0
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros(len(values), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    keys = np.zeros(len(values), np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = keys << 1 | ((x[i] ^ turn) >> bit) & 1
    return keys


def short_list(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Entries, in order, that may be nearest to something in the box from ``low`` to ``high``."""
    under, over = low - entries, entries - high
    least = np.square(np.maximum(np.maximum(under, over), 0)).sum(axis=1)
    most = np.square(np.maximum(np.abs(under), np.abs(over))).sum(axis=1)
    return np.flatnonzero(least <= most.min())


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact integer distances of all parts to all entries."""
    reach = int(np.abs(parts).max(initial=0)) + int(np.abs(entries).max(initial=0))
    if parts.shape[1] * reach * reach < EXACT:
        a, b = parts.astype(float), entries.astype(float)
        return (np.square(a).sum(axis=1)[:, None] - 2 * (a @ b.T) + np.square(b).sum(axis=1)).astype(np.int64)
    return np.stack([np.square(parts - entry).sum(axis=1) for entry in entries], axis=1)


def nearest_entries(parts: np.ndarray, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each part's nearest entry; ties go to the lower number."""
    apart = squared_distances(parts, entries[listed])
    best = apart.argmin(axis=1)
    return listed[best], apart[np.arange(len(parts)), best]


def _cut(parts: int, low: int, high: int):
    """Rows of whole vectors to rows of their parts, with their places on the curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for part, values in enumerate(np.split(matrix(batch["x"], np.int64), parts, axis=1)):
                    flat = pa.array(values.ravel())
                    held = pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), flat)
                    keys = pa.array(hilbert_keys(values, low, high))
                    yield pa.record_batch([batch["row"], pa.array(np.full(len(values), part, np.int32)), keys, held], names=["row", "part", "place", "x"])

    return run


# All but the part are 64-bit integers, one after the other.
BLOCKS = "part int, rows binary, x binary, low binary, high binary, total binary"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted parts to flat blocks."""
    for batch in batches:
        part, rows = batch["part"].to_numpy(), batch["row"].to_numpy()
        if not len(part):
            continue
        values = matrix(batch["x"], np.int64)
        bounds = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
        starts = np.concatenate([np.arange(a, b, BLOCK_PARTS) for a, b in zip(bounds, bounds[1:])])
        ends = np.r_[starts[1:], len(part)]
        columns = [pa.array(part[starts], pa.int32()), pa.array([rows[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())]
        for measure in (np.asarray, lambda x: x.min(axis=0), lambda x: x.max(axis=0), lambda x: x.sum(axis=0)):
            columns.append(pa.array([measure(values[a:b]).tobytes() for a, b in zip(starts, ends)], pa.binary()))
        yield pa.record_batch(columns, names=["part", "rows", "x", "low", "high", "total"])


def part_blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of the parts of ``(row, x)``, stored in the order of the curve."""
    spark = vectors.sparkSession
    low, high = vectors.agg(F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    cut = vectors.select("row", "x").mapInArrow(_cut(parts, low or 0, high or 0), "row long, part int, place long, x array<long>")
    # The row number parts equal vectors, so that one that is very common goes to many tasks.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = cut.repartitionByRange(tasks, "part", "place", "row").sortWithinPartitions("part", "place", "row")
    return materialize(dealt.select("part", "row", "x").mapInArrow(_blocks, BLOCKS), "part-blocks")


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Part number, rows, parts, box and sum of each block."""
    for batch in batches:
        for row in batch.to_pylist():
            rows, x, low, high, total = (np.frombuffer(row[name], np.int64) for name in ("rows", "x", "low", "high", "total"))
            yield row["part"], rows, x.reshape(len(rows), -1), low, high, total


def _sums(codebooks: list[np.ndarray]):
    """Per entry, how many parts of these blocks it is nearest to, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(codebooks), len(codebooks[0])), np.int64)
        sums = np.zeros((*counts.shape, codebooks[0].shape[1]), np.int64)
        for part, _, values, low, high, total in _read_blocks(batches):
            listed = short_list(low, high, codebooks[part])
            if len(listed) == 1:
                counts[part, listed[0]] += len(values)
                sums[part, listed[0]] += total
            else:
                codes, _ = nearest_entries(values, codebooks[part], listed)
                np.add.at(counts[part], codes, 1)
                np.add.at(sums[part], codes, values)
        part, entry = np.nonzero(counts)
        yield pa.record_batch(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "total"],
        )

    return run


def refined(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round. The driver gets one row for each entry."""
    size = codebooks[0].shape[1]
    sums = blocks.mapInArrow(_sums(codebooks), "part int, entry int, n long, total array<long>")
    totals = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(size)]
    out = [book.copy() for book in codebooks]
    for part, entry, n, *total in sums.groupBy("part", "entry").agg(F.sum("n"), *totals).collect():
        out[part][entry] = np.array(total, np.int64) // n
    return out


def _codes(codebooks: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows, values, low, high, _ in _read_blocks(batches):
            codes, error = nearest_entries(values, codebooks[part], short_list(low, high, codebooks[part]))
            same = pa.array(np.full(len(codes), part, np.int32))
            yield pa.record_batch([pa.array(rows), same, pa.array(codes.astype(np.int32)), pa.array(error)], names=["row", "part", "code", "error"])

    return run


def compress(
    vectors: DataFrame, *others: str, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, list[np.ndarray]]:
    """``(id, others..., codes, error)`` for each usable row, and the codebooks.

    A component x counts as floor(scale * x). ``codes`` holds an entry number for each
    part and ``error`` the sum of the parts' squared distances, which must fit a long.
    Codebooks start as the vectors with the smallest keys (by vector where keys are
    equal) and may be shorter than ``entries`` in small tables. Null keys and vectors
    that are null, empty, of another length or hold null or non-finite numbers are left
    out; repeated rows count and come back as often as they stand there. Empty tables
    give no rows and no codebooks. Vectors that can't be cut into ``parts`` equal parts
    are an error.
    """
    names = {f"o{i}": c for i, c in enumerate(others)}
    rows = usable(vectors, key, vector, **names).select(F.monotonically_increasing_id().alias("row"), "id", *names, scaled("v", scale).alias("x"))
    # Row numbers hold from here on, since they are stored.
    rows = materialize(rows, "whole-vectors")
    first = [r.x for r in rows.orderBy("id", "x").limit(entries).select("x").collect()]
    if not first:
        return rows.select("id", *names, F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), []
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    codebooks = np.split(np.array(first, np.int64), parts, axis=1)
    blocks = part_blocks(rows, parts)
    for _ in range(rounds):
        codebooks = refined(blocks, codebooks)
    coded = blocks.mapInArrow(_codes(codebooks), "row long, part int, code int, error long")
    joined = coded.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("part", "code")))["code"].alias("codes"), F.sum("error").alias("error"))
    return rows.drop("x").join(joined, "row").select("id", *names, "codes", "error"), codebooks


def fingerprint(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings in hexadecimal, their errors, and the error of each label's embeddings together."""
    coded, codebooks = compress(read_documents(spark, root, "embeddings"), "label")
    code = F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")))
    coded = materialize(coded.select(F.col("id").alias("vec_id"), F.col("o0").alias("label"), code.alias("code"), "error"), "vector-codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(fingerprint(codebooks)).alias("codebooks_sha256")
    )

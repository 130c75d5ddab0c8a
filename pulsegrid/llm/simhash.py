"""Near-duplicate texts by SimHash: fingerprints that differ in few bits.

Texts with equal fingerprints are one node from the start, so copies cost
nothing however many there are. Fingerprints that differ in at most three bits
are found without comparing all of them: cut in two segments, one segment
differs in at most one bit. Each segment is indexed once for every bit left
out, so such segments share an entry; fingerprints that meet there are joined
on equality and verified on all 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.common import read_documents
from pulsegrid.llm.components import connected_components
from pulsegrid.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# Fingerprints that share an index entry are compared with each other up to
# this many; beyond it they meet at the fingerprints between them.
MAX_ENTRY = 128


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text, signed: a bit is set if more than half of the shingle hashes have it set.

    Words are separated by ASCII white space and A-Z count as a-z. A text of
    fewer words than a shingle is one shingle; one without words has 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts, stops = np.r_[0, ends[: n - 1] + 1].tolist(), ends[-n:].tolist()
    digest = xxhash.xxh64_digest
    ones = np.zeros(64, np.int64)
    for first in range(0, n, 1 << 14):
        block = slice(first, first + (1 << 14))
        hashes = b"".join([digest(line[a:b], SEED) for a, b in zip(starts[block], stops[block])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def _fingerprints(shingle_words: int):
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], pa.int64())

    return fingerprints


def spread(nodes: DataFrame) -> DataFrame:
    """Deal fingerprints over all tasks: they are few bytes, but have 64 entries each.

    Dealt by the plain column, rows that were grouped by it would stay in the few tasks they are in.
    """
    return nodes.repartition(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("f"))


def _entries(nodes: DataFrame) -> DataFrame:
    """Each fingerprint's index entries: a segment with one bit left out, for all 64 bits."""
    segment = F.expr("if(bit < 32, 4294967295L, -4294967296L)")
    return nodes.select("f", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        "f", "bit", F.expr("f").bitwiseAND(segment).bitwiseAND(F.expr("~shiftleft(1L, bit)")).alias("part")
    )


def _close(nodes: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within three bits of each other, for any number of them.

    Two fingerprints within three bits have another one within one bit of the
    first and two bits of the second. At each such meeting point everything
    within two bits is linked to the smallest within one, so the links grow
    with the fingerprints, not with their pairs.
    """
    flip = lambda name: F.expr(f"if({name} < 0, 0L, shiftleft(1L, {name}))")
    bits = F.sequence(F.lit(-1), F.lit(63))
    one = nodes.select("f", F.explode(bits).alias("i")).select("f", "i", F.col("f").bitwiseXOR(flip("i")).alias("at"))
    two = one.select("f", "i", "at", F.explode(bits).alias("j")).where("j > i or (i = -1 and j = -1)")
    two = two.select(F.col("f").alias("b"), F.col("at").bitwiseXOR(flip("j")).alias("at"))
    # Spark's size estimates leave out what explode adds, so it would broadcast the points.
    return two.join(one.groupBy("at").agg(F.min("f").alias("a")).hint("merge"), "at").where("a <> b").select("a", "b").distinct()


def close_fingerprints(nodes: DataFrame, max_entry: int = MAX_ENTRY) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``f`` that connect all pairs differing in 1 to 3 bits."""
    entries = _entries(spread(nodes))
    shared = entries.groupBy("bit", "part").agg(F.count("*").alias("size")).where("size > 1")
    met = materialize(entries.join(shared.hint("merge"), ["bit", "part"]), "entries")
    small = met.where(F.col("size") <= max_entry)
    pairs = small.select("bit", "part", F.col("f").alias("a")).join(small.select("bit", "part", F.col("f").alias("b")).hint("merge"), ["bit", "part"])
    # A pair meets under many bits where a whole segment is equal: only its first entry counts.
    differing = F.expr("a ^ b")
    apart = differing.bitwiseAND(F.expr("if(bit < 32, 4294967295L, -4294967296L)"))
    once = (apart == F.expr("shiftleft(1L, bit)")) | ((apart == 0) & F.col("bit").isin(0, 32))
    pairs = pairs.where((F.col("a") < F.col("b")) & (F.bit_count(differing) <= MAX_BITS) & once).select("a", "b")
    return pairs.unionByName(_close(met.where(F.col("size") > max_entry).select("f").distinct()))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_entry: int = MAX_ENTRY
) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    Texts belong together if a chain of fingerprints links them, each within
    three bits of the next. ``component_id`` is the smallest key reachable,
    null only where no row of the component has a key. Null and empty texts
    have fingerprint 0 and are linked like any others; repeated rows come back
    repeated.
    """
    texts = docs.select(F.col(key).alias("key"), _fingerprints(shingle_words)(F.col(text).cast("binary")).alias("f"))
    texts = materialize(texts, "fingerprints")
    nodes = texts.groupBy("f").agg(F.min("key").alias("least"))
    roots = connected_components(close_fingerprints(nodes.select("f"), max_entry)).withColumnRenamed("node", "f")
    rooted = materialize(nodes.join(roots.hint("merge"), "f", "left").withColumn("root", F.coalesce("root", "f")), "rooted")
    components = rooted.select("f", "root").join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return texts.join(components, "f").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest key.

    Rows without a key cannot be told apart by it and all stay. Of rows that
    repeat a key one stays.
    """
    named = docs.where(F.col(key).isNotNull())
    found = near_duplicates(named, key, text).where(F.col(key) == F.col("component_id"))
    first = named.join(found.select(F.col(key).alias("_first")).distinct(), F.col(key) == F.col("_first"), "left_semi").dropDuplicates([key])
    return first.unionByName(docs.where(F.col(key).isNull()))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest document that near-duplicate links reach from it."""
    return near_duplicates(read_documents(spark, root))

"""Remove passages that repeat anywhere in a corpus, byte for byte.

A byte goes when it lies in a string of ``min_bytes`` bytes that also starts
somewhere else. Whole-corpus suffix arrays do not fit one machine, so the
corpus is first cut into small independent problems that together hold every
repeated string:

1. Every string of ``min_bytes`` bytes is assigned to the smallest of its
   grams (``anchors``). Equal strings have equal smallest grams, so a string
   can only repeat among the places that share its gram.
2. Places whose whole surroundings are equal are repeats already. What is left
   are the edges, where copies begin to differ: one row for each distinct
   surrounding, the shared gram replaced by a single symbol.
3. Groups of edges are packed into buckets. Each bucket gets a suffix array and
   its Burrows-Wheeler transform; breadth-first backward extension of intervals
   derives the common prefixes by increasing length and stops at the minimum
   length (``repeated_starts``), after Beller et al., "Computing the longest
   common prefix array based on the Burrows-Wheeler transform".

A gram that very many different surroundings share (a passage quoted in a third
of all texts) never gathers in one task: its rows are halved again and again,
each half by what its strings must have in common, until the groups are small
or only equal strings are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pulsegrid.llm.common import SpanHash, read_documents, struct_of, utf8_chunks
from pulsegrid.session import materialize

MIN_BYTES = 400

# Grams compared for each string. The gram that a string is assigned to leaves
# SPREAD - 1 bytes of the string beside it.
SPREAD = 128

# A bucket solves groups of up to this many distinct surroundings; larger groups are halved first.
MAX_GROUP = 2000

# Symbols that one suffix array holds, unless a single group has more.
BUCKET_SYMBOLS = 1 << 18

ANCHOR = "gram long, context long, text_key long, start int, end int, at int"
SPAN = "text_key long, start int, end int"


def anchors(batches: Iterator[pa.RecordBatch], min_bytes: int, spread: int) -> Iterator[pa.RecordBatch]:
    """The smallest gram of every string of ``min_bytes`` bytes, once for each run of strings that share it.

    ``start`` and ``end`` bound the run of strings, ``at`` is where the gram
    starts and ``context`` the hash of all bytes from start to end.
    """
    gram_bytes = min_bytes - spread + 1
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        for first, data, offsets in utf8_chunks(batch.column(1)):
            if len(data) < min_bytes:
                continue
            spans = SpanHash(data)
            grams = spans(slice(0, len(data) - gram_bytes + 1), slice(gram_bytes, len(data) + 1))
            # The upper half orders grams, the lower half is the place: among equal grams the first wins.
            least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
            covered = 1
            while covered < spread:
                step = min(covered, spread - covered)
                least = np.minimum(least[:-step], least[step:])
                covered += step
            row_ends = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
            starts = np.flatnonzero(row_ends - np.arange(len(least)) >= min_bytes)
            if not len(starts):
                continue
            at = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            new = np.flatnonzero(np.r_[True, np.diff(at) != 0])
            start, last, at = starts[new], starts[np.r_[new[1:] - 1, len(starts) - 1]], at[new]
            row = np.searchsorted(offsets, at, "right") - 1
            context = spans(start, last + min_bytes) + (at - start).astype(np.uint64)
            yield pa.record_batch(
                {
                    "gram": grams[at].view(np.int64),
                    "context": context.view(np.int64),
                    "text_key": keys[first + row],
                    "start": (start - offsets[row]).astype(np.int32),
                    "end": (last + min_bytes - offsets[row]).astype(np.int32),
                    "at": (at - offsets[row]).astype(np.int32),
                }
            )


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all rotations of ``symbols``, sorted by at least their first ``depth`` symbols."""
    rank, sorted_to = symbols.astype(np.int64), 1
    while True:
        order = np.argsort(rank, kind="stable")
        ordered = rank[order]
        rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        if sorted_to >= depth or rank[order[-1]] == len(rank) - 1:
            return order
        rank = rank * len(rank) + np.roll(rank, -sorted_to)
        sorted_to *= 2


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """Marks every place whose next ``length`` symbols also start elsewhere in the circular text.

    An interval holds the suffixes that begin with one string. Extending the
    string backward by each symbol that the transform shows before it gives the
    intervals of the next longer strings; the end of an interval that is
    reached for the first time separates suffixes whose common prefix has the
    length reached so far. Ends not reached below ``length`` lie between
    suffixes that share at least that much.
    """
    n = len(symbols)
    order = suffix_order(symbols, length)
    before = symbols[order - 1]  # the Burrows-Wheeler transform
    by_symbol = np.argsort(before, kind="stable")
    to = np.empty(n, np.int64)  # where the suffix that is one symbol longer stands
    to[by_symbol] = np.arange(n)
    same = before[by_symbol][1:] == before[by_symbol][:-1]
    following, preceding = np.full(n, n), np.full(n, -1)  # the next and last place with the same symbol
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    preceding[by_symbol[1:][same]] = by_symbol[:-1][same]

    shared = np.ones(n + 1, bool)  # whether suffixes beside this boundary share `length` symbols
    shared[[0, n]] = False
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        inside = np.arange(sizes.sum()) + np.repeat(low - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        firsts = np.sort(to[inside[preceding[inside] < np.repeat(low, sizes)]])
        lasts = np.sort(to[inside[following[inside] >= np.repeat(high, sizes)]]) + 1
        new = shared[lasts]
        low, high = firsts[new], lasts[new]
        shared[high] = False
        if not len(low):
            break
    found = np.zeros(n, bool)
    found[order] = shared[:-1] | shared[1:]
    return found


def solve_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings among rows ``(key, need, left, right, ...)`` sorted by key.

    A row stands for the text ``left + shared part + right``. A string repeats
    if it holds the shared part and ``need`` bytes beside it that another row
    of the same key has too.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*rest, batch])
        if not rows.num_rows:
            continue
        # The last key's rows may go on in the next batch.
        keys = rows.column("key").to_numpy()
        done = int(np.searchsorted(keys, keys[-1]))
        yield from _solve_buckets(rows.slice(0, done))
        rest = rows.slice(done).to_batches()
    if rest:
        yield from _solve_buckets(pa.Table.from_batches(rest))


def _solve_buckets(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Solve whole groups of rows together, about ``BUCKET_SYMBOLS`` at a time."""
    if not rows.num_rows:
        return
    keys = rows.column("key").to_numpy()
    sizes = sum(pc.binary_length(rows.column(c)).to_numpy() for c in ("left", "right")) + 2
    groups = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    bucket = (np.cumsum(sizes) - sizes)[groups] // BUCKET_SYMBOLS
    cuts = [*groups[np.r_[True, np.diff(bucket) != 0]], len(keys)]
    for start, end in zip(cuts, cuts[1:]):
        yield _solve(rows.slice(start, end - start))


def _solve(rows: pa.Table) -> pa.RecordBatch:
    need = rows.column("need").to_numpy()[0]
    keys = rows.column("key").to_numpy()
    group = np.cumsum(np.r_[0, keys[1:] != keys[:-1]])
    left = rows.column("left").to_pylist()
    right = rows.column("right").to_pylist()
    # Bytes become 1 to 256, 0 ends a row, and each group's shared part is a symbol of its own.
    text = np.frombuffer(b"".join(b"%b\0%b\0" % pair for pair in zip(left, right)), np.uint8).astype(np.int64) + 1
    lefts = np.fromiter(map(len, left), np.int64, len(left))
    rights = np.fromiter(map(len, right), np.int64, len(right))
    begins = np.cumsum(np.r_[0, lefts + rights + 2])[:-1]
    text[begins + lefts] = 257 + group
    text[begins + lefts + rights + 1] = 0
    found = repeated_starts(text, int(need) + 1)

    row = np.repeat(np.arange(len(left)), lefts + rights + 2)
    place = np.arange(len(text)) - begins[row]
    # The string must hold the shared part and end inside the row.
    valid = found & (place <= lefts[row]) & (place + need <= lefts[row] + rights[row]) & ~rows.column("settled").to_numpy(zero_copy_only=False)[row]
    hits = np.flatnonzero(valid)
    runs = np.flatnonzero(np.r_[True, np.diff(hits) != 1]) if len(hits) else hits
    begin, finish = hits[runs], hits[np.r_[runs[1:] - 1, len(hits) - 1]] if len(hits) else hits
    row = row[begin]
    origin = rows.column("origin").to_numpy()[row]
    return pa.record_batch(
        {
            "text_key": rows.column("text_key").to_numpy()[row],
            "start": (origin + place[begin]).astype(np.int32),
            "last": (origin + place[finish]).astype(np.int32),
        }
    )


def _halves(edges: DataFrame, need: int) -> DataFrame:
    """Split each row's strings in two by what they must have in common, and add that to the shared part.

    Strings that need at least half of their free bytes on the left share the
    nearest half on the left; the others share more than half on the right.
    """
    half = (need + 1) // 2
    on_right = need - half + 1
    left, right = F.length("left"), F.length("right")
    part = lambda column, start, size: F.substring(column, start, F.greatest(size, F.lit(0)))
    upper = edges.where(left >= half).select(
        F.xxhash64("key", F.lit("left"), part("left", left - half + 1, F.lit(half))).alias("key"),
        F.lit(need - half).alias("need"),
        part("left", F.lit(1), left - half).alias("left"),
        part("right", F.lit(1), F.lit(need - half)).alias("right"),
        "origin", "text_key", "settled",
    )
    kept = F.least(left, F.lit(half - 1))
    lower = edges.where(right >= on_right).select(
        F.xxhash64("key", F.lit("right"), part("right", F.lit(1), F.lit(on_right))).alias("key"),
        F.lit(half - 1).alias("need"),
        part("left", left - kept + 1, kept).alias("left"),
        part("right", F.lit(on_right + 1), right - on_right).alias("right"),
        (F.col("origin") + left - kept).alias("origin"), "text_key", "settled",
    )
    return upper.unionByName(lower)


def _solved(edges: DataFrame) -> DataFrame:
    """Repeated strings among groups small enough for one task."""
    placed = edges.repartition("key").sortWithinPartitions("key")
    return placed.mapInArrow(solve_edges, "text_key long, start int, last int")


def _edge_repeats(edges: DataFrame, need: int) -> list[DataFrame]:
    """Repeated strings among all edges; groups over ``MAX_GROUP`` rows are halved until they are smaller."""
    found = []
    while True:
        sizes = edges.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
        sized = edges.join(sizes, "key")
        if need == 0:
            # Nothing is left to compare: all rows of a key are equal strings.
            return [*found, sized.where(~F.col("settled")).select("text_key", F.col("origin").alias("start"), F.col("origin").alias("last"))]
        found.append(_solved(sized.where(F.col("rows") <= MAX_GROUP).drop("rows")))
        large = sized.where(F.col("rows") > MAX_GROUP).drop("rows")
        if large.isEmpty():
            return found
        edges, need = materialize(_halves(large, need), "edges"), (need + 1) // 2 - 1


def repeated_spans(texts: DataFrame, min_bytes: int = MIN_BYTES, spread: int = SPREAD) -> DataFrame:
    """``(text_key, spans)``: where each text of ``(text_key, text)`` repeats, as unmerged byte spans.

    Texts without a repeat have no row. Rows with the same key must hold the
    same text; each of them counts as a place of its own. ``spread`` must be a
    power of two below ``min_bytes``.
    """
    long_texts = texts.where(F.octet_length("text") >= min_bytes)
    places = long_texts.mapInArrow(partial(anchors, min_bytes=min_bytes, spread=spread), ANCHOR)
    shared = (
        places.groupBy("gram")
        .agg(F.count("*").alias("places"), (F.min("context") != F.max("context")).alias("mixed"))
        .where("places > 1")
        .select("gram", "mixed")
    )
    places = materialize(places.join(shared, "gram"), "places")

    mixed = places.where("mixed")
    first = F.min(F.struct("text_key", "start", "end", "at")).alias("first")
    contexts = mixed.groupBy("gram", "context").agg(F.count("*").alias("places"), first)
    whole = places.where("not mixed").unionByName(
        mixed.join(contexts.where("places > 1").select("gram", "context"), ["gram", "context"], "left_semi")
    )

    # One row per distinct surrounding, with the bytes on both sides of the shared gram.
    gram_bytes = min_bytes - spread + 1
    wanted = contexts.select("gram", "context", (F.col("places") > 1).alias("settled"), "first.*")
    wanted = wanted.groupBy("text_key").agg(
        F.collect_list(F.struct("gram", "context", "settled", "start", "end", "at")).alias("wanted")
    )
    data = F.col("text").cast("binary")

    def edge(w: Column) -> Column:
        right = w["at"] + gram_bytes
        return F.struct(
            w["gram"].alias("key"), w["context"].alias("context"), w["settled"].alias("settled"), w["start"].alias("origin"),
            F.substring(data, w["start"] + 1, w["at"] - w["start"]).alias("left"),
            F.substring(data, right + 1, w["end"] - right).alias("right"),
        )

    edges = long_texts.join(wanted, "text_key").select("text_key", F.explode(F.transform("wanted", edge)).alias("e")).select("text_key", "e.*")
    # Copies of a text give the same row.
    edges = edges.distinct().select("key", F.lit(spread - 1).alias("need"), "left", "right", "origin", "text_key", "settled")
    edges = materialize(edges, "edges")

    spans = whole.select("text_key", "start", "end")
    for part in _edge_repeats(edges, spread - 1):
        spans = spans.unionByName(part.select("text_key", "start", (F.col("last") + min_bytes).alias("end")))
    # Copies of a text report the same spans, which count once.
    return spans.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


@F.arrow_udf(struct_of(kept="binary", n_removed="long", n_spans="long"))
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed, runs = [], [], []
    for text, found in zip(texts, spans):
        data, out, end, cut, count = text.as_py() or b"", [], 0, 0, 0
        for span in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
            if span[0] > end or not count:
                out.append(data[end : span[0]])
                cut, count, end = cut + span[1] - span[0], count + 1, span[1]
            elif span[1] > end:
                cut, end = cut + span[1] - end, span[1]
        out.append(data[end:])
        kept.append(b"".join(out))
        removed.append(cut)
        runs.append(count)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], ["kept", "n_removed", "n_spans"]
    )


@F.arrow_udf(StringType())
def readable(data: pa.Array) -> pa.Array:
    """UTF-8 bytes as text, without characters that a cut has left incomplete."""
    return pa.array([None if d.as_py() is None else d.as_py().decode("utf-8", "ignore") for d in data], pa.string())


def remove_repeats(docs: DataFrame, text: str = "text", min_bytes: int = MIN_BYTES, spread: int = SPREAD) -> DataFrame:
    """``docs`` with what is left of each text once passages that repeat in the corpus are gone.

    Adds ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans``
    (maximal removed runs), in place of columns so named. A null text counts as
    empty; texts under ``min_bytes`` bytes never change. Equal rows are copies
    of each other, so all of their long texts go. Strings are judged on the
    input: no copy is spared.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.xxhash64(body).alias("text_key"), body.alias("text"))
    found = repeated_spans(texts, min_bytes, spread).select(F.col("text_key").alias("_repeat_key"), F.col("spans").alias("_repeat_spans"))
    joined = docs.withColumn("_text_key", F.xxhash64(body)).join(found, F.col("_text_key") == F.col("_repeat_key"), "left")
    changed = joined.withColumn(
        "_without", F.when(F.col("_repeat_spans").isNotNull(), _without(body.cast("binary"), "_repeat_spans"))
    )
    return (
        changed.withColumn("kept", F.coalesce("_without.kept", body.cast("binary")))
        .withColumn("n_removed", F.coalesce("_without.n_removed", F.lit(0)).cast("long"))
        .withColumn("n_spans", F.coalesce("_without.n_spans", F.lit(0)).cast("long"))
        .drop("_text_key", "_repeat_key", "_repeat_spans", "_without")
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """For each document, how much of it repeats elsewhere in 400 bytes or more, and a digest of the rest."""
    docs = read_documents(spark, root).select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )

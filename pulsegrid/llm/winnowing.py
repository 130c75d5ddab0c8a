"""Find benchmark passages in a corpus by winnowed fingerprints.

A benchmark item counts as found where ten of its words in a row occur in a
text (a shorter item: where it occurs whole). Both sides keep the smallest hash
of five words in every ten, so any ten words that they share leave a common
fingerprint. The texts' fingerprints are joined with the items', and each hit is
extended word by word to both sides to see whether ten words really agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.common import gram_hashes, read_documents, utf8_chunks, word_hashes
from pulsegrid.session import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5

# Bits of the map that tells texts' fingerprints apart from the items' before the
# join. Its size is fixed; a fuller map lets more through to the join.
MAP_BITS = 1 << 24

# ASCII digits, letters and all bytes of other characters form words; A-Z count as a-z.
LETTERS = np.array(
    [0 if b < 0x30 or 0x3A <= b <= 0x40 or 0x5B <= b <= 0x60 or 0x7B <= b <= 0x7F else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)],
    np.uint8,
)

HIT = "row long, words long, print long, least int, at int, before array<long>, after array<long>, key "


NAMES = ["row", "words", "print", "least", "at", "before", "after", "key"]


def winnowed(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest gram hash of every window of ten words, the first among equals, and the grams' places."""
    grams, at = gram_hashes(words, offsets, GRAM_WORDS)
    window = WINDOW_WORDS - GRAM_WORDS + 1
    if len(grams) < window:
        return grams[:0], at[:0]
    # The upper half orders the hashes, the lower half is the place.
    order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    least = np.lib.stride_tricks.sliding_window_view(order, window).min(axis=1)
    in_row = at[window - 1 :] - at[: len(least)] == window - 1
    in_row &= np.searchsorted(offsets, at[window - 1 :], "right") == np.searchsorted(offsets, at[: len(least)], "right")
    chosen = np.unique(least[in_row] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return grams[chosen], at[chosen]


def _around(words: np.ndarray, offsets: np.ndarray, at: np.ndarray, steps: range) -> pa.Array:
    """Hashes of the words at ``at + step``, 0 beyond the row."""
    row = np.searchsorted(offsets, at, "right") - 1
    place = at[:, None] + np.array(steps, np.int64)
    inside = (place >= offsets[row][:, None]) & (place < offsets[row + 1][:, None])
    values = np.where(inside, words[np.clip(place, 0, len(words) - 1)] if len(words) else 0, 0)
    ends = np.arange(len(at) + 1, dtype=np.int32) * len(steps)
    return pa.ListArray.from_arrays(ends, values.astype(np.uint64).view(np.int64).ravel())


def _prints(short: list[int] | None, known: np.ndarray | None):
    """Fingerprints of ``(row, text, key)``, after one row per text that has only its number of words.

    Without ``known`` the texts are benchmark items, and one of fewer words than
    a window has a single fingerprint of all its words. With it they are corpus
    texts: all runs of the ``short`` items' lengths are looked up too, and only
    fingerprints on the map ``known`` come back.
    """

    def prints(batches):
        for batch in batches:
            rows, keys = batch.column(0).to_numpy(), batch.column(2)
            for first, data, text_offsets in utf8_chunks(batch.column(1)):
                words, offsets = word_hashes(data, text_offsets, LETTERS)
                counts = np.diff(offsets)
                own = rows[first : first + len(counts)]
                n = len(own)
                none = pa.nulls(n, pa.int32())
                yield pa.record_batch(
                    [own, counts, pa.nulls(n, pa.int64()), none, none, *[pa.nulls(n, pa.list_(pa.int64()))] * 2, keys.slice(first, n)],
                    names=NAMES,
                )
                found = [(WINDOW_WORDS, *winnowed(words, offsets))]
                for size in range(1, WINDOW_WORDS) if short is None else short:
                    grams, at = gram_hashes(words, offsets, size)
                    if short is None:
                        whole = counts[np.searchsorted(offsets, at, "right") - 1] == size
                        grams, at = grams[whole], at[whole]
                    found.append((size, grams, at))
                for least, grams, at in found:
                    if known is not None:
                        slot = grams & np.uint64(MAP_BITS - 1)
                        on_map = (known[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                        grams, at = grams[on_map], at[on_map]
                    if not len(at):
                        continue
                    reach = WINDOW_WORDS - GRAM_WORDS if least == WINDOW_WORDS else 0
                    row = np.searchsorted(offsets, at, "right") - 1
                    yield pa.record_batch(
                        [
                            own[row], counts[row], grams.view(np.int64), np.full(len(at), least, np.int32),
                            (at - offsets[row]).astype(np.int32),
                            _around(words, offsets, at, range(-1, -reach - 1, -1)),
                            _around(words, offsets, at, range(GRAM_WORDS, GRAM_WORDS + reach)),
                            keys.take(pa.array(first + row)),
                        ],
                        names=NAMES,
                    )

    return prints


def _map_of(prints: DataFrame) -> np.ndarray:
    """Bit map of fingerprints; at most ``MAP_BITS / 64`` rows reach the driver."""
    slot = F.col("print").bitwiseAND(F.lit(MAP_BITS - 1))
    bit = F.expr(f"shiftleft(1L, cast(print & 63L as int))")
    out = np.zeros(MAP_BITS // 64, np.uint64)
    for word, bits in prints.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit)).collect():
        out[word] = np.uint64(bits & 0xFFFFFFFFFFFFFFFF)
    return out


def _agreeing(left: str, right: str) -> Column:
    """How many words agree from the start of two lists."""
    differs = F.array_position(F.zip_with(left, right, lambda a, b: (a == b) & (a != 0)), False)
    return F.when(differs == 0, F.size(left)).otherwise(differs - 1).cast("int")


def find_items(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``(key, n_words, n_hit, items)`` for each row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of ten words in a row of
    an item; ``items`` are the found items' keys as strings, sorted. Null and
    empty texts have no words, and items without words are never found. Items
    without a key count as hits but are not listed. Repeated rows come back
    repeated.
    """
    spark = docs.sparkSession
    row = F.monotonically_increasing_id().alias("row")
    item_prints = items.select(row, F.col(item_text).cast("binary").alias("text"), F.col(item_key).cast("string").alias("key"))
    item_prints = item_prints.mapInArrow(_prints(None, None), HIT + "string").where("print is not null")
    item_prints = materialize(item_prints.withColumnRenamed("key", "item"), "item-prints")
    short = sorted(r.least for r in item_prints.where(F.col("least") < WINDOW_WORDS).select("least").distinct().collect())
    known = spark.sparkContext.broadcast(_map_of(item_prints))

    def scan(batches):
        return _prints(short, known.value)(batches)

    texts = docs.select(row, F.col(text).cast("binary").alias("text"), F.col(key).alias("key"))
    scanned = materialize(texts.mapInArrow(scan, HIT + texts.schema["key"].dataType.simpleString()), "text-prints")
    hits = scanned.where("print is not null").select("row", "print", "least", "at", F.col("before").alias("b"), F.col("after").alias("a"))
    size = F.when(F.col("least") == WINDOW_WORDS, GRAM_WORDS).otherwise(F.col("least"))
    runs = (
        hits.join(item_prints.select("item", "print", "least", "before", "after"), ["print", "least"])
        .select("row", "item", "at", "least", size.alias("size"), _agreeing("b", "before").alias("l"), _agreeing("a", "after").alias("r"))
        .where("l + size + r >= least")
        .select("row", "item", F.struct((F.col("at") - F.col("l")).alias("s"), (F.col("at") + F.col("size") + F.col("r")).alias("e")).alias("run"))
    )
    # Words covered by a text's sorted runs, each word once.
    covered = F.aggregate(
        F.array_sort(F.collect_set("run")),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("e")),
        lambda done, run: F.struct(
            (done["n"] + F.greatest(F.lit(0), run["e"] - F.greatest(done["e"], run["s"]))).alias("n"),
            F.greatest(done["e"], run["e"]).alias("e"),
        ),
        lambda done: done["n"].cast("long"),
    )
    found = runs.groupBy("row").agg(covered.alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    return (
        scanned.where("print is null")
        .join(found, "row", "left")
        .select(F.col("key").alias(key), F.col("words").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )


def without_items(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no part of a benchmark item, unchanged."""
    same = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    found = find_items(docs.select(same.alias("same"), F.col(text).alias("text")), items, key="same").where("n_hit > 0")
    return docs.join(found.select(F.col("same").alias("_found")).distinct(), same == F.col("_found"), "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the benchmark items that it holds and how many of its words they cover."""
    found = find_items(read_documents(spark, root), read_documents(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )

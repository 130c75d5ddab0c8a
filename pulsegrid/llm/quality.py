"""Reject documents whose words a language model finds too odd or too expected, after basic checks.

Spark counts the word pairs of all texts by how many different words stand before
them, so that copies of a passage count once. A Kneser-Ney model of these counts
gives each text two perplexities: of its words after the word before them, and of
its words alone. Every language has a band around its median of each; texts outside
one of their language's bands are rejected. A text is judged by what the other
texts hold: each scored word is first taken out of the counts.

The model grows with the corpus. Its counts are kept in sorted arrays, split by hash
range, of which a task holds one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.common import MASK, MULTIPLIER, gram_hashes, mixed, read_documents, row_sums, struct_of, utf8_chunks, word_hashes
from pulsegrid.session import materialize

# Words whose pairs are sorted together before they leave a task, and counts that
# one part of the model holds at least, unless it is the last.
SORTED_WORDS = 1 << 20
PART_COUNTS = 1 << 21

# Pairs are counted in this many turns, each over its share of the second words, so that
# the local disks hold the runs of one turn only.
TURNS = 2

# A document passes the basic checks with at least MIN_WORDS words, at most
# MAX_REPEATED percent of them in repeated runs of REPEAT_WORDS words.
MIN_WORDS = 20
MAX_REPEATED = 30
REPEAT_WORDS = 8

# Width of a language's band on each side of the median log-perplexity, in
# median absolute deviations, and the least deviation assumed.
BAND = 6.0
LEAST_DEVIATION = 0.02

WHITE_SPACE = b" \t\n\v\f\r"
WORD_BYTES = np.array([0 if b in WHITE_SPACE else b or 255 for b in range(256)], np.uint8)
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


class Totals(NamedTuple):
    """How many words and pairs there are, and how many of each were counted once and twice."""

    words: int
    words_once: int
    words_twice: int
    pairs: int
    pairs_once: int
    pairs_twice: int


class Model(NamedTuple):
    """Parts of sorted keys with their counts, ``packed``, each over some hash ranges. Keys counted once are left out."""

    parts: list[Broadcast]
    totals: Totals


def packed(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Sorted 64-bit keys, as differences, and 32-bit values; equal bytes of all numbers stand together."""
    steps = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return zstandard.compress(steps.T.tobytes() + values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All keys and values of a column of ``packed`` arrays."""
    keys, values = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)]
    for entry in column:
        raw = np.frombuffer(zstandard.decompress(entry.as_py()), np.uint8).reshape(12, -1)
        keys.append(np.cumsum(np.ascontiguousarray(raw[:8].T).view(np.uint64).ravel(), dtype=np.uint64))
        values.append(np.ascontiguousarray(raw[8:].T).view(np.uint32).ravel())
    return np.concatenate(keys), np.concatenate(values)


def by_range(keys: np.ndarray, values: np.ndarray, ranges: int) -> tuple[list[int], list[bytes]]:
    """Split sorted keys into equal hash ranges, and pack those that hold any."""
    bounds = np.searchsorted(keys, np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64))
    bounds = np.r_[0, bounds, len(keys)]
    full = np.flatnonzero(np.diff(bounds))
    return full.tolist(), [packed(keys[bounds[i] : bounds[i + 1]], values[bounds[i] : bounds[i + 1]]) for i in full]


def distinct(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (values[1:] != values[:-1])][: len(keys)]
    return keys[new], values[new]


def before(words: np.ndarray, offsets: np.ndarray, distance: int) -> np.ndarray:
    """The word ``distance`` places before each word of the same row, else 0."""
    out = np.r_[np.zeros(distance, np.uint64), words][: len(words)]
    place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.where(place >= distance, out, np.uint64(0))


# Keys have 48 bits, which take less room than 64; the last of them tells words from the rest.
WORD_BIT = np.uint64(1 << 16)
KEY_BITS = np.uint64(MASK << 17 & MASK)


def word_keys(words: np.ndarray) -> np.ndarray:
    """Keys of 40-bit words."""
    return mixed(words) & KEY_BITS | WORD_BIT


def context_keys(words: np.ndarray, kind: int) -> np.ndarray:
    """Keys of what follows 40-bit words: different pairs with the word before (0), or different words (1)."""
    return mixed(words + np.uint64((kind + 1) << 40)) & KEY_BITS


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(mixed(first) * np.uint64(MULTIPLIER) + second) & KEY_BITS


def _triples(ranges: int, turn: int):
    """Different runs of three words whose last word has its ``turn``, by the hash range of the middle one.

    A run takes 96 bits: 40 of the middle word, 40 of the last and 16 of the first.
    """

    def sorted_runs(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        where, data = by_range(*distinct(*map(np.concatenate, zip(*parts))), ranges)
        return pa.record_batch([pa.array(where, pa.int32()), pa.array(data, pa.binary())], names=["range", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, data, offsets in utf8_chunks(batch.column(0)):
                words, at = word_hashes(data, offsets, WORD_BYTES)
                last, middle, first = words >> np.uint64(24), before(words, at, 1) >> np.uint64(24), before(words, at, 2) >> np.uint64(48)
                now = last * np.uint64(TURNS) >> np.uint64(40) == turn
                last, middle, first = last[now], middle[now], first[now]
                parts.append((middle << np.uint64(24) | last >> np.uint64(16), ((last & np.uint64(0xFFFF)) << np.uint64(16) | first).astype(np.uint32)))
                held += len(last)
                if held >= SORTED_WORDS:
                    yield sorted_runs(parts)
                    parts, held = [], 0
        if held:
            yield sorted_runs(parts)

    return run


COUNTED = "range int, data binary, pairs long, once long, twice long"


def _pair_counts(ranges: int):
    """Counts of pairs and of what follows their first words, and in how many pairs each word comes second."""

    def run(table: pa.Table) -> pa.Table:
        keys, values = distinct(*unpacked(table["data"]))
        pair = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (values[1:] >> 16 != values[:-1] >> 16)])
        n = np.diff(np.r_[pair, len(keys)])
        first = keys[pair] >> np.uint64(24)
        second = (keys[pair] & np.uint64(0xFFFFFF)) << np.uint64(16) | (values[pair] >> 16).astype(np.uint64)
        context = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
        words, seconds = np.unique(second, return_counts=True)
        # Pairs are complete here; other turns and ranges add to the rest.
        found = [
            (pair_keys(first, second)[n > 1], n[n > 1]), (context_keys(first[context], 0), np.add.reduceat(n, context)),
            (context_keys(first[context], 1), np.diff(np.r_[context, len(pair)])), (word_keys(words), seconds),
        ]
        keys, counts = map(np.concatenate, zip(*found))
        order = np.argsort(keys)
        where, data = by_range(keys[order], counts[order], ranges)
        totals = [[x, *[0] * (len(where) - 1)] for x in (len(pair), np.count_nonzero(n == 1), np.count_nonzero(n == 2))]
        return pa.table([pa.array(where, pa.int32()), pa.array(data, pa.binary()), *(pa.array(x, pa.int64()) for x in totals)], names=["range", "data", "pairs", "once", "twice"])

    return run


def _summed(table: pa.Table) -> pa.Table:
    """One range of the model: its counts above 1, and its part of ``Totals``."""
    keys, values = unpacked(table["data"])
    order = np.argsort(keys)
    keys, first = np.unique(keys[order], return_index=True)
    counts = np.add.reduceat(values[order].astype(np.int64), first)
    words = counts[keys & WORD_BIT != 0]
    totals = [len(words), np.count_nonzero(words == 1), np.count_nonzero(words == 2), *(sum(table[c].to_pylist()) for c in ("pairs", "once", "twice"))]
    data = packed(keys[counts > 1], np.minimum(counts[counts > 1], 0xFFFFFFFF))
    return pa.table([pa.array([table["range"][0].as_py()], pa.int32()), pa.array([data], pa.binary()), pa.array([totals], pa.list_(pa.int64()))], names=["range", "data", "totals"])


def fit(docs: DataFrame, text: str = "text") -> Model:
    """Model of all texts. The driver holds one part of it at a time."""
    spark = docs.sparkSession
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = []
    for turn in range(TURNS):
        runs = docs.select(F.col(text)).mapInArrow(_triples(ranges, turn), "range int, data binary")
        counts.append(materialize(runs.groupBy("range").applyInArrow(_pair_counts(ranges), COUNTED), "pair-counts"))
    summed = reduce(DataFrame.unionByName, counts).groupBy("range").applyInArrow(_summed, "range int, data binary, totals array<long>")
    parts, rows, held, totals = [], [], 0, np.zeros(len(Totals._fields), np.int64)

    def share() -> None:
        # Ranges follow each other, so their keys stay sorted.
        parts.append(spark.sparkContext.broadcast([d for _, d in sorted(rows)]))

    for row in summed.toLocalIterator():
        rows.append((row.range, bytes(row.data)))
        held += len(row.data) // 6
        totals += row.totals
        if held >= PART_COUNTS:
            share()
            rows, held = [], 0
    if rows:
        share()
    return Model(parts, Totals(*totals.tolist()))


def counts_of(keys: list[np.ndarray], parts: list[Broadcast]) -> list[np.ndarray]:
    """The count of each key in each array; 1 for keys that the model leaves out."""
    found = []
    for some in keys:
        wanted, back = np.unique(some, return_inverse=True)
        found.append((wanted, back.astype(np.int32), np.ones(len(wanted))))
    for part in parts:
        for data in part.value:
            known, counts = unpacked(pa.array([data], pa.binary()))
            if not len(known):
                continue
            for wanted, _, out in found:
                first, last = np.searchsorted(wanted, known[0]), np.searchsorted(wanted, known[-1], "right")
                at = np.searchsorted(known, wanted[first:last])
                hit = known[at] == wanted[first:last]
                out[first:last][hit] = counts[at[hit]]
        if len(parts) > 1:
            # Read again from the local disk when next needed, so that memory holds one part.
            vars(part).pop("_value", None)
    return [out[back] for _, back, out in found]


def word_chance(count: np.ndarray, totals: Totals) -> np.ndarray:
    """Probability of a word that comes second in ``count`` different pairs."""
    discount = (totals.words_once + 1) / (totals.words_once + 2 * totals.words_twice + 2)
    return (np.maximum(count - discount, 0) + discount * totals.words / (totals.words + 1)) / max(totals.pairs, 1)


def pair_chance(count: np.ndarray, following: np.ndarray, kinds: np.ndarray, alone: np.ndarray, totals: Totals) -> np.ndarray:
    """Probability of a word after another, from the pair's count, the sum and number of the first word's pairs, and the word's own probability."""
    discount = (totals.pairs_once + 1) / (totals.pairs_once + 2 * totals.pairs_twice + 2)
    return np.where(following > 0, (np.maximum(count - discount, 0) + discount * kinds * alone) / np.maximum(following, 1), alone)


def surprises(words: np.ndarray, previous: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Negative log-probability of each word after the one before it, and alone, without what the word itself adds to the counts."""
    words, previous = words >> np.uint64(24), previous >> np.uint64(24)
    keys = [word_keys(words), pair_keys(previous, words), context_keys(previous, 0), context_keys(previous, 1)]
    own, pair, following, kinds = counts_of(keys, model.parts)
    alone = word_chance(own - 1, model.totals)
    return -np.log(pair_chance(pair - 1, following - 1, kinds - (pair == 1), alone, model.totals)), -np.log(alone)


def repeated_words(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per row, the words that lie in a run of ``REPEAT_WORDS`` words found twice or more in the row."""
    grams, at = gram_hashes(words, offsets, REPEAT_WORDS)
    row = np.searchsorted(offsets, at, "right").astype(np.uint64)
    own = mixed(grams ^ mixed(row))
    order = np.argsort(own, kind="stable")
    same = np.r_[False, own[order][1:] == own[order][:-1], False][: len(own) + 1]
    edges = np.zeros(len(words) + REPEAT_WORDS + 1, np.int64)
    begins = at[order[same[:-1] | same[1:]]]
    np.add.at(edges, begins, 1)
    np.add.at(edges, begins + REPEAT_WORDS, -1)
    return row_sums((np.cumsum(edges)[: len(words)] > 0).astype(np.int64), offsets)


MEASURES = struct_of(
    n_words="long", word_chars="long", n_symbols="long", n_dup_lines="long", n_repeat_words="long", log_perplexity="double",
    log_word_perplexity="double",
)


def measures(spark: SparkSession, text: str, model: Model) -> Column:
    """Struct of counts and the mean negative log-probabilities per word (null without words)."""

    @F.arrow_udf(MEASURES)
    def measured(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [[np.zeros(0, np.int64)] for _ in range(5)]
            all_words, previous = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for _, data, offsets in utf8_chunks(batch):
                words, word_offsets = word_hashes(data, offsets, WORD_BYTES)
                all_words.append(words)
                previous.append(before(words, word_offsets, 1))
                character = (WORD_BYTES[data] != 0) & ((data & 0xC0) != 0x80)
                raw = data.tobytes()
                lines = [[x for x in raw[a:b].split(b"\n") if x.strip(WHITE_SPACE)] for a, b in zip(offsets, offsets[1:])]
                values = (
                    np.diff(word_offsets), row_sums(character.astype(np.int64), offsets), row_sums(SYMBOLS[data].astype(np.int64), offsets),
                    np.array([len(x) - len(set(x)) for x in lines]), repeated_words(words, word_offsets),
                )
                for part, value in zip(parts, values):
                    part.append(value)
            columns = [np.concatenate(p) for p in parts]
            n, ends = columns[0], np.r_[0, np.cumsum(columns[0])]
            for surprise in surprises(np.concatenate(all_words), np.concatenate(previous), model):
                columns.append(np.where(n > 0, row_sums(surprise, ends) / np.maximum(n, 1), np.nan))
            arrays = [pa.array(c, pa.int64() if i < 5 else pa.float64(), from_pandas=True) for i, c in enumerate(columns)]
            yield pa.StructArray.from_arrays(arrays, MEASURES.names)

    return measured(F.coalesce(F.col(text), F.lit("")))


def judge(measured: DataFrame, bands: DataFrame, language: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with the columns of ``MEASURES``."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    inside = F.col("log_perplexity").between(F.col("_low"), F.col("_high")) & F.col("log_word_perplexity").between(F.col("_word_low"), F.col("_word_high"))
    joined = measured.join(bands, F.coalesce(F.col(language).cast("string"), F.lit("")) == F.col("_language"), "left")
    return (
        joined.withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .drop("_language", "_low", "_high", "_word_low", "_word_high")
    )


def perplexity_bands(measured: DataFrame, language: str = "lang") -> DataFrame:
    """Lower and upper bounds of both log-perplexities per language, from all texts with enough words.

    Texts without a language have bands of their own.
    """
    rows = measured.where(F.col("n_words") >= MIN_WORDS).select(
        F.coalesce(F.col(language).cast("string"), F.lit("")).alias("_language"), F.col("log_perplexity").alias("p"), F.col("log_word_perplexity").alias("w")
    )
    middle = rows.groupBy("_language").agg(F.percentile_approx("p", 0.5).alias("mp"), F.percentile_approx("w", 0.5).alias("mw"))
    apart = rows.join(F.broadcast(middle), "_language").groupBy("_language", "mp", "mw")
    def width(x: str) -> Column:
        return BAND * F.greatest(F.percentile_approx(F.abs(F.col(x) - F.col(f"m{x}")), 0.5), F.lit(LEAST_DEVIATION))

    return apart.agg(width("p").alias("dp"), width("w").alias("dw")).select(
        "_language", (F.col("mp") - F.col("dp")).alias("_low"), (F.col("mp") + F.col("dp")).alias("_high"),
        (F.col("mw") - F.col("dw")).alias("_word_low"), (F.col("mw") + F.col("dw")).alias("_word_high"),
    )


def keep_good(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass the basic checks and lie in their language's perplexity band, unchanged.

    Null and empty texts have no words and go.
    """
    measured = docs.withColumn("_measures", measures(docs.sparkSession, text, fit(docs, text)))
    narrow = measured.select(F.col(language).alias("lang"), "_measures.*").checkpoint()
    judged = judge(measured.select(F.struct(*docs.columns).alias("row"), F.col(language).alias("lang"), "_measures.*"), perplexity_bands(narrow))
    return judged.where("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, basic checks and the verdict on each document."""
    docs = read_documents(spark, root)
    measured = docs.select("doc_id", "lang", measures(spark, "text", fit(docs)).alias("m")).select("doc_id", "lang", "m.*").checkpoint()
    return judge(measured, perplexity_bands(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.exp("log_perplexity").alias("perplexity"),
    )

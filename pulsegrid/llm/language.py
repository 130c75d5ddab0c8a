"""Identify the language of texts with naive Bayes over hashed character n-grams.

Spark counts the n-grams of all labelled texts per language. The matrix of
log-probabilities (languages x 2^16 hash values) is broadcast, and each batch of
texts is scored at once: every n-gram looks up its row, and the rows are summed
per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.common import code_points, lower_table, mixed, read_documents, row_sums, struct_of, utf8_chunks

ORDERS = (1, 2, 3)
HASH_BITS = 16
# Added to every count, so that unseen n-grams keep some probability.
SMOOTHING = 0.02

UNKNOWN = "und"


class Model(NamedTuple):
    """Languages in order, their share of the texts, and log-probabilities by language and n-gram hash."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def ngram_hashes(points: np.ndarray, offsets: np.ndarray, lower: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the hash of the n-gram that starts at each character; 2^16 where it would leave the row."""
    small = points < len(lower)
    folded = np.where(small, lower[np.where(small, points, 0)], points).astype(np.uint64)
    ends = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(points))
    for order in ORDERS:
        total = np.full(len(points), order, np.uint64)
        for i in range(order):
            total = total * np.uint64(0x9E3779B97F4A7C15) + np.r_[folded[i:], np.zeros(min(i, len(folded)), np.uint64)]
        yield np.where(ends >= order, mixed(total) >> np.uint64(64 - HASH_BITS), 1 << HASH_BITS).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of ``(language, text)``, summed over a whole partition."""
    lower, counts = lower_table(), {}
    for batch in batches:
        encoded = batch.column(0).dictionary_encode()
        names, codes = encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
        for first, data, byte_offsets in utf8_chunks(batch.column(1)):
            points, offsets = code_points(data, byte_offsets)
            rows = codes[first : first + len(offsets) - 1]
            own = np.repeat(rows, np.diff(offsets))
            for hashes in ngram_hashes(points, offsets, lower):
                for code in np.unique(rows):
                    held = counts.setdefault(names[code], np.zeros((1 << HASH_BITS) + 1, np.int64))
                    held += np.bincount(hashes[own == code], minlength=len(held))
    for language, held in counts.items():
        seen = np.flatnonzero(held[:-1])
        yield pa.record_batch([pa.array([language] * len(seen), pa.string()), seen, held[seen]], names=["language", "hash", "n"])


def fit(docs: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """Learn from every row with a language. Only sums reach the driver: at most 2^16 for each language."""
    known = docs.where(F.col(language).isNotNull()).select(F.col(language).cast("string").alias("language"), F.col(text).alias("text"))
    shares = {r.language: r["count"] for r in known.groupBy("language").count().collect()}
    languages = sorted(shares)
    counts = known.mapInArrow(_count, "language string, hash long, n long").groupBy("language", "hash").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    weights = np.full((len(languages), (1 << HASH_BITS) + 1), SMOOTHING)
    row = np.searchsorted(languages, found["language"].to_numpy()) if len(found) else np.zeros(0, int)
    weights[row, found["hash"].to_numpy()] += found["n"].to_numpy()
    weights = np.log(weights / weights.sum(axis=1, keepdims=True)) if len(languages) else weights
    weights[:, -1] = 0  # n-grams that would leave the text
    prior = np.array([shares[x] for x in languages], float)
    return Model(languages, np.log(prior / prior.sum()), weights.astype(np.float32))


def predict(spark: SparkSession, text: str, model: Model) -> Column:
    """Struct of ``lang`` and ``score`` for each whole text.

    The score is the posterior probability of the language. A text that is null
    or has no letter is ``und`` with score 0, and so is every text if nothing
    was learned. Ties go to the first language by name.
    """
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf(struct_of(lang="string", score="double"))
    def predicted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (languages, prior, weights), lower = shared.value, lower_table()
        for batch in texts:
            best, scores = [], []
            for _, data, byte_offsets in utf8_chunks(batch):
                points, offsets = code_points(data, byte_offsets)
                total = np.repeat(prior[None, :], len(offsets) - 1, axis=0)
                for hashes in ngram_hashes(points, offsets, lower):
                    for i, row in enumerate(weights):
                        total[:, i] += row_sums(row[hashes].astype(float), offsets)
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                best.append(total.argmax(axis=1))
                scores.append(1 / odds.sum(axis=1))
            chosen = np.concatenate(best) if best else np.zeros(0, int)
            yield pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()).take(pa.array(chosen)), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                ["lang", "score"],
            )

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    return F.when(F.col(text).rlike(r"\p{L}"), predicted(text)).otherwise(nothing)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of them; the last quarter is held out."""
    docs = read_documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict(spark, "text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

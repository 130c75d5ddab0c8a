"""Score texts for toxicity by how well two dictionaries compress them.

One zstandard dictionary is trained on runs of ordinary text, the other one on the same
runs and on the shortest windows of toxic text, single words, that set it apart. A
window that compresses better with the second reads like toxic text.

A compressor finds no matches under a few bytes, and many chance ones inside words. So
each word is written as codes of its beginnings, from three bytes to the whole word:
words with a common stem share their first codes and nothing else.

A text's evidence is what the toxic dictionary saves on its most telling windows. Its
score comes from a logistic curve whose 0.7 lies at the evidence that separates toxic
from ordinary texts best, among labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.common import read_documents

# Bound of the training sample: texts of each class, and bytes of a sampled text.
SAMPLE_TEXTS = 2000
SAMPLE_BYTES = 20_000

# One labelled text of this many calibrates the threshold and stays out of the dictionaries.
CALIBRATION_STEP = 4
# A false alarm weighs as much as this many toxic texts missed.
FALSE_ALARM = 3

WINDOW_WORDS = 8
TELLING_WINDOWS = 4
ORDINARY_BYTES = 60_000
LEVEL = 9

# A word sets toxic text apart if it stands in this many different surroundings there,
# and this many times as often as in ordinary texts.
MIN_SURROUNDINGS = 4
MIN_RATIO = 30

# Lengths of the coded beginnings of a word, besides the whole word.
BEGINNINGS = (3, 4, 5, 6, 8)
MARKS = b".,;:!?\"'()|-*#$%"

FLAGGED = 0.7


class Model(NamedTuple):
    """Contents of both dictionaries, and the evidence from which a text is flagged."""

    ordinary: bytes
    toxic: bytes
    threshold: float


@lru_cache(1 << 17)
def coded(word: bytes) -> bytes:
    """Three bytes for each beginning of a word, and for the word itself."""
    word = word.strip(MARKS)
    starts = [word[:n] for n in BEGINNINGS if len(word) > n]
    return b"".join(zlib.crc32(start).to_bytes(4, "little")[:3] for start in (*starts, word)) if word else b""


def windows(text: bytes, size: int = WINDOW_WORDS) -> list[bytes]:
    """Consecutive runs of coded words in lower case; an empty text has none."""
    words = [coded(w) for w in text.lower().split()]
    return [b"".join(words[i : i + size]) for i in range(0, len(words), size)]


def surroundings(texts: Iterable[bytes]) -> Counter:
    """In how many different pairs of neighbours each word stands; copies of a passage count once."""
    seen = defaultdict(set)
    for text in texts:
        words = [b"", *(w.strip(MARKS) for w in text.lower().split()), b""]
        for before, word, after in zip(words, words[1:], words[2:]):
            seen[word].add(hash((before, after)))
    return Counter({word: len(pairs) for word, pairs in seen.items() if word})


def telling_words(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Words that set toxic texts apart, the most frequent last."""
    ours, others = surroundings(toxic), surroundings(ordinary)
    per_other = (sum(ours.values()) + 1) / (sum(others.values()) + 1)
    found = [w for w, n in ours.items() if n >= MIN_SURROUNDINGS and n >= MIN_RATIO * per_other * (others[w] + 0.5)]
    return sorted(found, key=lambda w: (ours[w], w))


def ordinary_runs(texts: list[bytes], size: int = ORDINARY_BYTES) -> bytes:
    """Coded runs of ordinary text, each with new words for the most part; the first found stand last."""
    seen: set[bytes] = set()
    runs, held = [], 0
    split = [text.lower().split() for text in texts]
    for start in range(0, max(map(len, split), default=0), WINDOW_WORDS):
        for words in split:
            run = {w.strip(MARKS) for w in words[start : start + WINDOW_WORDS]}
            if 2 * len(run - seen) >= WINDOW_WORDS:
                seen |= run
                runs.append(b"".join(coded(w) for w in words[start : start + WINDOW_WORDS]))
                held += len(runs[-1])
        if held >= size:
            break
    return b"".join(reversed(runs))[-size:]


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0
    )
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings
    )


def evidence(text: bytes, plain: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> float:
    """Bytes that the toxic dictionary saves on a text's most telling windows."""
    saved = sorted(len(plain.compress(w)) - len(toxic.compress(w)) for w in windows(text))
    return float(sum(max(0, s) for s in saved[-TELLING_WINDOWS:]))


def train(toxic: list[bytes], ordinary: list[bytes]) -> Model:
    """Train both dictionaries, and calibrate the threshold on texts kept out of them.

    Without words that set toxic texts apart, nothing is ever flagged.
    """
    (ours, our_rest), (others, other_rest) = (
        ([t for i, t in enumerate(texts) if i % CALIBRATION_STEP], texts[::CALIBRATION_STEP]) for texts in (toxic, ordinary)
    )
    base = ordinary_runs(others) or coded(b"the")
    found = telling_words(ours, others)
    if not found:
        return Model(base, base, math.inf)
    contents = base, b"".join(map(coded, found)) + base
    both = [compressor(c) for c in contents]
    high, low = (np.array([evidence(t, *both) for t in texts] or [0.0]) for texts in (our_rest, other_rest))
    return Model(*contents, float(max(range(1, 60), key=lambda t: np.mean(high >= t) - FALSE_ALARM * np.mean(low >= t))))


def score(found: float, threshold: float) -> float:
    """Logistic curve through 0.7 at the threshold."""
    if math.isinf(threshold):
        return 0.0
    return 1 / (1 + math.exp(-(found - threshold) - math.log(FLAGGED / (1 - FLAGGED)) - 1e-9))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Train on up to ``SAMPLE_TEXTS`` labelled texts of each class, chosen by a hash of their keys.

    Sampled texts over ``SAMPLE_BYTES`` bytes are left out of training. Rows
    with a null key, label or text are not used. Repeated rows add nothing to the
    dictionaries.
    """
    spark = docs.sparkSession
    chosen = {}
    for value in (1, 0):
        rows = labels.where((F.col(label) == value) & F.col(key).isNotNull()).select(key).distinct()
        chosen.update((r[0], value) for r in rows.orderBy(F.xxhash64(key), key).limit(SAMPLE_TEXTS).collect())
    keys = spark.createDataFrame([(k, v) for k, v in chosen.items()] , labels.select(F.col(key).alias("k"), F.col(label).alias("v")).schema)
    texts_by_key = docs.where(F.octet_length(text) <= SAMPLE_BYTES).select(F.col(key).alias("key"), F.col(text).cast("binary").alias("t"))
    sample = texts_by_key.join(F.broadcast(keys), F.col("key") == F.col("k"))
    texts = {0: [], 1: []}
    for row in sample.select("v", "t").orderBy(F.xxhash64("k"), "k", "t").collect():
        texts[row.v].append(bytes(row.t))
    return train(texts[1], texts[0])


def toxicity(spark: SparkSession, text: str | Column, model: Model) -> Column:
    """Score from 0 to 1 of each whole text; null and empty texts get the lowest score."""
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        ordinary, toxic, threshold = shared.value
        both = compressor(ordinary), compressor(toxic)
        return pa.array([score(evidence(t.as_py() or b"", *both), threshold) for t in texts], pa.float64())

    return scores(F.col(text).cast("binary") if isinstance(text, str) else text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labelled ones; the other third is held out.

    Each row is scored, repeated ones alike. Empty tables give no rows; without labels,
    all scores are 0.
    """
    docs, labels = read_documents(spark, root), read_documents(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(spark, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= FLAGGED).cast("int"))

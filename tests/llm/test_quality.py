import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from pulsegrid.llm import quality


def slow_measures(text):
    text = text or ""
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words = split(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if split(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_code(spark):
    rng = random.Random(1)
    parts = ["a", "é", "b#", "漢字", "<x>", "\n", "\n", " ", "\x1c", "\xa0", "\0", "the same eight words come here once more again"]
    texts = [None, "", "\n\n", "x " * 40, "a b\n" * 9, *(" ".join(rng.choices(parts, k=rng.randint(1, 90))) for _ in range(60))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = quality.fit(docs)
    rows = docs.select("doc_id", quality.measures(spark, "text", model).alias("m")).collect()
    assert {r.doc_id: tuple(r.m)[:5] for r in rows} == {i: slow_measures(t) for i, t in enumerate(texts)}
    assert [r.m.log_perplexity for r in rows if r.doc_id < 2] == [None, None]


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    pairs = np.where(rng.random((50, 80)) < 0.3, rng.zipf(1.6, (50, 80)), 0)  # first word, second word
    pairs[0, :] = 1
    seconds = np.r_[np.count_nonzero(pairs, axis=0), 0]  # and one unknown word
    once_twice = lambda n: (np.count_nonzero(n == 1), np.count_nonzero(n == 2))
    totals = quality.Totals(80, *once_twice(seconds), np.count_nonzero(pairs), *once_twice(pairs))
    alone = quality.word_chance(seconds, totals)
    assert abs(alone.sum() - 1) < 1e-6
    for row in pairs:
        after = quality.pair_chance(np.r_[row, 0], np.full(81, row.sum()), np.full(81, np.count_nonzero(row)), alone, totals)
        assert abs(after.sum() - 1) < 1e-6


def test_counts_of_all_texts_in_any_number_of_parts(spark, monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=rng.randint(0, 60))) for _ in range(80)]
    docs = spark.createDataFrame([(t,) for t in texts * 2], "text string")  # copies add nothing
    runs = {(x, y, z) for t in texts for x, y, z in zip(["", "", *t.split()], ["", *t.split()], t.split())}
    pairs = {r[1:] for r in runs}
    hashed = lambda w: quality.word_hashes(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w)]), quality.WORD_BYTES)[0] >> np.uint64(24) if w else np.zeros(1, np.uint64)
    for size in (1, 1 << 24):
        monkeypatch.setattr(quality, "PART_COUNTS", size)
        model = quality.fit(docs)
        assert (len(model.parts) > 1) == (size == 1)
        assert (model.totals.words, model.totals.pairs) == (len({p[1] for p in pairs}), len(pairs))
        for a, b in sorted(pairs)[::9]:
            keys = np.r_[quality.word_keys(hashed(b)), quality.pair_keys(hashed(a), hashed(b)), quality.context_keys(hashed(a), 0), quality.context_keys(hashed(a), 1)]
            expected = [sum(p[1] == b for p in pairs), sum(r[1:] == (a, b) for r in runs), sum(r[1] == a for r in runs), sum(p[0] == a for p in pairs)]
            assert quality.counts_of([keys], model.parts)[0].tolist() == expected


def test_labelled_junk_goes(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    judged = quality.document_quality(spark, root).join(spark.read.parquet(os.path.join(root, "labels.parquet")), "doc_id").where("not base_failed")
    shares = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[0] < 0.1 and shares[1] > 0.98, shares


def test_gibberish_goes_and_prose_stays(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rng = random.Random(3)
    junk = [(-i, " ".join("".join(rng.choices("qxzjkvw", k=6)) for _ in range(80)), "en", "made up", 0) for i in (1,)]
    same = [(-i, " ".join("e" * rng.randint(1, 9) for _ in range(90)), "en", "made up", 0) for i in (2,)]
    kept = {r.doc_id for r in quality.keep_good(docs.unionByName(spark.createDataFrame(junk + same, docs.schema))).collect()}
    assert not any(k < 0 for k in kept)
    good = [r.doc_id for r in docs.join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id").where("quality = 1").collect()]
    assert len(kept.intersection(good)) > 0.9 * len(good)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality.keep_good(docs).collect() == []

import collections
import random

import numpy as np
import pytest

from pulsegrid.llm import suffix_repeats as sr


def by_force(texts, least):
    """What is left of each text, from a count of every string of `least` bytes."""
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + least] for d in data for i in range(len(d) - least + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - least + 1):
            if seen[d[i : i + least]] > 1:
                gone[i : i + least] = True
        out.append((bytes(np.frombuffer(d, np.uint8)[~gone]), int(gone.sum()), int((np.diff(np.r_[0, gone]) == 1).sum())))
    return out


def check(spark, texts, least=40, spread=16):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", sr.F.lit("own"))
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in sr.remove_repeats(docs, min_bytes=least, spread=spread).collect()}
    assert [found[i] for i in range(len(texts))] == by_force(texts, least)


@pytest.fixture(scope="module")
def mixed_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 5)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (12, 20, 40)]
    texts = [None, "", "a", "a" * 300, "ab" * 90, passages[2], passages[2], text(3000)]
    for _ in range(60):
        parts = [text(rng.randint(0, 12)), rng.choice(passages), text(rng.randint(0, 9)), rng.choice(passages)[rng.randint(0, 30) :]]
        texts.append(" ".join(parts))
    texts += [texts[20], texts[20][:50] + "X" + texts[20][51:]]
    return texts


def test_matches_a_count_of_all_strings(spark, mixed_texts):
    check(spark, mixed_texts)


def test_large_groups_are_halved(spark, mixed_texts, monkeypatch):
    monkeypatch.setattr(sr, "MAX_GROUP", 3)
    check(spark, mixed_texts)


def test_empty_table(spark):
    check(spark, [])


def test_repeated_starts():
    rng = np.random.default_rng(1)
    for size, alphabet in ((50, 2), (400, 3), (2000, 5)):
        text = rng.integers(0, alphabet, size)
        around = np.r_[text, text]
        for length in (1, 3, 6):
            strings = [tuple(around[i : i + length]) for i in range(size)]
            seen = collections.Counter(strings)
            assert sr.repeated_starts(text, length).tolist() == [seen[s] > 1 for s in strings]

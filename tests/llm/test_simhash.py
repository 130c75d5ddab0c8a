import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pulsegrid.llm import components, simhash


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints):
    """Smallest index that links of at most three bits reach."""
    found = list(range(len(prints)))
    while True:
        before = found[:]
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    found[i] = found[j] = min(found[i], found[j])
        if found == before:
            return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [[f"w{rng.randrange(500)}" for _ in range(120)] for _ in range(4)]
    out = [None, "", " \t\n", "One", "one two", "Éa b c\x1cd E", "a b c", "A  B\nC"]
    for words in base:
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("max_entry", [128, 1])
def test_matches_comparing_all_texts(spark, texts, max_entry):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, f string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs, max_entry=max_entry).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == slow_components(prints)


def test_missing_and_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "q r s t u")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect())
    assert rows == [(0, 0), (0, 7), (7, 7), (7, 7)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    order = np.random.default_rng(1).permutation(60).tolist()
    links = list(zip(order[:40], order[1:40])) + [(order[40], n) for n in order[41:]]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(order[:40], min(order[:40])), **dict.fromkeys(order[40:], min(order[40:]))}


def test_links_are_not_broadcast(spark):
    # Made-up fingerprints: all within three bits of each other, and few enough to be broadcast.
    prints = spark.createDataFrame([(1 << a | 1 << b,) for a in range(8) for b in range(a)], "f long")
    for links in (simhash.close_fingerprints(prints, max_entry=1), simhash._close(prints)):
        plan = links._jdf.queryExecution().executedPlan().toString()
        assert "Join" in plan and "BroadcastExchange" not in plan


def test_grouped_fingerprints_reach_all_tasks(spark):
    nodes = spark.range(1000).select(F.xxhash64("id").alias("f")).groupBy("f").agg(F.count("*").alias("n"))
    tasks = simhash.spread(nodes.select("f")).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))

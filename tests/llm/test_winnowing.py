import random
import re

import pytest

from pulsegrid.llm import winnowing

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_force(texts, items):
    out = []
    for text in texts:
        have, hit, found = words(text), set(), set()
        for key, item in items:
            want = words(item)
            size = min(10, len(want))
            windows = {tuple(want[i : i + size]) for i in range(len(want) - size + 1)} if want else set()
            for i in range(len(have) - size + 1):
                if tuple(have[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(key))
        out.append((len(have), len(hit), sorted(found)))
    return out


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(2)
    text = lambda n, most=4000: " ".join(f"w{rng.randrange(most)}" for _ in range(n))
    items = [(i, text(rng.randint(1, 45))) for i in range(30)]
    items += [(30, None), (31, ""), (32, "Only"), (33, items[3][1]), (34, "á é í ó ú à è ì ò ù"), (35, "a " * 30), (36, text(5))]
    texts = [None, "", "!?", "only this", "Á É", "á é-í, ó ú à è ì ò Ù", "á é-í, ó ú à è ì ò ù!", "a " * 50, "A\n" * 12]
    for _ in range(120):
        part = words(rng.choice(items)[1])
        start = rng.randrange(len(part) + 1)
        texts.append(" ".join([text(rng.randrange(15)), "; ".join(part[start : start + rng.randint(3, 40)]).upper(), text(rng.randrange(15))]))
    return texts, items


def test_matches_comparing_all_windows(spark, tables):
    texts, items = tables
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in winnowing.find_items(docs, bench).collect()}
    assert [found[i] for i in range(len(texts))] == by_force(texts, items)
    kept = {r.doc_id for r in winnowing.without_items(docs, bench).collect()}
    assert kept == {i for i, (_, hit, _) in enumerate(by_force(texts, items)) if not hit}


def test_empty_tables_and_missing_keys(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (1, "three")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "two")], "item_id long, text string")
    rows = sorted((r.n_hit, r["items"]) for r in winnowing.find_items(docs, items).collect())
    assert rows == [(0, []), (1, []), (1, [])]
    assert sorted(r.n_hit for r in winnowing.find_items(docs, items.limit(0)).collect()) == [0, 0, 0]
    assert winnowing.find_items(docs.limit(0), items).collect() == []

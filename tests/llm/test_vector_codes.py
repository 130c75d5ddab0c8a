import math
import os

import numpy as np
import pytest

from pulsegrid.llm import vector_codes


def slow(rows, parts, entries, rounds, scale):
    """The same codes from plain loops over whole tables."""
    whole = sorted((i, [math.floor(scale * float(c)) for c in x]) for i, x in rows)
    size = len(whole[0][1]) // parts
    codes, errors, books = {i: [] for i, _ in whole}, {i: 0 for i, _ in whole}, []
    for p in range(parts):
        cut = [(i, x[p * size : (p + 1) * size]) for i, x in whole]
        book = [x for _, x in cut[:entries]]
        apart = lambda x, e: sum((a - b) ** 2 for a, b in zip(x, e))
        near = lambda x: min(range(len(book)), key=lambda e: (apart(x, book[e]), e))
        for _ in range(rounds):
            groups = {}
            for _, x in cut:
                groups.setdefault(near(x), []).append(x)
            for e, members in groups.items():
                book[e] = [sum(c) // len(members) for c in zip(*members)]
        for i, x in cut:
            codes[i].append(near(x))
            errors[i] += apart(x, book[near(x)])
        books.append(book)
    return {i: (codes[i], errors[i]) for i in codes}, books


@pytest.mark.parametrize("scale, spread", [(1024, 1), (1 << 20, 100)])
def test_codes_match_plain_loops(spark, monkeypatch, scale, spread):
    monkeypatch.setattr(vector_codes, "BLOCK_PARTS", 7)
    rng = np.random.default_rng(3)
    vectors = np.vstack([rng.normal(size=(90, 6)) * spread, np.tile(rng.normal(size=6), (60, 1)), rng.integers(-1, 2, (50, 6))]).astype(np.float32)
    rows = [(i * 3, x.tolist()) for i, x in enumerate(vectors)]
    odd = [(1, None), (2, []), (4, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (5, [math.nan] * 6), (7, [math.inf] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, embedding array<float>, row string, part int").repartition(3)
    coded, books = vector_codes.compress(table, "row", parts=3, entries=12, rounds=3, scale=scale)
    expected, slow_books = slow(rows, 3, 12, 3, scale)
    assert [b.tolist() for b in books] == slow_books
    assert {r.id: (r.codes, r.error) for r in coded.collect()} == expected


def test_repeats_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<double>")
    coded, books = vector_codes.compress(table, parts=2)
    assert sorted((r.id, r.error) for r in coded.collect()) == [(1, 0), (1, 0), (2, 0)] and len(books[0]) == 3
    coded, books = vector_codes.compress(table.where("false"))
    assert coded.collect() == [] and books == []
    with pytest.raises(ValueError):
        vector_codes.compress(table, parts=4)


def test_curve_visits_neighbours():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = vector_codes.hilbert_keys(grid, 0, (1 << 21) - 1)
    steps = np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1)
    assert len(set(keys.tolist())) == 512 and (steps == 1).all()


def test_short_list_is_complete():
    rng = np.random.default_rng(4)
    for _ in range(200):
        entries, parts = rng.integers(-9, 10, (20, 3)), rng.integers(-3, 4, (6, 3)) + rng.integers(-9, 10, 3)
        best = vector_codes.squared_distances(parts, entries).argmin(axis=1)
        assert set(best) <= set(vector_codes.short_list(parts.min(axis=0), parts.max(axis=0), entries))


def test_odd_labels_are_summed_together(spark, odd):
    rows = vector_codes.embedding_codes(spark, odd).collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(os.path.join(odd, "embeddings.parquet")).collect()}
    totals = {}
    for r in rows:
        totals[labels[r.vec_id]] = totals.get(labels[r.vec_id], 0) + r.error
    assert rows and all(r.label_error == totals[labels[r.vec_id]] and len(r.code) == 8 for r in rows)

import numpy as np
import pytest

from pulsegrid.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, id string, v int"


def slow(rows, queries, k):
    """All distances, with the rules for odd rows."""
    good = {}
    for i, x, *_ in rows:
        if i is not None and x and all(c is not None and np.isfinite(c) for c in x) and any(x):
            good.setdefault(i, np.array(x, np.float32).astype(float))
    out = {}
    for q in queries:
        if q in good:
            near = sorted((float(np.sqrt(np.square(x - good[q]).sum())), i) for i, x in good.items() if i != q)
            out[q] = near[:k]
    return out


def answer(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


def rows_of(vectors):
    return [(i, None if x is None else [None if c is None else float(c) for c in x], "clash", 1) for i, x in vectors]


@pytest.mark.parametrize("shard_vectors", [8, 1 << 13])
def test_small_tables_are_exact(spark, shard_vectors):
    rng = np.random.default_rng(1)
    grid = [(i, x) for i, x in enumerate(rng.integers(-2, 3, (60, 3)))]  # many ties and copies
    same = [(i, (1, 2, 2)) for i in range(100, 130)]
    odd = [(200, None), (201, (0, 0, 0)), (202, (1, None, 2)), (203, (1, float("nan"), 2)), (204, (float("inf"), 1, 2)), (205, ()), (None, (1, 1, 1))]
    rows = rows_of(grid + same + odd) + rows_of(same[:3])
    table = spark.createDataFrame(rows, SCHEMA)
    found = answer(neighbours.nearest_neighbours(table, table.where("vec_id % 5 = 0"), 4, shard_vectors=shard_vectors))
    assert found == slow(rows, [i for i in range(0, 210, 5)], 4)


def test_fewer_rows_than_asked_for(spark):
    table = spark.createDataFrame(rows_of([(1, (1, 0)), (2, (0, 1)), (3, (1, 1))]), SCHEMA)
    assert answer(neighbours.nearest_neighbours(table, table.where("vec_id = 1"))) == {1: [(1.0, 3), (2**0.5, 2)]}
    assert neighbours.nearest_neighbours(table.where("false"), table.where("false")).collect() == []


def test_recall(spark):
    rng = np.random.default_rng(2)
    plain = rng.normal(size=(3000, 32))
    packed = plain[:1] + rng.normal(size=(1500, 32)) * 1e-3  # a third of all rows nearly alike
    rows = rows_of(enumerate(np.vstack([plain, packed]).astype(np.float32)))
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = answer(neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), shard_vectors=2000))
    true = slow(rows, range(0, 4500, 50), 10)
    hits = [len(set(found[q]) & set(near)) / 10 for q, near in true.items()]
    assert min(map(len, found.values())) == 10 and np.mean(hits) > 0.95, np.mean(hits)

"""Hard negatives: rows of other labels that score almost as high with an anchor as its positives do.

Scores are inner products of whole numbers. All rows are packed into R-trees of bounded
size: sorted by label and first component they are dealt to tasks, which tile them
coordinate by coordinate into leaves of near rows. The box around a node gives each
coordinate an interval, and the intervals' products with an anchor bound the scores
inside. A search takes the node with the highest bound first. It skips boxes that lie
outside the wanted scores, hold no wanted label or stay below the last row found.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.vectors import blocks_of, matrix, scaled, search_shards, usable
from pulsegrid.session import materialize

POSITIVES = 5
NEGATIVES = 10
SCALE = 256

# Scores of negatives, in percent of the positive's score.
LEAST_SHARE = 30
MOST_SHARE = 90

TREE_ROWS = 1 << 13
LEAF_ROWS = 128
BRANCHES = 8

# Products up to this size are exact as doubles, which are faster.
EXACT = 1 << 53


class Tree(NamedTuple):
    """Rows in the order of the leaves, and nodes, the top ones first.

    ``child`` holds each node's first and last child, or rows if it is a leaf.
    """

    ids: pa.Array
    ties: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    low: np.ndarray
    high: np.ndarray
    label_range: np.ndarray
    child: np.ndarray
    leaf: np.ndarray
    top: int


def tiles(keys: list[np.ndarray], slabs: int, rows: np.ndarray) -> list[np.ndarray]:
    """Leaves of the rows: sorted by one key after the other, and cut into slabs each time."""
    if len(rows) <= LEAF_ROWS:
        return [rows]
    pages = -(-len(rows) // LEAF_ROWS)
    order = rows[np.argsort(keys[0][rows], kind="stable")]
    # The last key cuts leaves.
    slabs = pages if len(keys) == 1 else min(slabs, pages)
    size = -(-pages // slabs) * LEAF_ROWS
    return [leaf for i in range(0, len(rows), size) for leaf in tiles(keys[1:] or keys, 2, order[i : i + size])]


def build_tree(ids: pa.Array, labels: np.ndarray, x: np.ndarray) -> Tree:
    """Pack rows: tiled by label, then by the components that spread most."""
    pages = len(x) // LEAF_ROWS + 1
    spread = np.argsort(-x.std(axis=0))[: max(1, math.ceil(math.log2(pages)))]
    leaves = tiles([labels, *x.T[spread]], min(pages, len(np.unique(labels))), np.arange(len(x)))
    order = np.concatenate(leaves)
    ids, labels, x = ids.take(pa.array(order)), labels[order], x[order]
    ends = np.cumsum([len(leaf) for leaf in leaves])
    spans = np.stack([np.r_[0, ends[:-1]], ends], axis=1)
    low, high = (f.reduceat(x, spans[:, 0]) for f in (np.minimum, np.maximum))
    ranges = np.stack([f.reduceat(labels, spans[:, 0]) for f in (np.minimum, np.maximum)], axis=1)
    levels = [(low, high, ranges, spans)]
    while len(low) > BRANCHES:
        starts = np.arange(0, len(low), BRANCHES)
        spans = np.stack([starts, np.minimum(starts + BRANCHES, len(low))], axis=1)
        low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
        ranges = np.stack([np.minimum.reduceat(ranges[:, 0], starts), np.maximum.reduceat(ranges[:, 1], starts)], axis=1)
        levels.insert(0, (low, high, ranges, spans))
    # Children stand behind all nodes of the levels above theirs.
    behind = np.cumsum([len(level[0]) for level in levels])
    child = np.concatenate([level[3] + (n if i + 1 < len(levels) else 0) for i, (level, n) in enumerate(zip(levels, behind))])
    leaf = np.arange(len(child)) >= len(child) - len(leaves)
    ties = np.empty(len(x), np.int64)
    ties[pc.sort_indices(ids).to_numpy()] = np.arange(len(x))
    return Tree(ids, ties, labels, x, *(np.concatenate([level[i] for level in levels]) for i in range(3)), child, leaf, len(levels[0][0]))


class Anchor:
    """Searches of one tree for one anchor. Scores of a leaf are computed once for all of them."""

    def __init__(self, tree: Tree, x: np.ndarray, upper: np.ndarray, lower: np.ndarray, allowed: Callable, nodes: np.ndarray):
        self.tree, self.x, self.upper, self.lower, self.allowed, self.nodes = tree, x, upper, lower, allowed, nodes
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def leaf(self, node: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the allowed rows in a leaf, and their numbers."""
        if node not in self.leaves:
            first, last = self.tree.child[node]
            rows = first + np.flatnonzero(self.allowed(slice(first, last)))
            self.leaves[node] = self.tree.x[rows] @ self.x, rows
        return self.leaves[node]

    def best(self, k: int, low: float = -math.inf, high: float = math.inf) -> list[tuple[float, int, int]]:
        """The first ``k`` allowed rows with scores from ``low`` to ``high``, as (negative score, tie, row)."""
        found: list[tuple[float, int, int]] = []
        queue: list[tuple[float, int]] = []

        def wait(first: int, last: int) -> None:
            for node in range(first, last):
                if self.nodes[node] and self.lower[node] <= high and self.upper[node] >= low:
                    heapq.heappush(queue, (-min(self.upper[node], high), node))

        wait(0, self.tree.top)
        while queue:
            bound, node = heapq.heappop(queue)
            last = -found[-1][0] if len(found) == k else low
            if -bound < last:
                break
            if not self.tree.leaf[node]:
                wait(*self.tree.child[node])
                continue
            scores, rows = self.leaf(node)
            at = np.flatnonzero((scores >= last) & (scores <= high))
            if len(at) > k:
                at = at[np.lexsort((self.tree.ties[rows[at]], -scores[at]))[:k]]
            if len(at):
                found = sorted(found + [(-s, t, r) for s, t, r in zip(scores[at].tolist(), self.tree.ties[rows[at]].tolist(), rows[at].tolist())])[:k]
        return found


def anchors_in(tree: Tree, own: pa.Array, labels: np.ndarray, x: np.ndarray, same_label: bool) -> Iterator[Anchor]:
    """A search for each anchor among the rows of its own label, or of all others, without the anchor itself."""
    exact = x.shape[1] * (int(np.abs(tree.x).max(initial=0)) + 1) * (int(np.abs(x).max(initial=0)) + 1) < EXACT
    kind = float if exact else np.int64
    tree = tree._replace(x=tree.x.astype(kind))
    x, low, high = x.astype(kind), tree.low.astype(kind), tree.high.astype(kind)
    up, down = np.maximum(x, 0), np.minimum(x, 0)
    upper, lower = up @ high.T + down @ low.T, up @ low.T + down @ high.T
    first, last = tree.label_range.T
    for i, (query, label) in enumerate(zip(own, labels)):
        if same_label:
            others = pc.not_equal(tree.ids, query).to_numpy(zero_copy_only=False)
            nodes = (first <= label) & (label <= last)
            yield Anchor(tree, x[i], upper[i], lower[i], lambda rows, label=label, others=others: (tree.labels[rows] == label) & others[rows], nodes)
        else:
            yield Anchor(tree, x[i], upper[i], lower[i], lambda rows, label=label: tree.labels[rows] != label, (first != label) | (last != label))


def build_trees(rows: DataFrame, tree_rows: int = TREE_ROWS) -> tuple[DataFrame, int]:
    """``(shard, data)``: all of ``(id, label, x)`` in trees of at most ``tree_rows`` rows; and the number of trees."""
    spark = rows.sparkSession
    tasks = rows.count() // tree_rows + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count, trees = [], 0, 0

        def tree() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting)
            data = build_tree(table["id"].combine_chunks(), table["label"].to_numpy(), matrix(table["x"], np.int64))
            place = (TaskContext.get().partitionId() << 32) + trees
            return pa.record_batch([pa.array([place]), pa.array([pickle.dumps(data)], pa.binary())], names=["place", "data"])

        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, tree_rows - count)
                waiting.append(part)
                count += part.num_rows
                batch = batch.slice(part.num_rows)
                if count == tree_rows:
                    yield tree()
                    waiting, count, trees = [], 0, trees + 1
        if count:
            yield tree()

    # Ids part equal rows, so that common ones go to many tasks.
    order = ["label", F.col("x")[0], "id"]
    dealt = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    trees = materialize(dealt.select("id", "label", "x").mapInArrow(run, "place long, data binary"), "score-trees")
    places = [r.place for r in trees.select("place").orderBy("place").collect()]
    numbers = spark.createDataFrame(list(enumerate(places)), "shard int, place long")
    return trees.join(F.broadcast(numbers), "place").select("shard", "data"), len(places)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
    key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = SCALE, tree_rows: int = TREE_ROWS,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for each of ``anchors``.

    A component x counts as floor(scale * x), and a row's score is its inner product
    with the anchor, which must fit a long. Higher scores come first, ties by smaller
    id. An anchor's positives are the first ``positives`` other rows of ``vectors`` with
    its label. Each positive has up to ``negatives`` rows of other labels: the first of
    those that score at least ``LEAST_SHARE`` and at most ``MOST_SHARE`` percent of what
    the positive scores. Positives without any give no rows.

    Labels are whole numbers. Rows with a null key or label, or a vector that is null,
    empty, of another length or holds null or non-finite numbers take no part. Rows that
    are equal in key, label and vector count once. Empty tables give no rows.
    """
    rows, asked = (
        usable(t, key, vector, label=F.col(label).cast("long")).where("label is not null").select("id", "label", scaled("v", scale).alias("x")).distinct()
        for t in (vectors, anchors)
    )
    rows, asked = materialize(rows, "scored-rows"), materialize(asked, "anchors")
    trees, shards = build_trees(rows, tree_rows)
    kind = rows.schema["id"].dataType.simpleString()
    if not shards:
        return rows.sparkSession.createDataFrame([], f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score long, negative_score long")

    def unpacked(table: pa.Table) -> tuple:
        return table["id"].combine_chunks(), table["label"].to_numpy(), matrix(table["x"], np.int64)

    def result(tree: Tree, own: pa.Array, found: list[tuple[int, float, float, int]]) -> pa.RecordBatch:
        anchor, positive, score, row = zip(*found) if found else ((),) * 4
        columns = [own.take(pa.array(anchor, pa.int64())), pa.array(map(int, positive), pa.int64()), tree.ids.take(pa.array(row, pa.int64())), pa.array(map(int, score), pa.int64())]
        return pa.record_batch(columns, names=["anchor_id", "positive_score", "id", "score"])

    def find_positives(tree: Tree, block: tuple) -> pa.RecordBatch:
        own, labels, x = block
        found = [(i, 0, -s, row) for i, search in enumerate(anchors_in(tree, own, labels, x, True)) for s, _, row in search.best(positives)]
        return result(tree, own, found)

    def find_negatives(tree: Tree, block: tuple) -> pa.RecordBatch:
        own, labels, x, scores = block
        found = []
        for i, search in enumerate(anchors_in(tree, own, labels, x, False)):
            for score in scores[i]:
                low, high = -(-LEAST_SHARE * score // 100), MOST_SHARE * score // 100
                if low <= high:
                    found.extend((i, score, -s, row) for s, _, row in search.best(negatives, low, high))
        return result(tree, own, found)

    schema = f"anchor_id {kind}, positive_score long, id {kind}, score long"

    def first(found: DataFrame, most: int, *group: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= most)

    blocks, count = blocks_of(asked, unpacked)
    near = first(search_shards(trees, shards, blocks, count, find_positives, schema), positives, "anchor_id")
    near = materialize(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    scored = asked.join(near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("scores")), "id")
    blocks, count = blocks_of(scored, lambda t: (*unpacked(t), t["scores"].to_pylist()))
    far = first(search_shards(trees, shards, blocks, count, find_negatives, schema), negatives, "anchor_id", "positive_score")
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

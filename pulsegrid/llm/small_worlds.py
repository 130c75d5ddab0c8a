"""A hierarchical navigable small-world graph over the vectors of one block, in flat arrays.

The vectors stand in an order in which level ``l`` holds the first ``n / LINKS ** l`` of
them, so a level is one array of neighbour numbers. Vectors are linked, and graphs
searched, for many vectors at once: each step opens the nearest unopened vectors
found so far for all of them.
"""

from __future__ import annotations

import numpy as np

# Neighbours of a vector on the upper levels (twice as many on the lowest), vectors
# that a search keeps in view, and how many of them it opens in one step.
LINKS = 16
VIEW = 64
OPENED = 4

# Vectors that are linked at once, and numbers that a step may gather.
BATCH = 512
GATHERED = 1 << 18

NONE = -1
FAR = np.float32(np.inf)


def level_sizes(n: int) -> list[int]:
    """Vectors on each level, the lowest first."""
    sizes = [n]
    while sizes[-1] > LINKS:
        sizes.append(sizes[-1] // LINKS)
    return sizes


def distances(vectors: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances of row i's vectors ``at[i]`` to ``to[i]``; far for missing ones."""
    found = np.empty(at.shape, np.float32)
    step = max(1, GATHERED // (at.shape[1] * vectors.shape[1] + 1))
    for i in range(0, len(at), step):
        apart = vectors[at[i : i + step]] - to[i : i + step, None]
        found[i : i + step] = np.einsum("ijk,ijk->ij", apart, apart)
    found[at == NONE] = FAR
    return found


def search(vectors: np.ndarray, links: np.ndarray, to: np.ndarray, entries: np.ndarray, view: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``view`` nearest vectors that a walk from ``entries`` finds for each row of ``to``, nearest first."""
    rows, n = len(to), len(links)
    # The last column takes the marks of missing neighbours.
    seen = np.zeros((rows, n + 1), bool)
    seen[np.arange(rows)[:, None], entries] = True
    found = np.full((rows, view), NONE, np.int32)
    near = np.full((rows, view), FAR)
    width = min(view, entries.shape[1])
    first = distances(vectors, entries, to)
    order = np.argsort(first, axis=1)[:, :width]
    found[:, :width], near[:, :width] = np.take_along_axis(entries, order, 1), np.take_along_axis(first, order, 1)
    opened = found == NONE
    active = np.arange(rows)
    while len(active):
        shut = ~opened[active]
        go = shut & (np.cumsum(shut, axis=1) <= OPENED)
        opened[active] |= go
        picked = np.where(go, found[active], NONE)
        picked = np.take_along_axis(picked, np.argsort(~go, axis=1, kind="stable")[:, :OPENED], 1)
        beside = np.where(picked[:, :, None] == NONE, NONE, links[picked]).reshape(len(active), -1)
        # Two opened vectors may share a neighbour: sorted, only its first place counts.
        beside.sort(axis=1)
        beside[:, 1:][beside[:, 1:] == beside[:, :-1]] = NONE
        beside[seen[active[:, None], beside]] = NONE
        seen[active[:, None], beside] = True
        seen[:, n] = False
        reached = distances(vectors, beside, to[active])
        both, far = np.hstack([found[active], beside]), np.hstack([near[active], reached])
        order = np.argsort(far, axis=1, kind="stable")[:, :view]
        marks = np.hstack([opened[active], beside == NONE])
        found[active], near[active] = np.take_along_axis(both, order, 1), np.take_along_axis(far, order, 1)
        opened[active] = np.take_along_axis(marks, order, 1)
        active = active[(~opened[active]).any(axis=1)]
    return found, near


def varied(vectors: np.ndarray, to: np.ndarray, around: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row's sorted candidates: first those nearer to the row's vector than to any chosen one, then the nearest others."""
    rows, width = around.shape
    if width <= most:
        return np.hstack([around, np.full((rows, most - width), NONE, np.int32)])
    out = np.full((rows, most), NONE, np.int32)
    step = max(1, GATHERED // (width * vectors.shape[1]))
    for i in range(0, rows, step):
        these, far = around[i : i + step], near[i : i + step]
        own = vectors[these] - to[i : i + step, None]
        inner = own @ own.transpose(0, 2, 1)
        norms = np.einsum("ijj->ij", inner)
        apart = norms[:, :, None] + norms[:, None, :] - 2 * inner
        chosen = np.zeros(these.shape, bool)
        closest = np.full(these.shape, FAR)
        for j in range(width):
            chosen[:, j] = (far[:, j] < closest[:, j]) & (these[:, j] != NONE)
            np.minimum(closest, np.where(chosen[:, j, None], apart[:, j], FAR), out=closest)
        order = np.argsort(np.where(these == NONE, 2, ~chosen), axis=1, kind="stable")[:, :most]
        out[i : i + step] = np.take_along_axis(these, order, 1)
    return out


def link_back(vectors: np.ndarray, links: np.ndarray, first: int, last: int) -> None:
    """Link the neighbours of the vectors from ``first`` to ``last`` to them in turn."""
    new, place = np.nonzero(links[first:last] != NONE)
    target, new = links[first + new, place], (new + first).astype(np.int32)
    order = np.argsort(target, kind="stable")
    target, new = target[order], new[order]
    nodes, starts, counts = np.unique(target, return_index=True, return_counts=True)
    have = np.count_nonzero(links[nodes] != NONE, axis=1)
    slot = np.arange(len(target)) - np.repeat(starts, counts)
    width = int((have + counts).max(initial=0))
    around = np.full((len(nodes), max(width, links.shape[1])), NONE, np.int32)
    around[:, : links.shape[1]] = links[nodes]
    row = np.repeat(np.arange(len(nodes)), counts)
    around[row, np.repeat(have, counts) + slot] = new
    around.sort(axis=1)
    around[:, 1:][around[:, 1:] == around[:, :-1]] = NONE
    full = np.count_nonzero(around != NONE, axis=1) > links.shape[1]
    fits = np.sort(around[~full], axis=1)[:, ::-1][:, : links.shape[1]]
    links[nodes[~full]] = fits
    if full.any():
        to = vectors[nodes[full]]
        far = distances(vectors, around[full], to)
        order = np.argsort(far, axis=1, kind="stable")
        links[nodes[full]] = varied(vectors, to, np.take_along_axis(around[full], order, 1), np.take_along_axis(far, order, 1), links.shape[1])


def entries_for(vectors: np.ndarray, upper: list[np.ndarray], to: np.ndarray) -> np.ndarray:
    """Where to enter the level below ``upper``: the vectors nearest to ``to`` on the levels above, from the top down."""
    found = np.zeros((len(to), 1), np.int32)
    for links in reversed(upper):
        found = search(vectors, links, to, found, LINKS // 2)[0]
        found = np.where(found == NONE, found[:, :1], found)[:, :1]
    return found


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbours of each vector on each level, the lowest level first."""
    levels = []
    for size in reversed(level_sizes(len(vectors))):
        links = np.full((size, 2 * LINKS if size == len(vectors) else LINKS), NONE, np.int32)
        done = 0
        while done < size:
            last = min(size, done + min(BATCH, max(done, LINKS)))
            to = vectors[done:last]
            # Those linked at the same time are candidates as well.
            around = np.tile(np.arange(done, last, dtype=np.int32), (last - done, 1))
            np.fill_diagonal(around, NONE)
            near = distances(vectors, around, to)
            if done:
                entries = entries_for(vectors, levels, to)
                # The entry itself may not be linked on this level yet.
                old = search(vectors, links[:done], to, np.where(entries < done, entries, 0), VIEW)
                around, near = np.hstack([old[0], around]), np.hstack([old[1], near])
            order = np.argsort(near, axis=1, kind="stable")[:, : max(VIEW, links.shape[1])]
            links[done:last] = varied(vectors, to, np.take_along_axis(around, order, 1), np.take_along_axis(near, order, 1), links.shape[1])
            link_back(vectors, links, done, last)
            done = last
        levels.insert(0, links)
    return levels


def nearest(vectors: np.ndarray, levels: list[np.ndarray], to: np.ndarray, view: int = VIEW) -> np.ndarray:
    """Numbers of the ``view`` nearest vectors found for each row of ``to``, nearest first; -1 where there are fewer."""
    return search(vectors, levels[0], to, entries_for(vectors, levels[1:], to), view)[0]

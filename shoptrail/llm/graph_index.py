"""A directed graph over vectors in which greedy walks find the nearest ones.

Vectors enter in batches that double in size.  A beam search over the graph so far
proposes a new vector's neighbours; pruning keeps the nearest and drops every other
one that is much nearer to a kept neighbour than to the vector, so edges lead in
different directions.  Each edge also gets its reverse, and lists that grow too long
are pruned again.  All searches of a batch advance together as array operations.

Nearness is the largest inner product.  With one more entry that brings all vectors to
the same length, that order is the order of distances, which pruning needs.
"""

from __future__ import annotations

import numpy as np

#: Edges a vector has at most, and how much nearer to a kept neighbour a dropped one may be.
DEGREE, RELAXED = 32, 1.2
BUILD_BEAM, SEARCH_BEAM = 64, 160
#: Searches that advance together, and nodes each of them opens at once.
TOGETHER, OPENED = 256, 4


def beam_search(vectors: np.ndarray, edges: np.ndarray, entry: np.ndarray, queries: np.ndarray, beam: int):
    """For each query, the ``beam`` nearest vectors that a walk finds, nearest first, and their inner products.

    ``edges`` has the neighbours of each vector, filled up with -1.  Missing results are -1.
    """
    found, near = [], []
    for start in range(0, len(queries), TOGETHER):
        some = queries[start:start + TOGETHER]
        count = len(some)
        each = np.arange(count)[:, None]
        seen = np.zeros((count, len(vectors) + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        seen[:, entry] = True
        ids = np.full((count, beam), -1, np.int32)
        score = np.full((count, beam), -np.inf, np.float32)
        closed = np.ones((count, beam), bool)
        entry = entry[:beam]
        ids[:, :len(entry)], score[:, :len(entry)] = entry, some @ vectors[entry].T
        closed[:, :len(entry)] = False
        while True:
            best = np.argpartition(np.where(closed, np.inf, -score), OPENED - 1, axis=1)[:, :OPENED]
            opened = ~closed[each, best]
            active = opened.any(axis=1)
            if not active.any():
                break
            closed[each, best] = True
            rows = np.flatnonzero(active)
            new = np.where(opened[rows, :, None], edges[ids[rows[:, None], best[rows]]], -1).reshape(len(rows), -1)
            new = np.where(seen[rows[:, None], new], -1, new)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            seen[rows[:, None], new] = True
            at, column = np.nonzero(new >= 0)
            value = np.full(new.shape, -np.inf, np.float32)
            value[at, column] = np.einsum("ij,ij->i", some[rows[at]], vectors[new[at, column]])
            all_ids = np.concatenate([ids[rows], new], axis=1)
            all_score = np.concatenate([score[rows], value], axis=1)
            all_closed = np.concatenate([closed[rows], new < 0], axis=1)
            keep = np.argpartition(-all_score, beam - 1, axis=1)[:, :beam]
            line = np.arange(len(rows))[:, None]
            ids[rows], score[rows], closed[rows] = all_ids[line, keep], all_score[line, keep], all_closed[line, keep]
        order = np.argsort(-score, axis=1, kind="stable")
        found.append(ids[each, order])
        near.append(score[each, order])
    if not found:
        return np.zeros((0, beam), np.int32), np.zeros((0, beam), np.float32)
    return np.concatenate(found), np.concatenate(near)


def prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` of each node's candidates (-1: none), the nearest first, in different directions."""
    at = points[candidates]
    own = ((at - points[nodes][:, None]) ** 2).sum(axis=2)
    own[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    length = np.einsum("ijk,ijk->ij", at, at)
    between = length[:, :, None] + length[:, None] - 2 * (at @ at.transpose(0, 2, 1))
    kept = np.full((len(nodes), DEGREE), -1, np.int32)
    line = np.arange(len(nodes))
    alive = own.copy()
    for k in range(DEGREE):
        best = alive.argmin(axis=1)
        open_ = np.isfinite(alive[line, best])
        if not open_.any():
            break
        kept[open_, k] = candidates[line, best][open_]
        alive[line, best] = np.inf
        alive[RELAXED ** 2 * between[line, best] <= own] = np.inf
    return kept


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The edges of a graph over ``vectors`` (distinct, single precision) and the nodes where walks begin."""
    count = len(vectors)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack([vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))])
    edges = np.full((count, DEGREE), -1, np.int32)
    order = np.random.default_rng(count).permutation(count).astype(np.int32)
    entry = order[:8]
    edges[entry, :len(entry)] = entry
    done = len(entry)
    while done < count:
        new = order[done:done + max(8, min(done, 1024))]
        candidates, _ = beam_search(vectors, edges, entry, vectors[new], min(BUILD_BEAM, max(8, done)))
        for a in range(0, len(new), TOGETHER):
            edges[new[a:a + TOGETHER]] = prune(points, new[a:a + TOGETHER], candidates[a:a + TOGETHER])
        _add_reverse(points, edges, new)
        done += len(new)
    return edges, entry


def _add_reverse(points: np.ndarray, edges: np.ndarray, new: np.ndarray) -> None:
    """Lead from the neighbours of ``new`` back to them."""
    sources = np.repeat(new, DEGREE)
    targets = edges[new].ravel()
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    while len(targets):  # a node takes up to DEGREE new edges a turn
        first = np.flatnonzero(np.append(True, targets[1:] != targets[:-1]))
        turn = np.arange(len(targets)) - np.repeat(first, np.diff(np.append(first, len(targets))))
        now = turn < DEGREE
        nodes = targets[first]
        offered = np.full((len(nodes), 2 * DEGREE), -1, np.int32)
        offered[:, :DEGREE] = edges[nodes]
        offered[np.searchsorted(nodes, targets[now]), DEGREE + turn[now]] = sources[now]
        room = (offered >= 0).sum(axis=1) <= DEGREE
        edges[nodes[room]] = -np.sort(-offered[room], axis=1)[:, :DEGREE]
        full, offered = nodes[~room], offered[~room]
        for a in range(0, len(full), TOGETHER):
            edges[full[a:a + TOGETHER]] = prune(points, full[a:a + TOGETHER], offered[a:a + TOGETHER])
        sources, targets = sources[~now], targets[~now]

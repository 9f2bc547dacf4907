"""A navigable graph over unit vectors: each keeps near neighbours that lie in different directions.

Vectors are added in batches.  A greedy search from the entry proposes
neighbours; pruning takes the nearest and drops those that are much nearer to
it than to the vector itself.  All searches of a batch advance together.
"""

from __future__ import annotations

import numpy as np

DEGREE, BEAM, RELAXED = 24, 48, 1.2


def distances(vectors: np.ndarray, ids: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances of each row's vectors to that row's point; missing ones (-1) are infinitely far."""
    return np.where(ids >= 0, 2 - 2 * np.einsum("bcd,bd->bc", vectors[ids], to), np.inf)


def beam_search(vectors: np.ndarray, graph: np.ndarray, entries: np.ndarray, to: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes found to each row of `to`, nearest first, and their distances."""
    rows = np.arange(len(to))
    seen = np.zeros((len(to), len(vectors) + 1), bool)
    seen[:, -1] = True  # a missing neighbour, -1
    ids = np.full((len(to), beam), -1)
    ids[:, : len(entries)] = entries[:beam]
    seen[:, entries] = True
    far = distances(vectors, ids, to)
    done = ids < 0
    while len(rows):
        nearest = np.where(done[rows], np.inf, far[rows]).argmin(axis=1)
        more = ~done[rows, nearest]
        rows, nearest = rows[more], nearest[more]
        if not len(rows):
            break
        done[rows, nearest] = True
        new = graph[ids[rows, nearest]]
        new = np.where(seen[rows[:, None], new], -1, new)
        seen[rows[:, None], new] = True
        every = np.concatenate((far[rows], distances(vectors, new, to[rows])), axis=1)
        best = np.argsort(every, axis=1, kind="stable")[:, :beam]
        far[rows] = np.take_along_axis(every, best, axis=1)
        ids[rows] = np.take_along_axis(np.concatenate((ids[rows], new), axis=1), best, axis=1)
        done[rows] = np.take_along_axis(np.concatenate((done[rows], new < 0), axis=1), best, axis=1)
    return ids, far


def pruned(vectors: np.ndarray, points: np.ndarray, ids: np.ndarray, degree: int = DEGREE, relaxed: float = RELAXED) -> np.ndarray:
    """For each point, up to `degree` of its candidates: nearest first, without those that a chosen one stands in for."""
    ids = np.where(ids == points[:, None], -1, ids)
    far = distances(vectors, ids, vectors[points])
    order = np.argsort(far, axis=1, kind="stable")
    ids, far = np.take_along_axis(ids, order, axis=1), np.take_along_axis(far, order, axis=1)
    left, rows, out = ids >= 0, np.arange(len(points)), np.full((len(points), degree), -1)
    for k in range(degree):
        first = left.argmax(axis=1)
        live = left[rows, first]
        if not live.any():
            break
        chosen = np.where(live, ids[rows, first], -1)
        out[:, k] = chosen
        left &= ~((relaxed**2 * distances(vectors, ids, vectors[chosen]) <= far) & live[:, None])
        left[rows, first] = False
    return out


def build(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, batch: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours of every vector (-1: none) and the entries of a search."""
    count = len(vectors)
    rng = np.random.default_rng(count)
    middle = int((vectors @ vectors.mean(axis=0)).argmax())
    entries = np.unique(np.append(rng.choice(count, min(count, 8), replace=False), middle))
    graph = rng.integers(0, count, (count, degree))
    for relaxed in (1.0, RELAXED):
        order = rng.permutation(count)
        for first in range(0, count, batch):
            points = order[first : first + batch]
            found, _ = beam_search(vectors, graph, entries, vectors[points], beam)
            graph[points] = pruned(vectors, points, np.concatenate((found, _fresh(graph[points], found)), axis=1), degree, relaxed)
            _link_back(vectors, graph, points, degree, relaxed)
    return graph, entries


def _fresh(ids: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The ids without repeats and without those already known in their row."""
    ids = np.sort(ids, axis=1)
    repeat = np.concatenate((np.zeros((len(ids), 1), bool), ids[:, 1:] == ids[:, :-1]), axis=1)
    return np.where(repeat | (ids[:, :, None] == known[:, None, :]).any(axis=2), -1, ids)


def _link_back(vectors: np.ndarray, graph: np.ndarray, points: np.ndarray, degree: int, relaxed: float) -> None:
    """Let the neighbours of new points know them; where that is too many, prune."""
    source, to = np.repeat(points, degree), graph[points].ravel()
    by = np.argsort(to, kind="stable")
    source, to = source[by][to[by] >= 0], to[by][to[by] >= 0]
    if not len(to):
        return
    target, first, counts = np.unique(to, return_index=True, return_counts=True)
    wide = np.full((len(target), counts.max()), -1)
    wide[np.repeat(np.arange(len(target)), counts), np.arange(len(to)) - np.repeat(first, counts)] = source
    for part in range(0, len(target), 512):
        own, new = target[part : part + 512], wide[part : part + 512]
        graph[own] = pruned(vectors, own, np.concatenate((graph[own], _fresh(new, graph[own])), axis=1), degree, relaxed)

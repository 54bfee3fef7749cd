"""Hierarchical navigable small-world graphs over unit vectors, built and searched in batches with numpy.

Nodes are in random order. Layer 0 links all of them, and each higher layer
only the first of the layer below, by a factor of `SHRINK` fewer. A search walks
down from the top and keeps a beam of the nearest nodes found so far.
"""

from __future__ import annotations

import numpy as np

SHRINK = 16
#: Links that a new node makes and that a node can hold.
NEW_LINKS, MAX_LINKS = 12, 24
#: Nodes considered when links are chosen.
CHOICE = 32
#: Nodes that are compared with each other directly: the first ones of a layer, and those inserted together.
FIRST, TOGETHER = 64, 1024


def _dots(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Cosine of each query with its row of `ids`; -2 where the id is negative."""
    return np.where(ids >= 0, np.matmul(vectors[ids], queries[:, :, None])[:, :, 0], np.float32(-2))


def _best(ids: np.ndarray, near: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-near, axis=1, kind="stable")[:, :n]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


class SmallWorld:
    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        """`vectors` are unit vectors (float32). Without given `layers` the graph is built."""
        self.vectors = vectors
        if layers is not None:
            self.layers = layers
            return
        sizes = [len(vectors)]
        while sizes[-1] > FIRST * SHRINK:
            sizes.append(sizes[-1] // SHRINK)
        self.layers = [np.full((size, MAX_LINKS), -1, np.int32) for size in sizes]
        for layer in reversed(range(len(sizes))):
            begin = 0
            while begin < sizes[layer]:
                end = min(sizes[layer], begin + min(TOGETHER, max(FIRST, begin)))
                self._insert(layer, begin, end)
                begin = end

    def _insert(self, layer: int, begin: int, end: int) -> None:
        new = self.vectors[begin:end]
        among = new @ new.T
        np.fill_diagonal(among, -2)
        most = min(CHOICE, end - begin)
        ids = np.argpartition(-among, most - 1, axis=1)[:, :most]
        near = np.take_along_axis(among, ids, 1)
        ids = np.where(near > -2, ids + begin, -1)
        if begin:
            found, found_near = self.beam(new, self._entries(new, layer, begin), CHOICE, layer)
            ids, near = np.concatenate([ids, found], 1), np.concatenate([near, found_near], 1)
        chosen = self._choose(*_best(ids, near, CHOICE), NEW_LINKS)
        links = self.layers[layer]
        links[begin:end, :NEW_LINKS] = chosen
        # The nodes linked to hold a link back; those with too many choose again.
        sources, column = np.nonzero(chosen >= 0)
        targets = chosen[sources, column]
        order = np.argsort(targets, kind="stable")
        targets, sources = targets[order], sources[order] + begin
        touched, first, counts = np.unique(targets, return_index=True, return_counts=True)
        for at in range(0, len(touched), TOGETHER):
            nodes, n = touched[at : at + TOGETHER], counts[at : at + TOGETHER]
            back = np.full((len(nodes), n.max()), -1, np.int64)
            row = np.repeat(np.arange(len(nodes)), n)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            back[row, nth] = sources[np.repeat(first[at : at + TOGETHER], n) + nth]
            back[(back[:, :, None] == links[nodes][:, None, :]).any(2)] = -1
            every = np.concatenate([links[nodes], back], 1)
            links[nodes] = self._choose(*_best(every, _dots(self.vectors, every, self.vectors[nodes]), CHOICE + MAX_LINKS), MAX_LINKS)

    def _choose(self, ids: np.ndarray, near: np.ndarray, n: int) -> np.ndarray:
        """Up to `n` of the candidates (nearest first): those nearer to the node than to a chosen one, then the nearest others."""
        points = self.vectors[ids]
        between = np.matmul(points, points.transpose(0, 2, 1))
        chosen = np.zeros(ids.shape, bool)
        for c in range(ids.shape[1]):
            blocked = (chosen[:, :c] & (between[:, c, :c] > near[:, c : c + 1])).any(1)
            chosen[:, c] = (ids[:, c] >= 0) & ~blocked
        rank = np.where(ids < 0, 2, np.where(chosen, 0, 1))
        rank[:, :2] -= 3 * (ids[:, :2] >= 0)
        order = np.argsort(rank, axis=1, kind="stable")[:, :n]
        picked = np.full((len(ids), n), -1, np.int64)
        picked[:, : order.shape[1]] = np.take_along_axis(ids, order, 1)
        return picked

    def _entries(self, queries: np.ndarray, layer: int, inserted: int) -> np.ndarray:
        """Nodes from which to search `layer`, of which the first `inserted` nodes are linked."""
        ids = np.zeros((len(queries), 1), np.int64)
        for upper in range(len(self.layers) - 1, layer, -1):
            ids, _ = self.beam(queries, ids, 4, upper)
        ids = np.where(ids < inserted, ids, -1)
        # Node 0 is in every layer.
        return np.concatenate([ids, np.where((ids == 0).any(1), -1, 0)[:, None]], 1)

    def beam(self, queries: np.ndarray, entries: np.ndarray, width: int, layer: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The `width` nodes nearest to each query that a walk from `entries` finds, nearest first (-1: none), with their cosines."""
        links = self.layers[layer]
        ids = np.full((len(queries), max(width, entries.shape[1])), -1, np.int64)
        ids[:, : entries.shape[1]] = entries
        ids, near = _best(ids, _dots(self.vectors, ids, queries), width)
        walked = ids < 0
        active = np.arange(len(queries))
        while len(active := active[~walked[active].all(1)]):
            beam, old = ids[active], walked[active]
            nearest = np.argmin(old, axis=1)
            old[np.arange(len(active)), nearest] = True
            step = links[beam[np.arange(len(active)), nearest]]
            step = np.where((step[:, :, None] == beam[:, None, :]).any(2), -1, step)
            every = np.concatenate([beam, step], 1)
            near_all = np.concatenate([near[active], _dots(self.vectors, step, queries[active])], 1)
            order = np.argsort(-near_all, axis=1, kind="stable")[:, :width]
            ids[active], near[active] = np.take_along_axis(every, order, 1), np.take_along_axis(near_all, order, 1)
            walked[active] = np.take_along_axis(np.concatenate([old, step < 0], 1), order, 1)
        return ids, near

    def search(self, queries: np.ndarray, width: int, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """`beam` on all nodes. Queries that are nodes themselves (`own`) start among their own links too."""
        entries = self._entries(queries, 0, len(self.vectors))
        if own is not None:
            links = self.layers[0][own]
            entries = np.concatenate([np.where((links[:, :, None] == entries[:, None, :]).any(2), -1, links), entries], 1)
        return self.beam(queries, entries, width)

    def within(self, query: np.ndarray, start: np.ndarray, least: float) -> np.ndarray:
        """All nodes with a cosine of at least `least` that links of any layer among them reach from `start`."""
        seen = np.zeros(len(self.vectors), bool)
        seen[start] = True
        found, edge = [start], start
        while len(edge):
            around = np.unique(np.concatenate([links[edge[edge < len(links)]].ravel() for links in self.layers]))
            around = around[(around >= 0) & ~seen[around]]
            seen[around] = True
            edge = around[self.vectors[around] @ query >= least]
            found.append(edge)
        return np.concatenate(found)

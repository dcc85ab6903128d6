"""Hierarchical navigable small-world graph over unit vectors, built and searched in batches.

Layers thin out by a factor of 16. A search starts from all members of the top layer and
walks down; vectors that no other links to are starts as well. On each layer it keeps the best `beam` vectors found and looks at their
neighbours until none is new. Many queries take each step together.
"""

from __future__ import annotations

import numpy as np

LINKS = 24
BUILD_BEAM = 48
STEP = 4
BATCH = 512
VISITED_CELLS = 1 << 26


class SmallWorld:
    def __init__(self, vectors: np.ndarray, seed: int = 3):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        level = (np.random.default_rng(seed).exponential(size=len(vectors)) / np.log(16)).astype(int)
        order = np.argsort(-level, kind="stable")
        top = max((h for h in range(level.max(initial=0) + 1) if (level >= h).sum() > 16), default=0)
        self.top = order[: (level >= top).sum()][:1024]
        self.layers: list[np.ndarray] = []
        for height in range(top, -1, -1):
            self.layers.append(np.full((len(vectors), LINKS), -1, np.int32))
            members, done = order[: (level >= height).sum()], 0
            while done < len(members):
                size = min(BATCH, max(64, done))
                self.insert(members[done : done + size], done > 0)
                done += size
        unlinked = np.setdiff1d(np.arange(len(vectors)), self.layers[-1])
        self.top = np.union1d(self.top, unlinked)

    def insert(self, batch: np.ndarray, searchable: bool) -> None:
        """Link a batch to the nearest vectors already in the lowest layer and among its own."""
        near = self.vectors[batch] @ self.vectors[batch].T
        np.fill_diagonal(near, -np.inf)
        ids = np.broadcast_to(batch, near.shape)
        ids = np.where(np.isfinite(near), ids, -1)
        if searchable:
            found, sims = self.search(self.vectors[batch], BUILD_BEAM)
            ids, near = np.hstack([found, ids]), np.hstack([sims, near])
        ids, near = best(ids, near, BUILD_BEAM)
        chosen = self.spread(ids, near)
        self.layers[-1][batch] = chosen
        self.link_back(np.repeat(batch, LINKS), chosen.ravel())

    def spread(self, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Up to LINKS of the candidates (best first), those not closer to a chosen one before the rest."""
        own = self.vectors[ids]
        between = own @ own.transpose(0, 2, 1)
        keep = np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            keep[:, j] = (ids[:, j] >= 0) & ~((between[:, j, :j] > near[:, j, None]) & keep[:, :j]).any(1)
        order = np.argsort(np.where(ids < 0, 2, ~keep), axis=1, kind="stable")[:, :LINKS]
        out = np.full((len(ids), LINKS), -1, np.int32)
        out[:, : order.shape[1]] = np.take_along_axis(ids, order, 1)
        return out

    def link_back(self, sources: np.ndarray, targets: np.ndarray) -> None:
        """Add the links from targets to sources; a full vector chooses anew."""
        links = self.layers[-1]
        real = targets >= 0
        sources, targets = sources[real], targets[real]
        sims = np.einsum("nd,nd->n", self.vectors[sources], self.vectors[targets])
        order = np.lexsort((-sims, targets))
        sources, targets = sources[order], targets[order]
        nodes, first, count = np.unique(targets, return_index=True, return_counts=True)
        rank = np.arange(len(targets)) - np.repeat(first, count)
        new = np.full((len(nodes), LINKS), -1)
        fits = rank < LINKS
        new[np.repeat(np.arange(len(nodes)), count)[fits], rank[fits]] = sources[fits]
        new[(new[:, :, None] == links[nodes][:, None, :]).any(2)] = -1
        for i in range(0, len(nodes), BATCH):
            part = nodes[i : i + BATCH]
            ids = np.hstack([links[part], new[i : i + BATCH]])
            near = np.where(ids >= 0, np.einsum("nmd,nd->nm", self.vectors[ids], self.vectors[part]), -np.inf)
            links[part] = self.spread(*best(ids, near, 2 * LINKS))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best `beam` vectors found for each query, with cosines; -1 where there are fewer."""
        size = max(1, min(BATCH, VISITED_CELLS // max(1, len(self.vectors))))
        parts = [self.walk(np.asarray(queries[i : i + size], np.float32), beam) for i in range(0, len(queries), size)]
        return np.vstack([p[0] for p in parts]), np.vstack([p[1] for p in parts])

    def walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        near = queries @ self.vectors[self.top].T
        ids, near = best(np.broadcast_to(self.top, near.shape), near, STEP)
        for links in self.layers[:-1]:
            ids, near = self.walk_layer(links, queries, ids, near, 2 * STEP)
        return self.walk_layer(self.layers[-1], queries, ids, near, beam)

    def walk_layer(self, links: np.ndarray, queries: np.ndarray, ids: np.ndarray, near: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n, rows = len(queries), np.arange(len(queries))
        seen = np.zeros((n, len(self.vectors) + 1), bool)
        seen[:, -1] = True
        seen[rows[:, None], ids] = True
        ids, near = best(ids, near, beam)
        closed = ids < 0
        while len(rows := np.flatnonzero(~closed.all(1))):
            pick = np.argsort(closed[rows], axis=1, kind="stable")[:, :STEP]
            picked = np.where(np.take_along_axis(closed[rows], pick, 1), -1, np.take_along_axis(ids[rows], pick, 1))
            closed[rows[:, None], pick] = True
            next_ids = np.where(picked[:, :, None] >= 0, links[picked], -1).reshape(len(rows), -1)
            next_ids.sort(axis=1)
            next_ids[:, 1:][next_ids[:, 1:] == next_ids[:, :-1]] = -1
            next_ids[seen[rows[:, None], next_ids]] = -1
            seen[rows[:, None], next_ids] = True
            sims = np.where(next_ids >= 0, np.einsum("nmd,nd->nm", self.vectors[next_ids], queries[rows]), -np.inf)
            all_ids, all_near = np.hstack([ids[rows], next_ids]), np.hstack([near[rows], sims])
            order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            ids[rows], near[rows] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_near, order, 1)
            closed[rows] = np.take_along_axis(np.hstack([closed[rows], next_ids < 0]), order, 1)
        return ids, near


def best(ids: np.ndarray, near: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The `size` candidates with the highest cosine per row, best first, filled up with -1."""
    near = np.where(ids >= 0, near, -np.inf)
    order = np.argsort(-near, axis=1, kind="stable")[:, :size]
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    short = ((0, 0), (0, size - ids.shape[1]))
    return np.pad(ids, short, constant_values=-1), np.pad(near, short, constant_values=-np.inf)

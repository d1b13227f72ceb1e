"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once."""

from __future__ import annotations

import numpy as np

LINKS = 16  # on upper layers; twice as many on the lowest


def search_layer(vectors, links, queries, entries, beam: int):
    """Best-first search from ``entries`` (one row of node numbers, -1 for none, per query).

    Returns node numbers and similarities of the ``beam`` best nodes met, best first, -1 where none.
    """
    q, n = len(queries), len(links)
    expand = max(1, beam // 8)  # nodes whose links are followed at a time
    ids = np.full((q, beam + entries.shape[1]), -1)
    ids[:, beam:] = entries
    sims = np.where(ids >= 0, np.einsum("qed,qd->qe", vectors[ids], queries), -np.inf)
    seen = np.zeros((q, n + 1), bool)  # the last column stands for "no node"
    seen[:, n] = True
    np.put_along_axis(seen, np.where(ids >= 0, ids, n), True, 1)
    order = np.argsort(-sims, axis=1)[:, :beam]
    ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
    open_ = ids >= 0
    active = np.arange(q)
    while True:
        active = active[open_[active].any(axis=1)]
        if not len(active):
            return ids, sims
        ranked = np.argsort(~open_[active], axis=1, kind="stable")[:, :expand]  # the beam is sorted: its first open nodes
        chosen = np.where(np.take_along_axis(open_[active], ranked, 1), np.take_along_axis(ids[active], ranked, 1), -1)
        open_[active[:, None], ranked] = False
        near = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(active), -1)
        near = np.sort(np.where(near < 0, n, near), axis=1)
        new = ~seen[active[:, None], near]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[active[:, None], near] = True
        width = int(new.sum(axis=1).max())
        if not width:
            continue
        pick = np.argsort(~new, axis=1, kind="stable")[:, :width]
        new, near = np.take_along_axis(new, pick, 1), np.take_along_axis(near, pick, 1)
        near = np.where(new, near, -1)
        found = np.where(new, np.matmul(vectors[near], queries[active][:, :, None])[:, :, 0], -np.inf)
        all_sims = np.concatenate([sims[active], found], axis=1)
        order = np.argsort(-all_sims, axis=1, kind="stable")[:, :beam]
        sims[active] = np.take_along_axis(all_sims, order, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], near], axis=1), order, 1)
        open_[active] = np.take_along_axis(np.concatenate([open_[active], new], axis=1), order, 1)


def choose_links(vectors, ids, sims, limit: int) -> np.ndarray:
    """Up to ``limit`` of each row's candidates: first those nearer to the node than to one already
    chosen, which keeps ways out of dense groups, then the nearest of the rest."""
    order = np.argsort(-sims, axis=1)
    ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
    cand = vectors[ids]
    between = np.matmul(cand, cand.transpose(0, 2, 1))
    to_chosen = np.full(ids.shape, -np.inf, np.float32)
    chosen, count = np.zeros(ids.shape, bool), np.zeros(len(ids), int)
    for c in range(ids.shape[1]):
        take = (ids[:, c] >= 0) & (sims[:, c] > to_chosen[:, c]) & (count < limit)
        chosen[:, c] = take
        count += take
        to_chosen = np.where(take[:, None], np.maximum(to_chosen, between[:, c]), to_chosen)
    rank = np.argsort(np.where(ids < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :limit]
    out = np.full((len(ids), limit), -1)
    out[:, : rank.shape[1]] = np.take_along_axis(ids, rank, 1)
    return out


class SmallWorld:
    """``vectors`` (float32, unit length) in their own order; ``layers`` of links from the top down."""

    def __init__(self, vectors: np.ndarray, beam: int = 48, seed: int = 3):
        n = len(vectors)
        levels = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
        self.order = np.argsort(-levels, kind="stable")  # nodes of upper layers come first in all lower ones
        self.vectors = np.ascontiguousarray(vectors[self.order], np.float32)
        self.layers: list[np.ndarray] = []
        for level in range(levels.max() if n else -1, -1, -1):
            self.layers.append(self._build(int((levels >= level).sum()), 2 * LINKS if level == 0 else LINKS, beam))

    def _build(self, n: int, limit: int, beam: int) -> np.ndarray:
        links = np.full((n, limit), -1)
        at = 0
        while at < n:
            end = min(n, at + min(512, max(128, at)))
            batch = self.vectors[at:end]
            among = batch @ batch.T
            np.fill_diagonal(among, -np.inf)
            top = np.argsort(-among, axis=1)[:, : min(beam, end - at)]
            sims, ids = np.take_along_axis(among, top, 1), top + at
            ids = np.where(np.isfinite(sims), ids, -1)
            if at:
                old, old_sims = search_layer(self.vectors, links[:at], batch, self._entries(batch, at), beam)
                ids, sims = np.concatenate([ids, old], axis=1), np.concatenate([sims, old_sims], axis=1)
                best = np.argsort(-sims, axis=1)[:, :beam]
                ids, sims = np.take_along_axis(ids, best, 1), np.take_along_axis(sims, best, 1)
            links[at:end] = choose_links(self.vectors, ids, sims, limit)
            self._link_back(links, at, end)
            at = end
        return links

    def _entries(self, queries: np.ndarray, below: int) -> np.ndarray:
        """Where to enter the layer under the finished ones."""
        entries = np.zeros((len(queries), 1), int)
        for links in self.layers:
            entries = search_layer(self.vectors, links, queries, entries, 4)[0]
        return np.where(entries < below, entries, -1) if self.layers else entries

    def _link_back(self, links: np.ndarray, at: int, end: int) -> None:
        """Links from the new nodes' neighbours to them, keeping the best of each neighbour."""
        limit = links.shape[1]
        source = np.repeat(np.arange(at, end), limit)
        target = links[at:end].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        for start in range(0, len(nodes), 1024):
            part = slice(start, start + 1024)
            added = np.full((len(nodes[part]), min(int(count[part].max()), limit)), -1)
            low, high = first[part][0], first[part][-1] + count[part][-1]
            fits = place[low:high] < added.shape[1]
            row = np.repeat(np.arange(len(added)), count[part])
            added[row[fits], place[low:high][fits]] = source[low:high][fits]
            old = links[nodes[part]]
            added = np.where((added[:, :, None] == old[:, None, :]).any(axis=2), -1, added)
            ids = np.concatenate([old, added], axis=1)
            sims = np.matmul(self.vectors[ids], self.vectors[nodes[part]][:, :, None])[:, :, 0]
            links[nodes[part]] = choose_links(self.vectors, ids, np.where(ids >= 0, sims, -np.inf), limit)

    def within(self, queries: np.ndarray, least: float, beam: int) -> list[np.ndarray]:
        """For each query the nodes of similarity ``least`` or more. A beam that holds nothing else is widened."""
        found: list[np.ndarray] = [np.empty(0, int)] * len(queries)
        todo = np.arange(len(queries))
        while len(todo):
            more = []
            size = max(16, (64 << 20) // max(1, len(self.vectors) + 40 * beam * self.vectors.shape[1] // 16))
            for at in range(0, len(todo), min(512, size)):
                part = todo[at : at + min(512, size)]
                entries = np.zeros((len(part), 1), int)
                for links in self.layers[:-1]:
                    entries = search_layer(self.vectors, links, queries[part], entries, 4)[0]
                ids, sims = search_layer(self.vectors, self.layers[-1], queries[part], entries, beam)
                full = (sims[:, -1] >= least) & (beam < len(self.vectors))
                more.append(part[full])
                for i in np.flatnonzero(~full):
                    found[part[i]] = self.order[ids[i][sims[i] >= least]]
            todo = np.concatenate(more)
            beam = min(4 * beam, len(self.vectors))
        return found

"""Exact nearest entries of a codebook, with most distances ruled out by fixed pivots.

The distances of every vector to a few pivots are computed once. By the triangle inequality, a vector
and an entry are at least as far apart as their distances to any pivot differ.
"""

from __future__ import annotations

import numpy as np

# Entries tried first for each vector, by ascending lower bound.
TRIED_FIRST = 4


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors, row by row."""
    difference = a - b
    return np.einsum("...i,...i->...", difference, difference)


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` entries that lie far from each other: each next one has the largest distance sum."""
    chosen = [0]
    total = np.zeros(len(entries))
    while len(chosen) < min(count, len(entries)):
        total += np.sqrt(squared_distances(entries, entries[chosen[-1]]))
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return entries[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector to every pivot."""
    return np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], axis=1).astype(np.float64))


def nearest_entries(vectors: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each vector's nearest entry, equal ones by index, and the squared distance."""
    entry_pivots = pivot_distances(entries, pivots)
    bound = np.zeros((len(vectors), len(entries)))
    for own, theirs in zip(to_pivots.T, entry_pivots.T):
        np.maximum(bound, np.abs(own[:, None] - theirs), out=bound)
    # Square roots are rounded: a bound may be too large by a tiny part of the distances.
    bound -= 1e-12 * max(to_pivots.max(initial=0), entry_pivots.max(initial=0))
    first = min(TRIED_FIRST, len(entries))
    tried = np.argpartition(bound, first - 1, axis=1)[:, :first]
    best = squared_distances(vectors[:, None], entries[tried]).min(axis=1)
    # Whatever may be as near as the best one so far is evaluated exactly.
    rows, columns = np.nonzero(bound <= np.sqrt(best)[:, None] * (1 + 1e-12))
    exact = squared_distances(vectors.take(rows, axis=0), entries.take(columns, axis=0))
    starts = np.searchsorted(rows, np.arange(len(vectors)))
    error = np.minimum.reduceat(exact, starts) if len(vectors) else exact
    hit = np.flatnonzero(exact == error[rows])
    index = columns[hit[np.searchsorted(rows[hit], np.arange(len(vectors)))]]
    return index, error

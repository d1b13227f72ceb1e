"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_rng = np.random.default_rng(11)
_BYTES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)])) for b in (_BASE, _INVERSE))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    hashes: np.ndarray  # of each word
    first: np.ndarray  # number of words before each text, and of all
    starts: np.ndarray  # place of each word in ``data``
    ends: np.ndarray
    data: np.ndarray  # UTF-8 bytes of all texts

    def runs(self, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hash of ``size`` consecutive words from each word on, and whether they lie in one text."""
        n = max(0, len(self.hashes) - size + 1)
        total = np.full(n, np.uint64(seed), np.uint64)
        for k in range(size):
            total = total * _BASE + self.hashes[k : k + n]
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        return mix(total), text[:n] == text[size - 1 : size - 1 + n]


def words(texts: pa.Array) -> Words:
    """Words of a column of texts; nulls have none."""
    column = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    blank = _BLANK[data]
    cut = np.zeros(len(data) + 1, bool)  # a text starts here
    cut[offsets] = True
    before = np.append(True, blank[:-1]) if len(data) else blank
    after = np.append(blank[1:], True) if len(data) else blank
    starts = np.flatnonzero(~blank & (before | cut[:-1]))
    ends = np.flatnonzero(~blank & (after | cut[1:])) + 1
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * power[: len(data)])])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)

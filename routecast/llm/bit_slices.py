"""A bit-sliced index: integer attributes of many rows as one bitmap per attribute and binary digit.

Weighted sums of attributes are added up for 64 rows at a time with AND, OR and XOR, and the rows with
the largest sums are read off from the most significant digit downward.
"""

from __future__ import annotations

import numpy as np


def signed_digits(weight: int) -> list[tuple[int, int]]:
    """(place, sign) of a weight's binary digits 1 and -1, no two of them adjacent: 7 = 8 - 1."""
    digits, place = [], 0
    while weight:
        if weight & 1:
            sign = 2 - (weight & 3)
            digits.append((place, sign))
            weight -= sign
        weight >>= 1
        place += 1
    return digits


class BitSlices:
    """The index of a block of rows; ``values`` has one row each and one column per attribute."""

    def __init__(self, values: np.ndarray):
        self.rows = len(values)
        self.least = values.min(axis=0)
        above = (values - self.least).T
        self.depth = max(1, int(above.max(initial=0)).bit_length())
        width = -(-self.rows // 64) * 64
        digits = np.zeros((len(above), self.depth, width), np.uint8)
        for place in range(self.depth):
            digits[:, place, : self.rows] = (above >> place) & 1
        self.slices = np.packbits(digits, axis=-1, bitorder="little").view(np.uint64)
        self.flipped = ~self.slices  # the slices of 2**depth - 1 - value
        self.present = np.packbits(np.arange(width) < self.rows, bitorder="little").view(np.uint64)

    def weighted_sum(self, weights: np.ndarray) -> tuple[np.ndarray, int]:
        """Slices of a number per row, and what to add to it to get the sum of weight * attribute.

        Sum and carries are kept apart while adding, so that no carry has to travel on each addition.
        """
        terms = [(attribute, place, sign) for attribute, w in enumerate(weights.tolist()) for place, sign in signed_digits(w)]
        full = (1 << self.depth) - 1
        height = max(1, (full * sum(1 << place for _, place, _ in terms)).bit_length())
        total = np.zeros((height, self.slices.shape[-1]), np.uint64)
        carry = np.zeros_like(total)
        either, both = np.empty_like(total), np.empty_like(total)
        for attribute, place, sign in terms:
            value = (self.slices if sign > 0 else self.flipped)[attribute]
            t, c, x, k = total[place:], carry[place:], either[place:], both[place:]
            n = min(self.depth, len(t))
            np.bitwise_and(t, c, out=k)
            np.bitwise_xor(t, c, out=x)
            k[:n] |= x[:n] & value[:n]
            x[:n] ^= value[:n]
            t[:] = x
            c[0] = 0
            c[1:] = k[:-1]
        moved = np.zeros_like(self.present)
        for t, c in zip(total, carry):
            x = t ^ c
            moved, t[:] = (t & c) | (x & moved), x ^ moved
        constant = int(weights @ self.least) - sum(full << place for _, place, sign in terms if sign < 0)
        return total, constant

    def top(self, weights: np.ndarray, k: int, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` rows with the largest weighted sums, equal ones by row number, and their sums.

        ``without`` is a row that takes no part.
        """
        total, constant = self.weighted_sum(weights)
        tied = self.present.copy()
        if without is not None:
            tied[without >> 6] &= ~np.uint64(1 << (without & 63))
        sure, found = np.zeros_like(tied), 0
        for digit in total[::-1]:
            higher = tied & digit
            n = int(np.bitwise_count(higher).sum())
            if found + n > k:
                tied = higher
            else:
                sure, found, tied = sure | higher, found + n, tied & ~digit
        # The rows still tied have one and the same sum, and row numbers decide between them.
        rows = np.concatenate([self._numbers(sure), self._numbers(tied)[: k - found]])
        digits = (total[:, rows >> 6] >> (rows & 63).astype(np.uint64)) & np.uint64(1)
        sums = constant + digits.T.astype(np.int64) @ (np.int64(1) << np.arange(len(total)))
        order = np.lexsort((rows, -sums))
        return rows[order], sums[order]

    @staticmethod
    def _numbers(bitmap: np.ndarray) -> np.ndarray:
        words = np.flatnonzero(bitmap)
        bits = np.unpackbits(bitmap[words].view(np.uint8), bitorder="little").reshape(len(words), 64)
        word, bit = np.nonzero(bits)
        return words[word] * 64 + bit

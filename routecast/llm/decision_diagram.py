"""A decision diagram over yes-or-no properties, with counts in place of truth values.

Each level asks one property. A node is the pair (answer no, answer yes); below the last level stand the
counts of the items with those answers. Equal nodes are one object, so equal parts of the diagram are
stored and reordered once.
"""

from __future__ import annotations

from collections.abc import Iterator


def orders_by_swaps(n: int) -> Iterator[tuple[tuple[int, ...], int | None]]:
    """All orders of n things, each with the place whose neighbours were swapped to get there."""
    order, ways = list(range(n)), [-1] * n
    yield tuple(order), None
    while True:
        movable = [x for x in range(n) if 0 <= order.index(x) + ways[x] < n and order[order.index(x) + ways[x]] < x]
        if not movable:
            return
        x = max(movable)
        at = order.index(x)
        to = at + ways[x]
        order[at], order[to] = order[to], order[at]
        ways[x + 1 :] = [-w for w in ways[x + 1 :]]
        yield tuple(order), min(at, to)


class CountDiagram:
    """``counts`` maps a bit mask (bit i: has property i) to a tuple of numbers."""

    def __init__(self, properties: int, counts: dict[int, tuple[int, ...]]):
        self.nodes: dict[tuple, tuple] = {}
        self.sums: dict[int, tuple[int, ...]] = {}
        self.empty = tuple(0 for _ in next(iter(counts.values())))
        self.properties = properties
        self.root = self._build(counts, 0, 0)

    def _build(self, counts, level, mask):
        if level == self.properties:
            return self._same(counts.get(mask, self.empty))
        return self._node(self._build(counts, level + 1, mask), self._build(counts, level + 1, mask | 1 << level))

    def _same(self, node: tuple) -> tuple:
        return self.nodes.setdefault(node, node)

    def _node(self, no, yes):
        return self._same((no, yes))

    def swap(self, level: int) -> None:
        """Exchange the properties asked at ``level`` and the one below it."""
        done: dict[int, tuple] = {}

        def swapped(node, depth):
            if id(node) not in done:
                no, yes = node
                if depth:
                    done[id(node)] = self._node(swapped(no, depth - 1), swapped(yes, depth - 1))
                else:
                    done[id(node)] = self._node(self._node(no[0], yes[0]), self._node(no[1], yes[1]))
            return done[id(node)]

        self.root = swapped(self.root, level)

    def total(self, node: tuple) -> tuple[int, ...]:
        """Counts of all items below a node."""
        if id(node) not in self.sums:
            inner = isinstance(node[0], tuple)
            self.sums[id(node)] = tuple(map(sum, zip(*map(self.total, node)))) if inner else node
        return self.sums[id(node)]

    def path_without(self) -> list[tuple[tuple[int, ...], tuple[int, ...]]]:
        """Per level, on the path of items with none of the properties: those that leave, those that go on."""
        steps, node = [], self.root
        for _ in range(self.properties):
            steps.append((self.total(node[1]), self.total(node[0])))
            node = node[0]
        return steps

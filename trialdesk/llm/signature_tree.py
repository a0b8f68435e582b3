"""Similarity search between item sets with signature trees.

A leaf is one set, held as its size and a bitmap on which each element sets one
bit.  A node above holds the OR-combined bitmaps and the range of sizes of
sixteen nodes below it.  Two sets can only share elements on bits that both
have, so a pair of nodes bounds the overlap of all sets below; the tree is
descended in pairs of nodes, dropping those whose bound is too low.
"""

from __future__ import annotations

import numpy as np

FANOUT = 16
BITS = 2048
#: Pairs of nodes tested at a time.
SLICE = 1 << 13


def overlaps_enough(shared, a, b, percent: int):
    """Whether ``shared`` elements make sets of sizes ``a`` and ``b`` similar."""
    return 100 * shared >= percent * (a + b - shared)


def bitmap(found: np.ndarray) -> np.ndarray:
    """The bits that the elements of one set set."""
    flags = np.zeros(BITS, np.uint8)
    flags[found.view(np.uint64) % np.uint64(BITS)] = 1
    return np.packbits(flags).view(np.uint64)


class SignatureTree:
    """Levels of nodes from the sets themselves up to a single root."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        bits = np.stack([bitmap(found) for found in sets])
        # Elements beyond the first on a bit: that many more can be shared than bits are.
        extra = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, extra)]
        while len(self.levels[-1][1]) > 1:
            bits, least, most, extra = self.levels[-1]
            starts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, starts), np.minimum.reduceat(least, starts),
                                np.maximum.reduceat(most, starts), np.maximum.reduceat(extra, starts)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which pairs of nodes of a level may have similar sets below them."""
        bits, least, most, extra = self.levels[level]
        keep = np.zeros(len(a), bool)
        for at in range(0, len(a), SLICE):
            x, y = a[at : at + SLICE], b[at : at + SLICE]
            shared = np.bitwise_count(bits[x] & bits[y]).sum(axis=1, dtype=np.int64) + np.minimum(extra[x], extra[y])
            shared = np.minimum(shared, np.minimum(most[x], most[y]))
            # The union is no smaller than the larger of the smallest sets.
            union = np.maximum(np.maximum(least[x], least[y]), least[x] + least[y] - shared)
            keep[at : at + SLICE] = 100 * shared >= percent * union
        return keep

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of different sets that the bounds leave."""
        a = b = np.zeros(1, int)
        for level in range(len(self.levels) - 2, -1, -1):
            step = np.arange(FANOUT)
            a, b = (np.concatenate(side) if side else np.zeros(0, int) for side in zip(*[
                self.children(level, x, y, step, percent)
                for x, y in zip(np.array_split(a, len(a) // 64 + 1), np.array_split(b, len(b) // 64 + 1))]))
        return a, b

    def children(self, level: int, a: np.ndarray, b: np.ndarray, step: np.ndarray, percent: int):
        """The pairs of nodes below pairs of nodes that may have similar sets."""
        count = len(self.levels[level][1])
        x = np.broadcast_to((a * FANOUT)[:, None, None] + step[:, None], (len(a), FANOUT, FANOUT)).ravel()
        y = np.broadcast_to((b * FANOUT)[:, None, None] + step, (len(b), FANOUT, FANOUT)).ravel()
        inside = (x < count) & (y < count) & ((x <= y) if level else (x < y))
        x, y = x[inside], y[inside]
        keep = self.possible(level, x, y, percent)
        return x[keep], y[keep]


def links_between(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the groups of sets as all similar pairs would.

    ``groups`` names the sets already known to be connected; pairs that a link
    found before has connected are not compared any more."""
    order = np.lexsort((groups, [len(s) for s in sets]))
    parent = {g: g for g in groups.tolist()}

    def root(g: int) -> int:
        while parent[g] != g:
            parent[g] = parent[parent[g]]
            g = parent[g]
        return g

    links = []
    a, b = SignatureTree([sets[i] for i in order]).pairs(percent)
    a, b = order[a], order[b]
    apart = groups[a] != groups[b]
    for i, j in zip(a[apart].tolist(), b[apart].tolist()):
        x, y = root(int(groups[i])), root(int(groups[j]))
        if x != y:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if overlaps_enough(shared, len(sets[i]), len(sets[j]), percent):
                parent[x] = y
                links.append((i, j))
    return links

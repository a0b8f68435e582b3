"""Merging the token ends of two tokenizations of the same bytes.

Both are sorted lists of byte offsets.  The merge is a path through a grid with
one list on each side; where the path crosses evenly spaced diagonals is found
by binary search, so it falls into pieces of equal work that do not depend on
each other.  Every distinct end closes a stretch of bytes that one token of each
side covers: an overlap.  Where both sides end, a group of tokens is complete.
"""

from __future__ import annotations

import numpy as np

#: Ends of both sides that one piece merges.
PIECE = 1 << 16


def crossings(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many ends of ``a`` are among the first so many of both, for each diagonal; on ties ``a`` goes first."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        first = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)]
        low = np.where(open_ & first, middle + 1, low)
        high = np.where(open_ & ~first, middle, high)
    return low


def piece_overlaps(a: np.ndarray, b: np.ndarray, i: slice, j: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The overlaps (place in a, place in b) that end within a piece, and whether both tokens end there."""
    to_b = j.start + np.searchsorted(b[j], a[i])
    both = b[np.minimum(to_b, len(b) - 1)] == a[i]
    to_a = i.start + np.searchsorted(a[i], b[j])
    # An end that both sides have belongs to ``a``, which may lie in the piece before.
    alone = a[np.minimum(to_a, len(a) - 1)] != b[j]
    if i.start:
        alone &= b[j] != a[i.start - 1]
    return (np.concatenate([np.arange(i.start, i.stop), to_a[alone]]),
            np.concatenate([to_b, np.arange(j.start, j.stop)[alone]]),
            np.concatenate([both, np.zeros(alone.sum(), bool)]))


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All overlaps (place in a, place in b) of two lists of ends with equal last ends,
    and the group, numbered from 0, of each token of ``a`` and of ``b``."""
    diagonals = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    cut_a = crossings(a, b, diagonals)
    cut_b = diagonals - cut_a
    parts = [piece_overlaps(a, b, slice(*i), slice(*j))
             for i, j in zip(zip(cut_a, cut_a[1:]), zip(cut_b, cut_b[1:]))]
    in_a, in_b, both = (np.concatenate(column) for column in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 3
    # A group that a cut splits goes on in the next piece: only ends of both sides count groups up.
    groups = []
    for place, n in ((in_a, len(a)), (in_b, len(b))):
        last = np.zeros(n, np.int64)
        last[place[both.astype(bool)]] = 1
        groups.append(np.cumsum(last) - last)
    return in_a, in_b, *groups

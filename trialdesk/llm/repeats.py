"""Runs: stretches of a word sequence that repeat with a period.

The words of many texts are sorted into one suffix array.  Two suffixes whose
common prefix is exactly as long as their distance start a square, ``ww``, that
ends where its run ends.  Such pairs part at a boundary between neighbours in
the suffix array, so for each boundary the suffixes on its smaller side are
looked up, by their rank, on the other side at that distance.  This takes
O(n log n) look-ups however repetitive the text is, and no tree is built.
Squares are then rotated to the left as far as they repeat, which gives the runs.
"""

from __future__ import annotations

import numpy as np

# Suffixes looked up at once.
LOOKUPS = 1 << 20


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for each k the ranks of the suffixes by their first 2^k codes.

    Each step sorts only suffixes that still share their rank with others."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    start = np.flatnonzero(np.r_[True, codes[order[1:]] != codes[order[:-1]]])
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(start, np.diff(np.r_[start, n]))
    levels, width = [rank], 1
    tied = np.flatnonzero(np.repeat(np.diff(np.r_[start, n]) > 1, np.diff(np.r_[start, n])))
    while len(tied):
        suffixes, rank = order[tied], rank.copy()
        ahead = np.where(suffixes + width < n, levels[-1][np.minimum(suffixes + width, n - 1)], -1)
        first = levels[-1][suffixes]
        moved = np.lexsort((ahead, first))
        suffixes, ahead, first = suffixes[moved], ahead[moved], first[moved]
        order[tied] = suffixes
        new = np.r_[True, (first[1:] != first[:-1]) | (ahead[1:] != ahead[:-1])]
        start = np.flatnonzero(new)
        size = np.diff(np.r_[start, len(tied)])
        rank[suffixes] = np.repeat(tied[start], size)
        levels.append(rank)
        tied = tied[np.repeat(size > 1, size)]
        width *= 2
    return order, levels


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """For each place in the suffix array, how many codes its suffix shares with the one before."""
    n = len(order)
    shared = np.zeros(n, np.int64)
    at = np.flatnonzero(np.r_[False, levels[0][order[1:]] == levels[0][order[:-1]]])
    a, b = order[at], order[at - 1]
    length = np.zeros(len(at), np.int64)
    for k in reversed(range(len(levels))):
        inside = np.maximum(a, b) + length < n
        i, j = np.minimum(a + length, n - 1), np.minimum(b + length, n - 1)
        length += np.where(inside & (levels[k][i] == levels[k][j]), 1 << k, 0)
    shared[at] = length
    return shared


def spans(shared: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary in ``at``: the last one before it that is no higher, and the next one that is lower."""
    n = len(shared)
    lows = [shared]
    while (1 << len(lows)) <= n:
        half = 1 << (len(lows) - 1)
        lows.append(np.minimum(lows[-1][: len(lows[-1]) - half], lows[-1][half:]))
    height, left, right = shared[at], at.copy(), at + 1
    for k in reversed(range(len(lows))):
        width = 1 << k
        low = lows[k][np.maximum(left - width, 0)]
        left = np.where((left >= width) & (low > height), left - width, left)
        fits = right + width <= n
        low = lows[k][np.minimum(right, n - width)]
        right = np.where(fits & (low >= height), right + width, right)
    return left - 1, right


def squares(order: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of each square that ends together with its run."""
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    at = np.flatnonzero(shared)
    before, after = spans(shared, at)
    # Suffixes from ``before`` up to the boundary lie on its one side, from there to ``after`` on the other.
    left_is_small = at - before <= after - at
    low, high = np.where(left_is_small, before, at), np.where(left_is_small, at, after)
    other_low, other_high = np.where(left_is_small, at, before), np.where(left_is_small, after, at)
    sizes = high - low
    found = [np.zeros((2, 0), np.int64)]
    ends = np.cumsum(sizes)
    cuts = np.unique(np.searchsorted(ends, np.arange(0, sizes.sum(), LOOKUPS), "right"))
    for i, j in zip(cuts, [*cuts[1:], len(at)]):
        part = slice(i, j)
        owner = np.repeat(np.arange(i, j), sizes[part])
        places = np.arange(len(owner)) - np.repeat(ends[part] - sizes[part] - (ends[i] - sizes[i]), sizes[part]) + low[owner]
        suffix, period = order[places], shared[at[owner]]
        for partner in (suffix + period, suffix - period):
            inside = (partner >= 0) & (partner < len(order))
            there = rank[np.where(inside, partner, 0)]
            hit = inside & (other_low[owner] <= there) & (there < other_high[owner])
            found.append(np.stack([np.minimum(suffix, partner)[hit], period[hit]]))
    start, period = np.concatenate(found, axis=1)
    return start, period


def rotated_left(codes: np.ndarray, start: int, period: int) -> int:
    """Where the run of a square begins: each step rotates the square by one place."""
    step = 16
    while start:
        size = min(step, start)
        differs = np.flatnonzero(codes[start - size : start] != codes[start - size + period : start + period])
        if len(differs):
            return start - size + int(differs[-1]) + 1
        start, step = start - size, step * 4
    return 0


def runs_of(codes: np.ndarray, min_length: int = 2) -> np.ndarray:
    """Every run as a row (start, length, period), by start, then period.

    A run is a stretch with its smallest period that is at least twice as long
    as that and ``min_length``, and that no neighbouring code extends.
    Work and memory grow with n log n."""
    if not len(codes):
        return np.zeros((0, 3), np.int64)
    order, levels = suffix_order(codes)
    start, period = squares(order, common_prefixes(order, levels))
    end = start + 2 * period
    runs: list[tuple[int, int, int]] = []
    last_end, ending_here = -1, []
    for k in np.lexsort((period, end)):
        i, p, e = int(start[k]), int(period[k]), int(end[k])
        if e != last_end:
            last_end, ending_here = e, []
        # A multiple of a run's period gives the same run again.
        if any(p % q == 0 and first <= i for first, q in ending_here):
            continue
        first = rotated_left(codes, i, p)
        ending_here.append((first, p))
        if e - first >= min_length:
            runs.append((first, e - first, p))
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)

"""Words of a text and hashes of word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case.

    On UTF-8 bytes, lower() and split() look at ASCII characters only."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(columns: list[np.ndarray]) -> np.ndarray:
    """One hash of the word hashes that stand in a row across the columns, in this order."""
    total = np.zeros(len(columns[0]), np.uint64)
    for codes in columns:
        total = (total ^ codes) * MIX
        total ^= total >> np.uint64(31)
    total *= SPREAD
    return total ^ (total >> np.uint64(29))


def sequence_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` words, in text order.

    A shorter text counts as one run; one without words has none."""
    if not words:
        return np.zeros(0, np.uint64)
    codes = word_hashes(words)
    runs = max(1, len(codes) - length + 1)
    return mixed([codes[i : i + runs] for i in range(min(length, len(codes)))])

"""Cells of the E8 lattice that unit vectors fall into after random projection.

The E8 lattice packs eight dimensions as densely as possible, so its cells are
close to round and near vectors share one more often than they would share the
cubes of a plain grid.  A cell's key is linear in the lattice point: the key of
a neighbouring cell is the own key plus a constant of the direction.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np

#: Coordinates that one lattice point takes.
BLOCK = 8


def even_sum_point(x: np.ndarray) -> np.ndarray:
    """The closest integer point with an even coordinate sum, row by row."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    left = x[odd] - point[odd]
    worst = np.abs(left).argmax(axis=1)
    point[odd, worst] += np.where(left[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def lattice_point(x: np.ndarray) -> np.ndarray:
    """The closest point of E8: even-sum integers, or those moved by a half in every coordinate."""
    whole, half = even_sum_point(x), even_sum_point(x - 0.5) + 0.5
    nearer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(nearer[:, None], half, whole)


def shortest_vectors() -> np.ndarray:
    """The 240 steps from a lattice point to its nearest neighbours."""
    steps = []
    for i, j in combinations(range(BLOCK), 2):
        for a, b in product((1.0, -1.0), repeat=2):
            step = np.zeros(BLOCK)
            step[i], step[j] = a, b
            steps.append(step)
    steps += [np.array(signs) for signs in product((0.5, -0.5), repeat=BLOCK) if np.prod(signs) > 0]
    return np.array(steps)


class LatticeTables:
    """Several independent tables of cells.

    Each table projects vectors onto ``blocks`` times eight random directions;
    ``width`` is the distance, on the unit sphere, that a lattice unit stands for.
    Equal arguments give equal cells in every task."""

    def __init__(self, dims: int, tables: int, probes: int, width: float, blocks: int = 2, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.probes, self.blocks = probes, blocks
        self.directions = rng.normal(size=(tables, dims, BLOCK * blocks)) / width
        self.offsets = rng.uniform(size=(tables, BLOCK * blocks))
        self.codes = rng.integers(-(1 << 62), 1 << 62, (tables, BLOCK * blocks))
        self.steps = shortest_vectors()

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """Keys of shape (vectors, tables, 1 + probes): the own cell, then the nearest ones around it."""
        found = np.empty((len(unit), len(self.codes), 1 + self.probes), np.int64)
        for table, codes in enumerate(self.codes):
            x = unit @ self.directions[table] + self.offsets[table]
            parts = [slice(BLOCK * b, BLOCK * (b + 1)) for b in range(self.blocks)]
            points = [lattice_point(x[:, part]) for part in parts]
            # Twice a point is whole numbers; products wrap around, as hashes may.
            own = sum(((2 * p).astype(np.int64) * codes[part]).sum(axis=1) for p, part in zip(points, parts))
            towards = np.concatenate([(x[:, part] - p) @ self.steps.T for p, part in zip(points, parts)], axis=1)
            moves = np.concatenate([((2 * self.steps).astype(np.int64) * codes[part]).sum(axis=1) for part in parts])
            nearest = np.argpartition(-towards, self.probes, axis=1)[:, : self.probes]
            found[:, table, 0] = own
            found[:, table, 1:] = own[:, None] + moves[nearest]
        return found

"""Near copies among vectors, compared with all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from trialdesk.llm.lattice import lattice_point, shortest_vectors
from trialdesk.llm.vector_copies import vector_copies

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force(rows: list[tuple[int, list[float]]]) -> dict[int, tuple[int, int]]:
    """(number of links, smallest reachable id) of each id, from the whole similarity matrix."""
    ids = np.array([i for i, _ in rows])
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    close = units @ units.T >= 0.95
    label = ids.copy()
    while True:
        lower = np.where(close, label, ids.max()).min(axis=1)
        if (lower == label).all():
            return {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, close.sum(axis=1), label)}
        label = lower


def group(rng, centre: np.ndarray, size: int, noise: float) -> np.ndarray:
    return centre + noise * np.linalg.norm(centre) / np.sqrt(len(centre)) * rng.normal(size=(size, len(centre)))


def test_groups_of_all_sizes_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    parts = [rng.normal(size=(300, 32))]
    parts += [group(rng, rng.normal(size=32) * 5, size, 0.1) for size in (2, 2, 3, 40, 300)]
    parts += [np.repeat(rng.normal(size=(1, 32)), 50, axis=0)]
    vectors = np.concatenate(parts)
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    found = vector_copies(spark.createDataFrame(rows, SCHEMA), block_rows=64).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == brute_force(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_loose_groups_find_nearly_all_links_and_none_below(spark):
    rng = np.random.default_rng(8)
    vectors = np.concatenate([group(rng, rng.normal(size=32), 30, 0.22) for _ in range(20)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    want = brute_force(rows)
    found = {r["vec_id"]: r["n_links"] for r in vector_copies(spark.createDataFrame(rows, SCHEMA), block_rows=16).collect()}
    assert all(found[i] <= n for i, (n, _) in want.items())
    assert sum(found.values()) >= 0.97 * sum(n for n, _ in want.values()) > 1000


def test_unusable_and_repeated_rows(spark):
    v, w = [1.0, 2.0, 3.0], [-3.0, 0.5, 1.0]
    rows = [(5, v), (5, v), (3, [2.0, 4.0, 6.0]), (9, w), (1, None), (2, []), (4, [0.0] * 3), (6, [1.0, None, 0.0]),
            (7, [float("nan")] * 3), (8, [float("inf"), 0.0, 0.0]), (None, None)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS item", "2 AS component_id")
    found = sorted((tuple(r) for r in vector_copies(table).collect()), key=lambda r: (r[0] is None, r))
    alone = [(i, 0, i, True) for i in (1, 2, 4, 6, 7, 8, 9)] + [(None, 0, None, None)]
    assert found == sorted(alone[:-1] + [(3, 2, 3, True)] + [(5, 2, 3, False)] * 2) + alone[-1:]
    assert vector_copies(table.where("false")).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_lattice_points_are_the_closest(seed):
    x = np.random.default_rng(seed).normal(size=(500, 8)) * 3
    point, steps = lattice_point(x), shortest_vectors()
    assert len(steps) == 240 and np.allclose((steps**2).sum(axis=1), 2)
    nearest = ((x - point) ** 2).sum(axis=1)
    around = ((x[:, None] - point[:, None] - steps) ** 2).sum(axis=2).min(axis=1)
    assert (nearest <= around + 1e-9).all() and nearest.max() <= 1 + 1e-9

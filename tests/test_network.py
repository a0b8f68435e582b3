"""Communities and triangles of the organisation network against plain versions."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from trialdesk import jobs
from trialdesk.operators.graph import communities, modularity, triangles
from trialdesk.plans import network
from trialdesk.plans.studies import clean_studies
from trialdesk.sources.tables import registry_lines

Links = dict[tuple[str, str], float]


def quality(links: Links, group: dict[str, str]) -> float:
    m, inside, held = sum(links.values()), 0.0, defaultdict(float)
    for (a, b), w in links.items():
        inside += w * (group[a] == group[b])
        held[group[a]] += w
        held[group[b]] += w
    return inside / m - sum((d / (2 * m)) ** 2 for d in held.values())


def plain_local_moving(links: Links) -> dict[str, str]:
    """One vertex after another joins the linked group that raises the modularity most; then whole groups do."""
    near = defaultdict(dict)
    for (a, b), w in links.items():
        near[a][b] = near[b][a] = w
    total = 2 * sum(links.values())
    final = {v: v for v in near}
    while True:
        group, weight = {v: v for v in near}, {v: sum(near[v].values()) for v in near}
        held, moved_ever, moved = dict(weight), False, True
        while moved:
            moved = False
            for v in near:
                to = defaultdict(float)
                for u, w in near[v].items():
                    if u != v:
                        to[group[u]] += w
                held[group[v]] -= weight[v]
                gain = {g: w - weight[v] * held[g] / total for g, w in to.items()}
                gain.setdefault(group[v], -weight[v] * held[group[v]] / total)
                best = max(gain, key=lambda g: (round(gain[g], 9), g == group[v]))
                if best != group[v]:
                    group[v], moved, moved_ever = best, True, True
                held[group[v]] += weight[v]
        if not moved_ever:
            return final
        final = {v: group[g] for v, g in final.items()}
        merged = defaultdict(lambda: defaultdict(float))
        for v in near:
            for u, w in near[v].items():
                merged[group[v]][group[u]] += w
        near = merged


def check_communities(links: Links, edges, found) -> float:
    group = dict(map(tuple, found.collect()))
    assert all(name == min(v for v in group if group[v] == name) for name in set(group.values()))
    reached = quality(links, group)
    assert modularity(edges, found) == pytest.approx(reached)
    assert reached >= 0.9 * quality(links, plain_local_moving(links))
    return reached


def test_planted_communities_are_found(spark):
    rng = np.random.default_rng(2)
    names = [f"o{i:03}" for i in range(120)]
    links = {(a, b): float(rng.integers(1, 4)) for a, b in combinations(names, 2)
             if rng.random() < (0.4 if int(a[1:]) % 6 == int(b[1:]) % 6 else 0.02)}
    edges = spark.createDataFrame([(*k, w) for k, w in links.items()], "a STRING, b STRING, weight DOUBLE")
    vertices = spark.createDataFrame([(n,) for n in [*names, "alone"]], "id STRING")
    found = communities(vertices, edges)
    assert check_communities(links, edges, found) > 0.5
    assert found.where("id = 'alone'").first()["community"] == "alone"
    assert communities(vertices, edges.where("false")).where("id != community").isEmpty()


def test_organisations(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    studies = clean_studies(registry_lines(spark, folder))
    edges = network.weighted_links(studies).checkpoint()
    links = {(r["a"], r["b"]): float(r["weight"]) for r in edges.collect()}
    found = jobs.org_communities(spark, folder)
    reached = check_communities(links, edges, found)
    report = dict(map(tuple, network.division_quality(studies, {"a": found, "b": jobs.org_components(spark, folder)}).collect()))
    assert report["a"] == pytest.approx(reached) and report["a"] > report["b"]

    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    clustering = jobs.org_clustering(spark, folder).collect()
    assert len(clustering) == found.count() and sum(r["n_triangles"] for r in clustering) % 3 == 0
    for r in clustering:
        partners = near[r["organization"]]
        linked = sum(len(near[p] & partners) for p in partners) // 2
        pairs = len(partners) * (len(partners) - 1) // 2
        assert (r["degree"], r["n_triangles"], r["clustering"]) == (len(partners), linked, linked / pairs if pairs else None)


def test_triangles_of_a_small_graph(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("c", "d"), ("d", "a"), ("d", "e"), ("e", "e")]
    found = triangles(spark.createDataFrame(edges, "a STRING, b STRING"))
    assert dict(map(tuple, found.collect())) == {"a": 2, "b": 1, "c": 2, "d": 1}

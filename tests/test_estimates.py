"""Estimates, samples and network jobs against exact or brute-force answers."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialdesk import jobs
from trialdesk.plans.analysis import organisation_links


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_studies_within_two_percent(spark, folder):
    exact = jobs.clean_studies(spark, folder).where("id IS NOT NULL").select("id").distinct().count()
    est = jobs.approx_distinct_studies(spark, folder).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_sponsors_per_funder_type(spark, folder):
    s = jobs.clean_studies(spark, folder)
    exact = {r[0]: r[1] for r in s.groupBy("funder_type").agg(F.count_distinct("sponsor")).collect()}
    est = {r[0]: r[1] for r in jobs.approx_distinct_sponsors(spark, folder).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= max(0.02 * n, 1 if n < 50 else 0)


def test_heavy_hitter_conditions(spark, folder):
    freq = {r.condition: r.n for r in jobs.condition_frequencies(spark, folder).collect()}
    total = sum(freq.values())
    got = {r.condition: r.n_estimate for r in jobs.approx_top_conditions(spark, folder).collect()}
    assert {c for c, n in freq.items() if n >= 0.01 * total} <= set(got)
    for c, est in got.items():
        assert freq[c] >= 0.009 * total and abs(freq[c] - est) <= 0.001 * total


def test_enrollment_quantile_ranks(spark, folder):
    s = jobs.clean_studies(spark, folder).toPandas()
    text = s["enrollment"].fillna("").str.strip()
    s["e"] = np.where(text.str.fullmatch(r"[0-9]+"), pd_to_int(text), np.nan)
    for r in jobs.approx_enrollment_quantiles(spark, folder).collect():
        vals = np.sort(s.loc[(s["type"].isna() if r.type is None else s["type"] == r.type), "e"].dropna().values)
        m = len(vals)
        lo, hi = np.searchsorted(vals, r.enrollment, "left") + 1, np.searchsorted(vals, r.enrollment, "right")
        assert lo <= hi and lo - 0.01 * m - 1 <= r.q * m <= hi + 0.01 * m + 1


def pd_to_int(text):
    return text.where(text.str.fullmatch(r"[0-9]+"), "0").astype("int64")


def test_sample_per_type_within_bound(spark, folder):
    records = jobs.latest_study_records(spark, folder)
    sizes = {r[0]: r[1] for r in records.groupBy("type").count().collect()}
    drawn = jobs.stratified_study_sample(spark, folder)
    got = {r[0]: r[1] for r in drawn.groupBy("type").count().collect()}
    for t, m in sizes.items():
        assert abs(got.get(t, 0) - 0.01 * m) <= 4 * math.sqrt(0.0099 * m) + 1
    again = jobs.stratified_study_sample(spark, folder)
    assert sorted(r.id for r in drawn.collect()) == sorted(r.id for r in again.collect())


def test_network_against_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    comps = {r.organization: r.component for r in jobs.org_components(spark, folder).collect()}
    ranks = {r.organization: r.rank for r in jobs.org_pagerank(spark, folder).collect()}
    links = [(r.a, r.b) for r in organisation_links(jobs.clean_studies(spark, folder)).collect()]
    nodes = sorted(ranks)
    assert sorted(comps) == nodes
    idx = {v: i for i, v in enumerate(nodes)}
    parent = list(range(len(nodes)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(idx[a]), find(idx[b])
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert all(comps[v] == nodes[find(idx[v])] for v in nodes)
    n = len(nodes)
    adj = [[] for _ in range(n)]
    for a, b in links:
        adj[idx[a]].append(idx[b])
        adj[idx[b]].append(idx[a])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, 0.15 / n + 0.85 * sum(r[i] for i in range(n) if not adj[i]) / n)
        for i in range(n):
            for j in adj[i]:
                new[j] += 0.85 * r[i] / len(adj[i])
        done = np.abs(new - r).max() < 1e-15
        r = new
        if done:
            break
    assert abs(sum(ranks.values()) - 1.0) < 1e-6
    assert max(abs(ranks[v] - r[idx[v]]) / r[idx[v]] for v in nodes) < 1e-4

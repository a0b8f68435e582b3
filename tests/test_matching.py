"""Sponsor names matched with parent companies.  The misspelt names are made up for the tests."""

from __future__ import annotations

import random
import string

from trialdesk import jobs
from trialdesk.functions.names import normalize_name
from trialdesk.operators.matching import similar_names
from trialdesk.plans.studies import clean_studies
from trialdesk.sources.tables import registry_lines


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def misspelt(name: str, rng: random.Random) -> str:
    at = rng.randrange(len(name))
    return rng.choice([name[:at] + name[at + 1 :], name[:at] + "q" + name[at:], name[:at] + "é" + name[at + 1 :]])


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) for _ in range(40)] + ["pharma", "labs"] * 8
    right = [" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(120)] + ["a", "ab", "aaaaaaaaaaaaaaaaaaaa", ""]
    left = list(right)
    for _ in range(3):
        left += [misspelt(name, rng) for name in left[-120:] if name]
    frames = [spark.createDataFrame([(n,) for n in names], "name STRING") for names in (left, right)]
    found = {tuple(r) for r in similar_names(*frames).collect()}
    want = {(a, b, d) for a in set(left) for b in set(right) if a and b and abs(len(a) - len(b)) * 10 <= max(len(a), len(b))
            and 10 * (d := distance(a, b)) <= max(len(a), len(b))}
    assert found == want and len(want) > 250


def test_sponsors_find_the_parent_they_mean(spark, data_dir):
    folder = f"{data_dir}/odd"
    sponsors = {r["sponsor"]: r["n"] for r in clean_studies(registry_lines(spark, folder))
                .groupBy("sponsor").count().withColumnRenamed("count", "n").collect()}
    parents = [r[0] for r in jobs.ingest_company_list(spark, folder).select("Parent_Company").distinct().collect() if r[0]]
    want = set()
    for sponsor, n in sponsors.items():
        key = normalize_name(sponsor)
        near = [(d, p != sponsor, p) for p in parents if key and (pk := normalize_name(p))
                and abs(len(key) - len(pk)) * 10 <= max(len(key), len(pk))
                and 10 * (d := distance(key, pk)) <= max(len(key), len(pk))]
        if near:
            want.add((sponsor, min(near)[2], min(near)[0], n))
    assert {tuple(r) for r in jobs.match_sponsors_to_parents(spark, folder).collect()} == want
    assert len(want) > 3


def test_planted_typos_are_told_apart(spark, data_dir):
    """Precision and recall over every parent company, each misspelt in one place."""
    rng = random.Random(9)
    parents = sorted({normalize_name(r[0]) for r in jobs.ingest_company_list(spark, f"{data_dir}/sf0.1")
                      .select("Parent_Company").distinct().collect() if r[0]})
    planted = {misspelt(p, rng): p for p in parents if len(p) >= 11}
    frames = [spark.createDataFrame([(n,) for n in names], "name STRING") for names in (planted, parents)]
    best = {}
    for name, parent, d in similar_names(*frames).collect():
        best[name] = min(best.get(name, (99, "")), (d, parent))
    right = sum(planted[name] == parent for name, (_, parent) in best.items())
    assert right / len(best) >= 0.99 and right / len(planted) >= 0.99

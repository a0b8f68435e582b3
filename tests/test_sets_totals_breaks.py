"""Condition rules, subtotals from summaries and completion breaks against plain versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from trialdesk import jobs
from trialdesk.plans import subtotals
from trialdesk.plans.breaks import best_cuts
from trialdesk.plans.condition_sets import condition_rules, frequent_condition_sets


def test_condition_rules_equal_counting_all_sets(spark):
    rng = np.random.default_rng(3)
    studies = [[str(c) for c in rng.choice(list("abcdefgh"), rng.integers(0, 6))] for _ in range(200)]
    studies += [["x", "y", "z", "x", ""]] * 12 + [[]] * 20
    table = spark.createDataFrame([("|".join(s),) for s in studies] + [(None,)], "conditions STRING")
    counts = Counter(c for s in studies for k in range(1, 9) for c in combinations(sorted(set(s) - {""}), k))
    n = len(studies) + 1
    frequent = {c: k for c, k in counts.items() if k >= max(10, 0.05 * n)}
    sets = frequent_condition_sets(table, 10, 0.05).checkpoint()
    assert {tuple(r["conditions"]): r["n"] for r in sets.collect()} == frequent
    found = {(tuple(r[0]), r[1]): r[2:] for r in condition_rules(sets).collect()}
    want = {(tuple(x for x in c if x != last), last): k for c, k in frequent.items() if len(c) > 1 for last in c}
    assert {key: r[0] for key, r in found.items()} == want and max(len(a) for a, _ in want) == 2
    for (before, after), (k, confidence, lift) in found.items():
        assert confidence == pytest.approx(k / counts[before])
        assert lift == pytest.approx(confidence / (counts[(after,)] / n))
    assert frequent_condition_sets(table.where("false")).count() == 0


def test_rules_over_the_registry(spark, data_dir):
    found = jobs.condition_rules(spark, f"{data_dir}/sf0.01")
    assert found.dtypes == [("antecedent", "array<string>"), ("consequent", "string"), ("n", "bigint"),
                            ("confidence", "double"), ("lift", "double")]
    assert found.where("n < 10 OR confidence > 1 OR array_contains(antecedent, consequent)").isEmpty() and not found.isEmpty()


def test_subtotals_and_later_exports(spark, data_dir, scratch):
    studies = jobs.st.clean_studies(jobs.tables.registry_lines(spark, f"{data_dir}/odd")).checkpoint()
    for half in (0, 1):
        subtotals.add_export(studies.where(f"line_id % 2 = {half}"), f"{scratch}/summaries")
    merged = subtotals.subtotals(spark.read.parquet(f"{scratch}/summaries")).collect()
    at_once = jobs.registry_subtotals(spark, f"{data_dir}/odd").collect()
    assert Counter(tuple(r)[:5] for r in merged) == Counter(tuple(r)[:5] for r in at_once)

    exact = defaultdict(lambda: [0, set(), set()])
    year = jobs.an.date_of_text("completion")
    for status, kind, y, study, sponsor in studies.select("status", "type", jobs.F.year(year), "id", "sponsor").collect():
        for level in ((), ("status",), ("type",), ("year",), ("status", "type"), ("status", "year"), ("type", "year"),
                      ("status", "type", "year")):
            row = exact[(",".join(level), *(v if c in level else None for c, v in zip(subtotals.LEVELS, (status, kind, y))))]
            row[0] += 1
            row[1].add(study)
            row[2].add(sponsor)
    assert len(merged) == len(exact)
    for r in merged:
        rows, ids, sponsors = exact[tuple(r)[:4]]
        assert r["n_rows"] == rows
        for estimate, values in ((r["n_ids"], ids), (r["n_sponsors"], sponsors)):
            true = len(values - {None})
            assert abs(estimate - true) <= max(1, 0.05 * true)


def plain_cuts(counts: list[int]) -> list[int]:
    def score(cuts):
        bounds = [0, *cuts, len(counts)]
        parts = [(sum(counts[i:j]), j - i) for i, j in zip(bounds, bounds[1:])]
        return sum(x * math.log(x / n) for x, n in parts if x) - 2 * math.log(len(counts)) * len(cuts)

    options = [c for k in range(len(counts)) for c in combinations(range(1, len(counts)), k)]
    scores = [score(c) for c in options]
    return list(min((c for c, s in zip(options, scores) if s >= max(scores) - 1e-9), key=lambda c: (len(c), c)))


def test_cuts_equal_trying_all_divisions():
    rng = np.random.default_rng(5)
    n_cuts = 0
    for _ in range(150):
        n = int(rng.integers(2, 11))
        rates = rng.choice([0, 1, 8, 30], 3)
        counts = rng.poisson(np.repeat(rates, 4)[:n]) if rng.random() < 0.7 else np.repeat(rates, 4)[:n]
        found = best_cuts(np.array(counts))
        assert found == plain_cuts([int(c) for c in counts])
        n_cuts += len(found)
    assert n_cuts > 50


def test_breaks_of_sponsors(spark):
    months = [f"2020-{m:02}" for m in range(1, 13)]
    rows = [("A", m, "COMPLETED") for i, m in enumerate(months) for _ in range(1 if i < 6 else 20)]
    rows += [("B", "2020-05", "COMPLETED")] * 9 + [("", m, "COMPLETED") for m in months] + [(None, "2020-01", "COMPLETED")]
    rows += [("A", "2020-02", "TERMINATED")] * 50 + [("A", "soon", "COMPLETED")]
    table = spark.createDataFrame(rows, "sponsor STRING, completion STRING, status STRING")
    found = jobs.breaks.sponsor_completion_breaks(table).collect()
    assert [(r[0], str(r[1]), r[2], r[3]) for r in found] == [("A", "2020-07-01", 1.0, 20.0)]

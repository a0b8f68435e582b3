"""Building blocks on generated data where one key holds a third of the rows,
checked against plain brute-force answers."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialdesk.operators.relational import exact_median, group_count, top_k_per_group


def skewed_rows(seed: int, n: int = 3000):
    """(group, key, value) rows; group "hot" gets about a third of them, and
    NULL groups, keys and values are mixed in."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None])
        key = rng.choice([f"k{j}" for j in range(60)] + [None])
        value = rng.choice([rng.randint(0, 50), None])
        rows.append((group, key, value))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_salted_top_k_per_group_matches_plain_ranking(spark, seed):
    rows = skewed_rows(seed)
    df = spark.createDataFrame(rows, "g STRING, k STRING, v INT")
    counts = group_count(df, ["g", "k"])
    got = {(r.g, r.rank): (r.k, r.n) for r in top_k_per_group(counts, "g", 3, "k", salt_buckets=7).collect()}
    want = {}
    per_group = Counter((g, k) for g, k, _ in rows)
    for g in {g for g, _, _ in rows}:
        ranked = sorted(((k, n) for (gg, k), n in per_group.items() if gg == g),
                        key=lambda kn: (-kn[1], kn[0] is None, kn[0] or ""))
        for i, kn in enumerate(ranked[:3], start=1):
            want[(g, i)] = kn
    assert got == want


@pytest.mark.parametrize("seed", [3, 4])
def test_exact_median_matches_numpy(spark, seed):
    rows = skewed_rows(seed)
    df = spark.createDataFrame(rows, "g STRING, k STRING, v INT")
    got = {r.g: r.median for r in exact_median(df, "g", "v").collect()}
    for g in {g for g, _, _ in rows}:
        values = [v for gg, _, v in rows if gg == g and v is not None]
        assert got[g] == pytest.approx(float(np.median(values)))


def test_group_count_keeps_null_group(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",)], "x STRING")
    assert {r.x: r.n for r in group_count(df, "x").collect()} == {None: 2, "a": 1}
    assert group_count(df, "x").where(F.col("x").isNull()).first().n == 2


def test_anti_join_equals_outer_join_with_null_filter(spark, data_dir):
    import os
    from trialdesk import jobs
    from trialdesk.operators.relational import join_anti, join_left_outer
    folder = os.path.join(data_dir, "odd")
    studies = jobs.clean_studies(spark, folder).select("line_id", "sponsor")
    parents = jobs.ingest_company_list(spark, folder).select(F.col("Parent_Company").alias("parent"))
    anti = Counter(tuple(r) for r in join_anti(studies, parents, "sponsor", "parent").collect())
    outer = join_left_outer(studies, parents, "sponsor", "parent").where(F.col("parent").isNull())
    assert anti == Counter(tuple(r) for r in outer.select("line_id", "sponsor").collect())


def test_not_in_has_sql_null_logic(spark):
    from trialdesk.operators.relational import join_not_in
    left = spark.createDataFrame([("a",), ("b",), (None,)], "x STRING")
    left.createOrReplaceTempView("not_in_left")
    for keys in ([], ["a"], ["a", None], [None]):
        right = spark.createDataFrame([(k,) for k in keys], "y STRING")
        right.createOrReplaceTempView("not_in_right")
        want = spark.sql("SELECT x FROM not_in_left WHERE x NOT IN (SELECT y FROM not_in_right)")
        assert Counter(join_not_in(left, right, "x", "y").collect()) == Counter(want.collect())

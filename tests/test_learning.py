"""Near-duplicate titles against brute force; models on held-out ids;
condition topics cover every condition once."""

from __future__ import annotations

import itertools
import os
import re

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from trialdesk import jobs
from trialdesk.operators.similarity import similar_pairs


def shingles(title: str) -> frozenset:
    words = [w for w in re.split(r"[^\w]+|_", title.lower()) if w]
    if not words:
        return frozenset()
    if len(words) < 3:
        return frozenset([" ".join(words)])
    return frozenset(" ".join(words[i:i + 3]) for i in range(len(words) - 2))


def brute_force_pairs(rows, threshold=0.8):
    sets = {}
    for key, title in rows:
        if key is None or title is None:
            continue
        sh = shingles(title)
        if sh:
            sets.setdefault(key, set()).add(sh)
    best = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sim = max(len(x & y) / len(x | y) for x in sets[a] for y in sets[b])
        if sim >= threshold:
            best[(a, b)] = sim
    return best


def test_near_duplicates_on_built_rows(spark):
    # Made-up titles for the test: copies, a near copy, short titles and an empty one.
    rows = [
        ("A1", "Safety and Efficacy of Drug X in Adults with Asthma"),
        ("A2", "Safety and efficacy of drug X in adults with asthma"),
        ("A3", "Safety and Efficacy of Drug X in Adults with Severe Asthma"),
        ("A4", "A Study of Something Else Entirely for Stroke"),
        ("A5", "Asthma"),
        ("A6", "asthma!"),
        ("A7", ""),
        ("A8", None),
        (None, "Safety and Efficacy of Drug X in Adults with Asthma"),
        ("A1", "Long-term Follow-up of Drug Y"),
    ]
    df = spark.createDataFrame(rows, "id STRING, title STRING")
    got = {(r.key_a, r.key_b): r.similarity for r in similar_pairs(df, "id", "title").collect()}
    want = brute_force_pairs(rows)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_no_pair_at_the_threshold_is_missed(spark):
    # Made-up texts of 12 words and their first 10: 8 of 10 shingles are shared.
    words = "array_join(transform(sequence(1, {}), i -> concat('w', i, 'x', id)), ' ')"
    texts = spark.range(20_000).selectExpr("id", f"{words.format(12)} AS title")
    texts = texts.unionByName(spark.range(20_000).selectExpr("id + 20000 AS id", f"{words.format(10)} AS title"))
    found = similar_pairs(texts, "id", "title").selectExpr("key_b - key_a AS apart", "similarity")
    assert found.groupBy("apart", "similarity").count().collect() == [(20_000, 0.8, 20_000)]


def test_near_duplicate_titles_against_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = [(r.id, r.study_title) for r in jobs.clean_studies(spark, folder).collect()]
    want = brute_force_pairs(rows)
    got = {(r.id_a, r.id_b): r.similarity for r in jobs.near_duplicate_titles(spark, folder).collect()}
    assert set(got) <= set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got)
    assert {k for k, s in want.items() if s >= 0.9} <= set(got)
    close = {k for k, s in want.items() if 0.8 <= s < 0.9}
    assert len(close & set(got)) >= 0.9 * len(close)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_study_type_held_out_accuracy(spark, folder):
    records = jobs.latest_study_records(spark, folder)
    predicted = jobs.predict_study_type(spark, folder)
    assert predicted.count() == records.count()
    held = (records.join(predicted, "id")
            .where(F.col("id").endswith("0") & F.col("type").isin("INTERVENTIONAL", "OBSERVATIONAL", "EXPANDED_ACCESS")))
    acc = held.agg(F.avg((F.col("type") == F.col("predicted_type")).cast("double"))).first()[0]
    assert acc >= 0.95


def test_termination_held_out_auc(spark, folder):
    records = jobs.latest_study_records(spark, folder)
    scored = jobs.predict_termination(spark, folder)
    held = (records.join(scored, "id").where(F.col("id").endswith("0") & F.col("status").isin("COMPLETED", "TERMINATED"))
            .withColumn("label", (F.col("status") == "TERMINATED").cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_terminated", labelCol="label").evaluate(held)
    assert auc >= 0.58
    assert scored.agg(F.min("p_terminated"), F.max("p_terminated")).first()[0] >= 0.0


def test_condition_topics_cover_every_condition(spark, folder):
    topics = jobs.condition_clusters(spark, folder).collect()
    names = [r.condition for r in topics]
    assert len(names) == len(set(names))
    assert all(0 <= r.topic < 12 and 0.0 < r.weight <= 1.0 for r in topics)
    assert len({r.topic for r in topics}) > 1
    tokens = {r.condition for r in jobs.condition_frequencies(spark, folder).collect() if r.condition != ""}
    assert set(names) == tokens


def test_no_topic_holds_most_conditions(spark, folder):
    sizes = jobs.condition_clusters(spark, folder).groupBy("topic").count().toPandas()["count"]
    assert sizes.max() < 0.5 * sizes.sum()

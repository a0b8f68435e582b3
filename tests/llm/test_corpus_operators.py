"""Operators that compare, place or weigh documents and vectors.  All texts are
made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trialdesk.llm.decontamination import align, contaminated
from trialdesk.llm.mixing import mix_sources
from trialdesk.llm.sharding import shard_documents
from trialdesk.llm.similar_documents import similar_groups
from trialdesk.llm.url_filter import BloomCascade, judge_urls
from trialdesk.llm.vector_search import top_inner_products


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(300)]
    bad = [(300, None), (350, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (400, [float("nan")] * 6), (None, [1.0] * 6), (450, [])]
    rows = vectors + [vectors[50], (100, [0.5] * 6)] + bad
    table = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    usable = rows[: len(vectors) + 2]
    ints = np.floor(np.array([v for _, v in usable]) * 4).astype(int)
    want = Counter()
    for q, (query_id, _) in enumerate(usable):
        if query_id % 50 == 0:
            order = sorted((-int(ints[q] @ ints[r]), usable[r][0]) for r in range(len(usable)) if r != q)[:5]
            want.update((query_id, n + 1, i, -s) for n, (s, i) in enumerate(order))
    found = top_inner_products(table, table.where("vec_id % 50 = 0"), scale=4, block_rows=70)
    assert Counter(map(tuple, found.collect())) == want
    assert top_inner_products(table.where("false"), table.where("false")).count() == 0


def words(prefix: str, n: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(n))


def test_similar_documents(spark):
    long = words("w", 100)
    rows = [(9, long), (4, long.upper()), (7, long.replace("w50 ", "other ")), (3, words("v", 100)), (3, words("v", 100)),
            (5, "two words"), (6, "two words"), (1, None), (2, ""), (8, None), (10, long + " " + words("tail", 60))]
    found = similar_groups(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))
    groups = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()}
    assert groups == {9: (96, 4), 4: (96, 4), 7: (96, 4), 3: (96, 3), 5: (1, 5), 6: (1, 5), 1: (0, 1), 2: (0, 2),
                      8: (0, 8), 10: (156, 10)}
    assert found.count() == len(rows)


def test_shards_are_even_and_keep_groups(spark):
    rows = [(i, "same text") for i in range(300)] + [(i, f"text {i // 3}") for i in range(300, 600)] + [(None, None)] * 5
    found = shard_documents(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), 8).toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == 605 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    small = found[found["doc_id"] >= 300]
    assert (small.groupby(small["doc_id"] // 3)["shard"].nunique() > 1).sum() <= 8


def test_host_with_very_many_labels(spark):
    host = "a." * 10_000 + "shop.com"
    pages = spark.createDataFrame([(1, f"http://{host}/de/1"), (2, f"http://{host}/en")], "page_id INT, url STRING")
    rules = [("block", "shop.com", "/de/"), ("allow", "com", "/")]
    found = judge_urls(pages, rules, spark.createDataFrame([], "host STRING")).orderBy("page_id").collect()
    assert [(r.host == host, r.rule, r.verdict) for r in found] == [(True, "shop.com/de/", "block"), (True, "com/", "allow")]


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, str(rng.choice(["a", "b", "c", "d"])), words("x", int(rng.integers(0, 60)))) for i in range(400)]
    rows += [(900, None, "one two three"), (901, "a", None)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id BIGINT, source STRING, text STRING"), (5, 2, 1)).toPandas()
    assert len(mix) == len(rows) and mix["mix_copies"].between(0, 3).all()
    mix["taken"] = mix["mix_copies"] * mix["mix_size"]
    by_source = mix.groupby("source", dropna=False).agg({"taken": "sum", "mix_target": "max", "mix_size": "sum"})
    assert abs(by_source["mix_target"].sum() - mix["mix_size"].sum()) < 1e-6
    assert ((by_source["taken"] - by_source["mix_target"]).abs() <= 0.02 * by_source["mix_target"] + 3).all()


@pytest.mark.parametrize("max_listed", [1000, 1])
def test_url_rules_and_blocked_hosts(spark, max_listed):
    rules = [("allow", "com", "/"), ("block", "shop.com", "/de/")]
    urls = ["http://Shop.com/de/1", "https://a.shop.com/en?x", "http://xcom/de/", "http://bad.org/", "http://good.org/#a",
            None, "no scheme/com/", "http://shop.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id INT, url STRING")
    blocked = spark.createDataFrame([("bad.org",), ("unseen.org",), (None,)], "host STRING")
    found = [tuple(r)[1:] for r in judge_urls(pages, rules, blocked, max_listed=max_listed).orderBy("page_id").collect()]
    assert found == [
        ("shop.com", "/de/1", "shop.com/de/", "block"), ("a.shop.com", "/en", "com/", "allow"),
        ("xcom", "/de/", None, "allow"), ("bad.org", "/", None, "block"), ("good.org", "/", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("shop.com", "", None, "allow")]


def test_cascade_is_exact_beyond_its_first_level(spark):
    hosts = spark.createDataFrame([(f"h{i}.org",) for i in range(0, 3000, 10)], "host STRING")
    pages = spark.createDataFrame([(i, f"http://h{i}.org/") for i in range(3000)], "page_id INT, url STRING")
    blocked = judge_urls(pages, [("allow", "com", "/")], hosts).where("verdict = 'block'")
    assert sorted(r["page_id"] for r in blocked.collect()) == list(range(0, 3000, 10))


def test_few_listed_keys_among_many_others(spark):
    keys = spark.range(20_000).selectExpr("CAST(id AS STRING) AS key", "id < 20 AS listed")
    cascade = BloomCascade(keys, max_listed=200)
    assert cascade.complete
    assert keys.where(cascade.lists(F.col("key")) != F.col("listed")).count() == 0


def test_benchmark_copies_edited_and_not(spark):
    item = words("q", 40)
    edited = item.replace("q7 ", "new ").replace("q20 ", "").replace("q31 ", "q31 added ")
    rows = [(1, f"start {item} end"), (2, f"Some text, {edited.upper()}!"), (3, words("z", 300)), (4, None), (5, ""),
            (6, "q1 q2 q3 q4 and no more"), (1, f"start {item} end")]
    items = spark.createDataFrame([(10, item), (11, "too short"), (12, None)], "item_id BIGINT, text STRING")
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = {r["doc_id"]: r for r in contaminated(docs, items).collect()}
    assert set(found) == {1, 2} and found[1]["score"] == 1.0 and 0.8 < found[2]["score"] < 1
    assert (found[1]["first_word"], found[1]["end_word"]) == (1, 41)
    assert contaminated(docs, items.where("false")).count() == 0


def test_many_alike_copies_are_all_found(spark):
    item, short = words("q", 40), words("s", 5)
    edited = item.replace("q9 ", "new ").replace("q19 ", "new ").replace("q29 ", "new ")
    rows = [(0, item), (1, short)] + [(i, edited) for i in range(2, 60)] + [(i, f"{short[:-3]} end") for i in range(60, 120)]
    items = spark.createDataFrame([(10, item), (11, short)], "item_id BIGINT, text STRING")
    found = contaminated(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), items).collect()
    assert {r["doc_id"] for r in found} == set(range(120))


def test_alignment_equals_plain_dynamic_programming():
    rng = np.random.default_rng(5)
    for _ in range(50):
        a, b = ([str(x) for x in rng.integers(0, 5, rng.integers(4, 14))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = max(0, table[i, j] + (2 if x == y else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert align(a, b)[0] == table.max() / (2 * len(a))


def test_pipeline_stages_on_odd_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").where("doc_id < 200").selectExpr("*", "1 AS size")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, f"{data_dir}/odd").checkpoint()
        assert kept.count() > 0
        if name != "shards":
            assert kept.columns == columns
            docs = kept
        if name == "near copies":
            assert kept.count() == kept.select("doc_id", "text").distinct().count()

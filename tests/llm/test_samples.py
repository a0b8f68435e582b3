"""Samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from trialdesk.llm.samples import labelled_sample


def test_sample_is_the_lowest_hashes_of_common_and_rare_labels(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 1000 == 0, "rare").otherwise("common").alias("kind"),
        F.col("id").cast("string").alias("text"))
    ranked = docs.orderBy(F.xxhash64("doc_id")).collect()
    wanted = {kind: {r.text for r in [r for r in ranked if r.kind == kind][:50]} for kind in ("rare", "common")}
    odd = spark.createDataFrame([(None, "common", "no id"), (-1, None, "no label"), (-2, "empty", None)],
                                "doc_id BIGINT, kind STRING, text STRING")
    docs = docs.unionByName(docs.limit(100)).unionByName(odd)
    drawn = labelled_sample(docs, docs, "kind", 50).collect()
    assert {kind: {r.text for r in drawn if r.label == kind} for kind in wanted} == wanted
    assert {r.label for r in drawn} == set(wanted)

"""Edited benchmark copies, mislabelled documents, clashing columns and very long texts.
All texts are made up for the tests."""

from __future__ import annotations

import time

import numpy as np

import corpus_pipeline
from trialdesk.llm.credentials import ENDPOINT, base_spans, weak_spans
from trialdesk.llm.decontamination import SIMILARITY, align, contaminated, plain_words
from trialdesk.llm.language import LanguageModel, bucket_counts, fit_language, identified


def edited(words: list[str], every: int, kind: str) -> str:
    out = []
    for i, word in enumerate(words):
        changed = i % every == every - 1
        out += {"change": ["other"], "drop": [], "add": [word, "extra"]}[kind] if changed else [word]
    return " ".join(out)


def test_edited_copies_are_found_as_by_aligning_everything(spark):
    rng = np.random.default_rng(6)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [" ".join(rng.choice(vocabulary, n)) for n in (12, 25, 40, 60)]
    texts = [" ".join(rng.choice(vocabulary, 80)) for _ in range(20)]
    for item in items:
        for every in (3, 4, 5):
            for kind in ("change", "drop", "add"):
                around = [" ".join(rng.choice(vocabulary, 30)) for _ in range(2)]
                texts.append(f"{around[0]} {edited(item.split(), every, kind)} {around[1]}")
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
            if align(plain_words(item), plain_words(text))[0] >= SIMILARITY}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id BIGINT, text STRING")
    found = {(r["doc_id"], r["item_id"]) for r in contaminated(docs, benchmark).collect()}
    assert found <= want and len(want) > 25
    assert len(found) >= 0.95 * len(want)


def test_mislabelled_documents_go(spark):
    english, german = "the cat sat on the mat and looked at the bird", "die Katze liegt auf der Wiese und schläft noch nicht"
    rows = [(i, english, "en") for i in range(20)] + [(i, german, "de") for i in range(20, 40)]
    rows += [(40, german, "en"), (41, english, None), (42, "12 34", "en"), (43, None, "de"), (44, german, "xx"),
             (45, f"{english} {german}", "en"), (46, f"{english} {german}", "de"), (47, "qq", "en")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    model = fit_language(docs.where("doc_id < 40"))
    assert {r["doc_id"] for r in identified(docs, model).collect()} == {*range(40), 41, 44, 45, 46, 47}


def test_mix_stage_keeps_columns_with_names_of_its_own(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "'one two three' AS text", "'s' AS source", "7 AS mix_copies", "8 AS Mix_size")
    kept = corpus_pipeline.mixed(spark, docs, "")
    assert kept.columns == docs.columns and kept.where("mix_copies != 7 OR mix_size != 8").isEmpty() and kept.count() > 0


def test_very_long_texts_take_seconds():
    begin = time.process_time()
    text = "a+" * 5_000_000
    assert weak_spans(text, base_spans(text)) == []
    assert ENDPOINT.findall("see git+ssh://host/x, HTTPS://a.b") == ["git+ssh://host/x,", "HTTPS://a.b"]
    counts = bucket_counts("ab cd " * 1_700_000)
    assert counts.sum() > 10_000_000
    model = LanguageModel([f"l{i}" for i in range(50)], np.ones((len(counts), 50)))
    assert model.predict(["ab cd " * 1_700_000])[0][0] == "l0"
    assert time.process_time() - begin < 40

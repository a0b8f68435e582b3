"""Operators that judge each text or page on its own.  All texts, logins and
keys are made up for the tests."""

from __future__ import annotations

import hashlib
import html
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialdesk.llm.credentials import find_credentials
from trialdesk.llm.language import UNDETERMINED, fit_language, identified, language_of
from trialdesk.llm.page_text import learn_weights, main_text, page_text
from trialdesk.llm.quality import MEASURES, fit_quality, quality_score
from trialdesk.llm.queries import document_languages, document_quality, page_articles
from trialdesk.sources.tables import read_table

DOCS = "doc_id BIGINT, text STRING, score DOUBLE, spans STRING"


def docs(spark, texts):
    """Texts as documents with extra columns named like results."""
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in enumerate(texts)], DOCS)


def test_credentials_in_odd_texts(spark):
    key = "AKIA" + "Q7" * 8
    texts = [None, "", f"é {key} é", "password: short token = 'abcdef12'", "0123456789abcdef" * 2, f"secret={'ab12' * 6}",
             "x" * 200_000 + " passwd=" + "a" * 6]
    found = {r["doc_id"]: r for r in find_credentials(docs(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert found[0]["spans"] == found[1]["spans"] == ""
    assert found[0]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found[2]["spans"] == "access:2:22"
    assert found[3]["spans"] == "assign:16:33"
    assert found[4]["spans"] == "hex:0:32"
    assert found[5]["spans"] == "assign:0:31,hex:7:31"
    assert found[6]["spans"] == "assign:200001:200014"


def test_weak_parts_count_only_together(spark):
    token = "Zx81kQp0LmN4vTy7Rw2B"
    login, apart = "username: jdoe", "." * 500
    texts = [login, token, f"{login} {token}", f"{login} {apart} {token}", f"{login} {token} https://db.example.com/x",
             f"https://db.example.com/x {login}"]
    spans = [r["spans"] for r in find_credentials(docs(spark, texts)).orderBy("doc_id").collect()]
    assert spans[:4] == ["", "", "identifier:0:14,secret:15:35", ""]
    assert "endpoint:36:60" in spans[4] and spans[5] == ""


def test_scope_runs_from_end_to_start(spark):
    secret, login = "token=" + "ab1." * 75, "user: jdoe"  # made up for the test
    texts = [f"{secret} {login}", f"{login} {secret}", f"{secret}{' ' * 200}{login}", f"{secret}{' ' * 201}{login}"]
    spans = [r["spans"] for r in find_credentials(docs(spark, texts)).orderBy("doc_id").collect()]
    assert ["identifier" in s for s in spans] == [True, True, True, False]


def test_quality_of_held_out_documents(spark, data_dir):
    scored = document_quality(spark, f"{data_dir}/sf0.01")
    labels = read_table(spark, f"{data_dir}/sf0.01", "labels").select("doc_id", "quality")
    known = scored.join(labels, "doc_id").where("held_out AND quality IS NOT NULL")
    right, n = known.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.95


def test_quality_is_learnt_from_every_labelled_document(spark):
    # Made-up texts of 1 to 12,000 letters; a tenth of them counts as bad.
    rows = spark.range(12_000).selectExpr("id AS doc_id", "repeat('a', CAST(id + 1 AS INT)) AS text",
                                          "CAST(id >= 1200 AS INT) AS quality")
    model = fit_quality(rows, rows)
    lengths = np.arange(1, 12_001) / 10
    at = MEASURES.index("word_length")
    assert abs(model.centre[at] - np.median(lengths)) <= 0.1
    assert abs(model.scale[at] - lengths.std()) < 1e-6
    predicted = rows.select("quality", (quality_score("text", model) >= 0.5).cast("int").alias("predicted"))
    assert predicted.where("quality != predicted").count() <= 2


def test_quality_without_labels_is_undecided(spark):
    labels = spark.createDataFrame([(0, None), (1, 1)], "doc_id BIGINT, quality INT")
    odd = docs(spark, [None, "", "a b c"])
    model = fit_quality(odd, labels)
    assert [r[0] for r in odd.select(quality_score("text", model)).collect()] == [0.5] * 3


def test_language_of_held_out_documents(spark, data_dir):
    found = document_languages(spark, f"{data_dir}/sf0.01").join(
        read_table(spark, f"{data_dir}/sf0.01", "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_texts_without_letters_have_no_language(spark):
    labelled = spark.createDataFrame(
        [(0, "the cat and the dog", "en"), (1, "der Hund und die Katze", "de"), (2, None, "de"), (3, "12 !?", None)],
        "doc_id BIGINT, text STRING, lang STRING")
    model = fit_language(labelled)
    assert [r[0] for r in labelled.select(language_of("text", model)["lang_pred"]).collect()] == [
        "en", "de", UNDETERMINED, UNDETERMINED]
    assert identified(labelled, model).columns == labelled.columns
    assert identified(labelled, model).count() == 2
    assert identified(labelled, fit_language(labelled.where("false"))).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a> menu words here</nav>
<div class="ad">buy this now</div><article><h1>Head &amp; title</h1><p>One  two<br>three<script>var x="</p>"</script>
<div class="cookie-notice">we use cookies</div><p>Last <b>bo</b>ld</article><div id="comments"><p>nice post</div>
<footer>&copy; someone</footer>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE, {}) == "Head & title\nOne two three\nLast bold"
    assert main_text(None, {}) == main_text("", {}) == main_text("<nav>only a menu</nav>", {}) == ""


@pytest.mark.parametrize("hidden", [
    '<span aria-hidden="true">icon <span>x</span> y</span>', '<p hidden>icon', '<p hidden>icon <b>bold</b></p>',
    '<a class="x" style="display: none">icon</a>', '<i aria-hidden="true"/>', '<ul><li hidden>icon<li></ul>',
    '<p><span hidden>icon</p>'])
def test_text_after_hidden_elements(hidden):
    assert main_text(f"<body><article><p>one</p>{hidden}<p>two</p>three</article>", {}).split() == ["one", "two", "three"]


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar"><article>{}</article>', '<body class="sidebar-left"><div>{}</div>',
    '<form><nav>menu</nav><main>{}</main></form>', '<form><p>{}</p></form>',
    '<div style="overflow:hidden" class="overflow-hidden"><p>{}</p></div>', '<article class="post no-comments">{}</article>',
    '<div class="sidebar-page"><article>{}</article><aside><article>more</article></aside></div>'])
def test_wrappers_are_no_side_parts(page):
    assert main_text(page.format("one two three"), {}) == "one two three"


@pytest.mark.parametrize("name", [
    "elementor-widget elementor-widget-text-editor", "share-price", "related-work", "notice-board", "banner-story",
    "comment-analysis", "wp-block-social", "widget"])
def test_parts_of_an_article_stay_whatever_their_names_recall(name):
    page = f'<main><article><div class="{name}"><p>one two</p></div></article></main>'
    assert main_text(page, {}) == "one two"


@pytest.mark.parametrize("name", ["comments", "comment-list", "related-posts", "ad slot", "share-buttons", "cookie-notice"])
def test_side_parts_in_an_article_are_left_out(name):
    page = f'<article><p>one two</p><div class="{name}"><p>side text</p></div><p>three</p></article>'
    assert main_text(page, {}) == "one two\nthree"


def test_very_many_open_elements_take_little_time():
    page = "<article><i>" + "<b>" * 20_000 + "<p>x</i>" * 20_000
    begin = time.process_time()
    assert main_text(page, {}).count("x") == 20_000
    assert time.process_time() - begin < 3


def test_articles_in_side_parts_stay_out():
    page = "<article>one two<div class='comments'><article>nice</article></div></article><aside><article>more</article></aside>"
    assert main_text(page, {}) == "one two"


def test_plain_parts_of_an_article_are_kept_whatever_their_weight():
    page = "<article><div>zero</div><p>one</p><div>two</div><p>three</p><div>four</div></article><div>other</div>"
    assert main_text(page, {"div": -0.9, "article": 1.0}).split() == ["zero", "one", "two", "three", "four"]


@pytest.mark.parametrize("page", ["<main>{}</main>", '<div class="content">{}</div>', "<body>{}"])
def test_adverts_in_mid_text_cut_nothing(page):
    advert = f'<div class="ad">{"<p>buy this</p>" * 50}</div>'
    assert main_text(page.format(f"<p>one two</p>{advert}<p>three four five</p>"), {}) == "one two\nthree four five"


def test_page_text_is_the_marked_article(spark, data_dir):
    pages = page_articles(spark, f"{data_dir}/sf0.01").join(
        read_table(spark, f"{data_dir}/sf0.01", "pages").select("page_id", "html"), "page_id")
    for row in pages.collect():
        marked = re.search(r"<article>(.*?)(?:</article>|\Z)", row["html"], re.DOTALL)[1]
        assert row["text"].split() == html.unescape(re.sub("<[^>]*>", " ", marked)).split()


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id BIGINT, html STRING")
    assert none.select(page_text("html", learn_weights(none))).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_signature_tree_finds_all_links(seed):
    from trialdesk.llm.signature_tree import links_between
    rng = np.random.default_rng(seed)
    base = rng.integers(-2**62, 2**62, 60)
    sets = [np.unique(np.where(rng.random(60) < rng.choice([0, 0.05, 0.15, 0.4]), rng.integers(-2**62, 2**62, 60), base))
            for _ in range(80)]
    links = links_between(sets, np.arange(80), 75)

    def components(pairs):
        name = list(range(80))
        for i, j in pairs:
            name = [name[i] if n == name[j] else n for n in name]
        return len(set(name))

    similar = [(i, j) for j in range(80) for i in range(j)
               if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))]
    assert similar and components(links) == components(similar)

"""The corpus operators over delivered tables, with production settings.

Each function takes (spark, folder) and returns one row per document, page,
query vector or finding."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialdesk.llm.credentials import find_credentials
from trialdesk.llm.decontamination import contaminated
from trialdesk.llm.language import fit_language, language_of
from trialdesk.llm.mixing import mix_sources
from trialdesk.llm.page_text import learn_weights, page_text
from trialdesk.llm.quality import fit_quality, quality_score
from trialdesk.llm.sharding import shard_documents
from trialdesk.llm.similar_documents import similar_groups
from trialdesk.llm.token_alignment import token_alignment
from trialdesk.llm.url_filter import ALLOW, BLOCK, hosts_naming, judge_urls
from trialdesk.llm.vector_copies import vector_copies
from trialdesk.llm.vector_search import top_inner_products
from trialdesk.sources.tables import read_table

#: Weights of sources in name order, taken in turn.
SOURCE_WEIGHTS = (5, 2, 1)

# Verdict, host and start of the path of each URL rule.
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]
# Words in the names of hosts that are blocked where no rule decides.
BLOCKED_HOST_TERMS = ["adult", "ads", "bets", "casino", "pills", "porn", "spam", "track", "xxx"]


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, by the CRC of their id, that classifiers never learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return find_credentials(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out third."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality(docs, labels.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages")
    return (pages.select("page_id", "url", page_text("html", learn_weights(pages)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sixteen shards of equal document counts."""
    return shard_documents(read_table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, SOURCE_WEIGHTS).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies."""
    return similar_groups(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt outside the held-out third."""
    docs = read_table(spark, folder, "documents")
    model = fit_language(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), language_of("text", model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed, by rule or else by its host."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, URL_RULES, hosts_naming(pages, BLOCKED_HOST_TERMS))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in documents."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links to near copies, and which one of each group to keep."""
    return vector_copies(read_table(spark, folder, "embeddings"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document.

    Their files lie in the folder that TOKENIZER_DIR names."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment(read_table(spark, folder, "documents"), *files)

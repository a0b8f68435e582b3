"""From raw documents to training shards.

Each stage reads what the one before it kept, written as Parquet, so a run can
be followed and a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialdesk.llm.decontamination import contaminated
from trialdesk.llm.joins import broadcast_if_small
from trialdesk.llm.language import fit_language, identified
from trialdesk.llm.mixing import mix_sources
from trialdesk.llm.queries import SOURCE_WEIGHTS
from trialdesk.llm.sharding import shard_documents
from trialdesk.llm.similar_documents import similar_groups
from trialdesk.session import shared_output_dir
from trialdesk.sources.tables import read_table

SHARDS = 16


def row_key() -> Column:
    """Tells rows apart even where ids repeat; equal rows share it."""
    return F.xxhash64("doc_id", "text")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose row key is not among ``keys``."""
    dropped = keys.select(F.col("key").alias("_dropped")).distinct().checkpoint()
    return docs.join(broadcast_if_small(dropped), row_key() == F.col("_dropped"), "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, and those surely in another than their label says."""
    return identified(docs, fit_language(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Documents without words are no copies of each other and stay."""
    groups = (similar_groups(docs.select(row_key().alias("key"), "text"), "key").where("n_shingles > 0")
              .groupBy("key").agg(F.first("component_id").alias("kept"), F.count(F.lit(1)).alias("rows")).checkpoint())
    repeated = groups.where("key = kept AND rows > 1").select(F.col("key").alias("_repeated"))
    single = without(docs, groups.where("key != kept OR rows > 1"))
    once = (docs.join(broadcast_if_small(repeated), row_key() == F.col("_repeated"))
            .dropDuplicates(["_repeated"]).select(docs.columns))
    return single.unionByName(once)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return without(docs, contaminated(docs.select(row_key().alias("key"), "text"), benchmark, "key"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the target of its source asks for."""
    prefix = "mix_"
    while any(column.lower().startswith(prefix) for column in docs.columns):
        prefix = f"_{prefix}"
    copies = F.col(f"{prefix}copies")
    return (mix_sources(docs, SOURCE_WEIGHTS, prefix=prefix).where(copies > 0)
            .withColumn(f"{prefix}copy", F.explode(F.sequence(F.lit(1), copies))).select(docs.columns))


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, copies of a text side by side."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = shared_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

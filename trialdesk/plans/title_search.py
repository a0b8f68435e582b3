"""Ranked search over study titles.

``write_index`` reads the titles once and writes an inverted index; ``search``
answers any number of queries from it.  The postings are sorted by word, so a
query reads only the parts of the files that hold its words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialdesk.functions._util import as_col
from trialdesk.plans.analysis import LATEST_STUDY_RECORDS_SQL

#: What separates words: everything but Unicode letters and decimal digits.
SEPARATORS = r"[^\p{L}\p{Nd}]+"

# BM25: how fast further occurrences of a word count less, and how much long titles are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75

#: Questions that the registry's readers ask most.
USUAL_QUERIES = (
    "asthma in children",
    "long-term follow-up of heart failure",
    "placebo-controlled breast cancer study",
    "type 2 diabetes in older adults",
    "ÉTUDE de phase II",
)


def words_of(text) -> Column:
    """The lower-case words of a text, in order."""
    return F.filter(F.split(F.lower(as_col(text)), SEPARATORS), lambda word: word != "")


def write_index(titles: DataFrame, path: str, id_col: str = "id", title_col: str = "study_title") -> None:
    """Write the index of a table with one title per id; null titles are no documents.

    ``postings`` has a row for each word of each title, ``words`` the number of
    titles that hold a word, ``totals`` the number of titles and their mean length."""
    spark, base = titles.sparkSession, path.rstrip("/")
    split = titles.where(F.col(title_col).isNotNull()).select(F.col(id_col).alias("id"), words_of(title_col).alias("words"))
    (split.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
     .groupBy("word", "id", "length").agg(F.count(F.lit(1)).alias("times"))
     # The id keeps a word that most titles hold from filling one task.
     .repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{base}/postings"))
    (spark.read.parquet(f"{base}/postings").groupBy("word").agg(F.count(F.lit(1)).alias("titles"))
     .write.parquet(f"{base}/words"))
    (split.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("mean_length"))
     .coalesce(1).write.parquet(f"{base}/totals"))


def search(spark: SparkSession, path: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """(query, rank, id, score): the k best titles of each query by BM25, ties by id.

    A title that holds no word of a query is no match.  Only the words of the
    queries and the two totals come to the driver."""
    base = path.rstrip("/")
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query STRING").select(
        "query", F.explode(F.array_distinct(words_of("query"))).alias("word"))
    words = sorted({row["word"] for row in asked.collect()})
    totals = spark.read.parquet(f"{base}/totals").first()
    mean_length = totals["mean_length"] or 1.0

    def of_queries(table: str) -> DataFrame:
        return spark.read.parquet(f"{base}/{table}").where(F.col("word").isin(words))

    rarity = F.log1p((totals["n"] - F.col("titles") + 0.5) / (F.col("titles") + 0.5))
    rare = asked.join(of_queries("words"), "word").select("query", "word", rarity.alias("rarity"))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length)
    score = F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + held_back)
    # At most one row for each word of each query.
    scored = (of_queries("postings").join(F.broadcast(rare), "word").groupBy("query", "id")
              .agg(F.round(F.sum(score), 6).alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query", "rank", "id", "score"))


# --- DuckDB reference SQL: a full scan of the titles ------------------------------

_WORDS = "list_filter(regexp_split_to_array(lower({}), '[^\\p{{L}}\\p{{Nd}}]+'), lambda x: x <> '')"
_QUERIES = ", ".join(f"('{query}')" for query in USUAL_QUERIES)

SEARCH_STUDY_TITLES_SQL = (
    f"WITH l AS ({LATEST_STUDY_RECORDS_SQL}),\n"
    f"t AS (SELECT id, {_WORDS.format('study_title')} AS words FROM l WHERE study_title IS NOT NULL),\n"
    "a AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM t),\n"
    f"q AS (SELECT DISTINCT query, unnest({_WORDS.format('query')}) AS word FROM (VALUES {_QUERIES}) v(query)),\n"
    "f AS (SELECT q.query, q.word, t.id, len(t.words) AS w, len(list_filter(t.words, lambda x: x = q.word)) AS f "
    "FROM q JOIN t ON list_contains(t.words, q.word)),\n"
    "d AS (SELECT *, count(*) OVER (PARTITION BY query, word) AS held FROM f),\n"
    "s AS (SELECT query, id, round(sum(ln(1 + (n - held + 0.5) / (held + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * w / mean))), 6) "
    "AS score FROM d, a GROUP BY 1, 2)\n"
    "SELECT query, CAST(rank AS INTEGER) AS rank, id, score FROM (SELECT *, row_number() OVER "
    "(PARTITION BY query ORDER BY score DESC, id) AS rank FROM s) WHERE rank <= 10")

"""Near-duplicate texts by word shingles, found exactly with prefix filtering.

Two texts that share most of their shingles also share one of the first few, if
all texts list theirs in the same order.  With the rarest first, such a shingle
joins few texts.  How rare a shingle is comes from a table of counts of fixed
size, in which shingles with equal remainders count together: that can cost
time, but no pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pieces between characters that are neither letters nor decimal digits.
NON_WORD_PATTERN = r"[^\p{L}\p{Nd}]+"
WORD_CHARACTER = r"[\p{L}\p{Nd}]"
#: Length of the table of counts.
COUNTS = 2**18


def words_of(col) -> Column:
    """Lower-cased words: the pieces between non-letter, non-digit characters."""
    return F.filter(F.split(F.lower(col), NON_WORD_PATTERN), lambda w: w != F.lit(""))


def word_shingles(words: Column, size: int = 3) -> Column:
    """Distinct 64-bit hashes of the runs of ``size`` consecutive words of a word array
    (of the whole word list when shorter)."""
    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, size), " "))))

    # Inside an array the words are a variable of the function, so a text is split once and not for each run.
    return F.flatten(F.transform(F.array(words), hashes))


def shingle_counts(texts: DataFrame, shingles: str) -> np.ndarray:
    """How many shingles of all texts have each remainder by ``COUNTS``."""
    found = (texts.select(F.explode(shingles).alias("s")).groupBy(F.pmod("s", F.lit(COUNTS)).alias("at"))
             .agg(F.count(F.lit(1)).alias("n")).toPandas())
    counts = np.zeros(COUNTS, dtype=np.int64)
    counts[found["at"].to_numpy(dtype=np.int64)] = found["n"]
    return counts


def rarest_first(texts: DataFrame, shingles: str, counts: np.ndarray) -> DataFrame:
    """The rows with the non-empty array ``shingles`` in one order for all texts, rare ones first."""

    def ordered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            flat, sizes = np.concatenate(batch[shingles].to_numpy()), batch[shingles].map(len).to_numpy()
            order = np.lexsort((flat, counts[flat % COUNTS], np.repeat(np.arange(len(sizes)), sizes)))
            batch[shingles] = np.split(flat[order], np.cumsum(sizes)[:-1])
            yield batch

    return texts.mapInPandas(ordered, texts.schema)


def similar_pairs(docs: DataFrame, key: str, text: str, threshold: float = 0.8, shingle_size: int = 3) -> DataFrame:
    """(key_a, key_b, similarity) for all pairs of different keys, key_a < key_b,
    with some texts of theirs at Jaccard similarity >= ``threshold``; the
    highest such similarity is reported."""
    texts = (docs.where(F.col(key).isNotNull() & F.lower(text).rlike(WORD_CHARACTER))
             .select(F.col(key).alias("k"), F.lower(text).alias("text")))
    shingled = lambda rows: rows.select("k", word_shingles(words_of("text"), shingle_size).alias("sh"))
    ordered = rarest_first(shingled(texts.distinct()), "sh", shingle_counts(shingled(texts), "sh"))
    # Similar sets share at least this part of the larger one, so one of the shingles before it is shared too.
    # The small number keeps products like 0.8 * 15 from being rounded up.
    first = F.size("sh") - F.ceil(F.size("sh") * threshold - 1e-9).cast("int") + 1
    keyed = ordered.select("k", "sh", F.posexplode(F.slice("sh", F.lit(1), first)).alias("at", "s"))
    a, b = keyed.alias("a"), keyed.alias("b")
    size_a, size_b = F.size("a.sh"), F.size("b.sh")
    # If this is the first shingle that they share, they share no more than the shorter rest.
    most = F.least(size_a - F.col("a.at"), size_b - F.col("b.at"))
    shared = F.array_intersect("a.sh", "b.sh")
    similarity = F.size(shared) / (size_a + size_b - F.size(shared))
    pairs = (a.join(b, (F.col("a.s") == F.col("b.s")) & (F.col("a.k") < F.col("b.k"))
                    & (most >= (size_a + size_b - most) * threshold - 1e-9)
                    & (similarity >= threshold) & (F.get(shared, F.lit(0)) == F.col("a.s")))
             .select(F.col("a.k").alias("key_a"), F.col("b.k").alias("key_b"), similarity.alias("similarity")))
    return pairs.groupBy("key_a", "key_b").agg(F.max("similarity").alias("similarity"))

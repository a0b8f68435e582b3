"""Text that repeats itself: periodic runs of words, and the text without them.

Generated and scraped pages often hold a phrase or a whole block again and
again, with no copy elsewhere that a comparison of documents could find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialdesk.llm.repeats import runs_of

#: Least words of a run.
MIN_WORDS = 12
#: Words of the texts that are searched together; a longer text is searched on its own.
WORDS_AT_ONCE = 1 << 18


def runs_by_text(texts: list[list[bytes]], min_words: int) -> list[np.ndarray]:
    """The runs (start, length, period) of each text's words."""
    lengths = np.array([len(words) for words in texts])
    starts = np.cumsum(lengths) - lengths
    codes, words = pd.factorize(np.array([word for text in texts for word in text], object))
    # Equal words of different texts get different codes, so no run leaves its text.
    runs = runs_of(codes + np.repeat(np.arange(len(texts)), lengths) * len(words), min_words)
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    runs[:, 0] -= starts[owner]
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [runs[i:j] for i, j in zip(cuts, cuts[1:])]


def collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by one space, of each run only the first period."""
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def periodic_text(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed) of every document.

    ``runs`` holds (start, length, period) of each stretch of at least
    ``min_words`` words that repeats with its smallest period at least twice
    and goes no further to either side, by start, then period; words lie
    between ASCII white space and are numbered from 0.  ``collapsed`` is the
    text with only the first period of each run.  Null and empty texts have no
    runs and an empty text; repeated rows are each answered; other columns are
    ignored."""

    def answers(ids: list, texts: list[list[bytes]]) -> pd.DataFrame:
        runs = runs_by_text(texts, min_words)
        return pd.DataFrame({
            "id": pd.array(ids, "Int64"),
            "runs": [[dict(zip(("start", "length", "period"), run)) for run in found.tolist()] for found in runs],
            "collapsed": [collapsed(words, found) for words, found in zip(texts, runs)]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                words = text.encode().split() if text else []
                if held and held + len(words) > WORDS_AT_ONCE:
                    yield answers(ids, texts)
                    ids, texts, held = [], [], 0
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(words)
                held += len(words)
        if ids:
            yield answers(ids, texts)

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return (source.mapInPandas(search, "id BIGINT, runs ARRAY<STRUCT<start BIGINT, length BIGINT, period BIGINT>>, "
                                       "collapsed STRING").withColumnRenamed("id", id_col))


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the number of its runs, the longest one (ties: the
    first, then the shortest period; null without runs), and SHA-256 digests of
    all runs and of the collapsed text, by which two versions are compared."""
    found = periodic_text(docs, id_col=id_col, text_col=text_col)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("top")["col2"]).alias("start"),
        F.col("top")["length"].alias("length"), (-F.col("top")["col3"]).alias("period"),
        F.floor(F.lit(1000) * F.col("top")["length"] / -F.col("top")["col3"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

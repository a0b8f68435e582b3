"""Document quality by pairwise ranking.

A Bradley-Terry model gives each text a strength, a weighted sum of simple
measures of its words and characters; the better text of a pair is preferred
with probability sigmoid(difference of strengths).  The weights minimise the
logistic loss over pairs of one good and one bad labelled document.  A quantile
of the strengths, at the labelled share of bad documents, becomes score 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pairs for each labelled document of the commoner kind, on average.
PAIRS_PER_ROW = 10
#: Quantiles may be off by this share of all labelled documents.
QUANTILE_ERROR = 1e-5

MEASURES = ("log_words", "distinct_words", "repeated_next_words", "distinct_lines", "word_length",
            "capitals", "digits", "symbols", "exclamations", "words_without_letters")

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
HAS_LETTER_OR_DIGIT = re.compile(r"[^\W_]")


def measures(text: str | None) -> list[float]:
    """The measures of one text; all zero for a text without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(MEASURES)
    raw = text.encode("utf-8", "replace")
    lines = [line for line in text.split("\n") if line.strip()]
    counted = {w: 0 for w in words}
    share = lambda chars: (len(raw) - len(raw.translate(None, chars))) / len(raw)
    bare = {w for w in counted if not HAS_LETTER_OR_DIGIT.search(w)}
    return [np.log1p(len(words)), len(counted) / len(words),
            sum(map(str.__eq__, words, words[1:])) / len(words),
            len(set(lines)) / len(lines), sum(map(len, words)) / len(words) / 10,
            share(CAPITALS), share(DIGITS), share(SYMBOLS), share(b"!"),
            sum(w in bare for w in words) / len(words) if bare else 0.0]


@dataclass(frozen=True)
class QualityModel:
    """Centre, scale and weight of each measure, and the strength scored 0.5."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strengths(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.scale, -8, 8) @ self.weights

    def scores(self, texts: pd.Series) -> np.ndarray:
        rows = np.array([measures(t) for t in texts], dtype=float).reshape(-1, len(MEASURES))
        return 1 / (1 + np.exp(np.clip(self.threshold - self.strengths(rows), -500, 500)))


def labelled_pairs(rows: DataFrame, counts: dict[int, int], pairs_per_row: int) -> DataFrame:
    """(gap): the differences of measures, good less bad, for pairs of one good and one bad document.

    Documents are dealt to cells by their ids, and those of a cell are paired.  The rarer kind goes to
    several cells each, so that a cell holds about ``pairs_per_row`` of both however uneven the labels are."""
    rare, common = sorted(counts, key=counts.get)
    cells = max(1, counts[common] // pairs_per_row)
    copies = {common: 1, rare: max(1, round(pairs_per_row * cells / counts[rare]))}
    good, bad = (rows.where(F.col("label") == label)
                 .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies[label]))))
                 .select(F.pmod(F.xxhash64("id", "copy"), F.lit(cells)).alias("cell"), F.array(*MEASURES).alias(name))
                 for label, name in ((1, "good"), (0, "bad")))
    return good.join(bad, "cell").select(F.zip_with("good", "bad", lambda g, b: g - b).alias("gap"))


def bradley_terry(pairs: DataFrame, penalty: float = 1e-3) -> np.ndarray:
    """Weights that minimise the penalised logistic loss of the differences ``gap``."""
    won = pairs.select(array_to_vector("gap").alias("features"), F.lit(1.0).alias("label"))
    return LogisticRegression(fitIntercept=False, standardization=False, regParam=penalty,
                              tol=1e-9).fit(won).coefficients.toArray()


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", pairs_per_row: int = PAIRS_PER_ROW) -> QualityModel:
    """Learn from all documents with label 1 (good) or 0 (bad).

    Null labels and texts are left out.  Without documents of both kinds
    nothing can be compared, and the model gives every text a score of 0.5."""
    known = (labels.where(F.col(label_col).isin(0, 1))
             .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([measures(t) for t in batch["text"]], columns=MEASURES, dtype=float)
            yield found.assign(id=batch["id"].to_numpy())

    schema = ", ".join([*(f"{m} DOUBLE" for m in MEASURES), f"id {texts.schema['id'].dataType.simpleString()}"])
    # Only the measures are joined with the labels, so no text is shuffled.
    rows = texts.mapInPandas(measure, schema).join(known, "id").persist()
    counts = {r.label: r.n for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        rows.unpersist()
        width = len(MEASURES)
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    centre = np.array(rows.approxQuantile(list(MEASURES), [0.5], QUANTILE_ERROR))[:, 0]
    scale = np.array(rows.agg(*[F.stddev_pop(m) for m in MEASURES]).first())
    scale = np.where(scale > 0, scale, 1.0)
    scaled = rows.select("id", "label", *[
        F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (F.col(m) - float(c)) / float(s))).alias(m)
        for m, c, s in zip(MEASURES, centre, scale)])
    weights = bradley_terry(labelled_pairs(scaled, counts, pairs_per_row))
    strength = sum(F.col(m) * float(w) for m, w in zip(MEASURES, weights))
    # The strengths on both sides of the border, if there are as many below it as bad documents.
    places = [(counts[0] + side) / sum(counts.values()) for side in (-0.5, 0.5)]
    border = scaled.select(strength.alias("strength")).approxQuantile("strength", places, QUANTILE_ERROR)
    rows.unpersist()
    return QualityModel(centre, scale, weights, float(np.mean(border)))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Score of a text from 0 to 1; null and empty texts are scored like a text without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text)

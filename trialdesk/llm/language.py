"""Language identification with multinomial naive Bayes.

Texts are reduced to lower-case letters and single spaces; every run of one,
two and three characters is hashed into a fixed number of buckets.  The model
is one matrix, the log probability of each bucket in each language, broadcast
to the executors; texts are sparse rows of counts, and their scores the product
of the two.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialdesk.llm.samples import labelled_sample

#: Documents of each language to learn from, and hash buckets for character runs.
ROWS_PER_LANGUAGE = 1000
BUCKETS = 1 << 14
# Characters counted at once.
PIECE = 1 << 16
# Texts scored at once.
ROWS_AT_ONCE = 8
#: A label is wrong if more than this part of the text is in another language.
OTHER_LANGUAGE = 0.75

UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def bucket_counts(text: str | None) -> np.ndarray:
    """How many character runs of a text fall into each hash bucket; none if it has no letter.

    Long texts are counted in pieces, so memory does not grow with the runs."""
    counts = np.zeros(BUCKETS, np.int64)
    letters = NOT_LETTERS.sub(" ", (text or "").lower())
    if not any(map(str.isalpha, letters)):
        return counts
    codes = np.frombuffer(f" {letters.strip()} ".encode("utf-32-le", "replace"), np.uint32)
    for start in range(0, len(codes), PIECE):
        part = codes[start : start + PIECE + 2]
        one = part * np.uint32(2654435761)
        two = (one[:-1] ^ part[1:]) * np.uint32(2246822519)
        three = (two[:-1] ^ part[2:]) * np.uint32(3266489917)
        runs = np.concatenate([one[:PIECE], two[:PIECE], three[:PIECE]]) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        counts += np.bincount(runs, minlength=BUCKETS)
    return counts


class LanguageModel:
    """Languages and the log probability of every bucket in each of them."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + 0.5
        prob = smoothed / smoothed.sum(axis=0)
        self.log_prob = np.log(prob)
        # What a character run of language i scores in language j on average.
        self.mean_score = prob.T @ self.log_prob

    def score(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The log probability of each text in each language, and how many character runs it has.

        The texts' bucket counts, a sparse matrix, are multiplied with the model some rows at a time."""
        scores, runs = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), ROWS_AT_ONCE):
            counts = np.stack([bucket_counts(t) for t in texts[start : start + ROWS_AT_ONCE]])
            part = slice(start, start + len(counts))
            row, bucket = np.nonzero(counts)
            times = counts[row, bucket]
            runs[part] = counts.sum(axis=1)
            for i in range(len(self.languages)):
                scores[part, i] = np.bincount(row, times * self.log_prob[bucket, i], len(counts))
        return scores, runs

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text, all being equally likely beforehand, and its probability."""
        scores, runs = self.score(texts)
        return [(self.languages[row.argmax()], float(1 / np.exp(row - row.max()).sum())) if n and len(row)
                else (UNDETERMINED, 0.0) for row, n in zip(scores, runs)]

    def belongs(self, texts: Sequence[str | None], labels: Sequence[str | None]) -> list[bool]:
        """Whether each text has a language, and one that its label does not contradict.

        A text in language p scores higher in p than in q, one in q lower, both by a
        known mean per character run.  Where a text stands between the two tells
        which part of it is in p.  Text quoted in another language changes nothing,
        nor does a short text that is like neither."""
        place = {language: i for i, language in enumerate(self.languages)}
        result = []
        for row, n, label in zip(*self.score(texts), labels):
            if not n or not len(row):
                result.append(False)
                continue
            p, q = int(row.argmax()), place.get(label)
            if q is None or p == q:
                result.append(True)
                continue
            mean = self.mean_score
            in_p, in_q = mean[p, p] - mean[p, q], mean[q, p] - mean[q, q]
            result.append(bool((row[p] - row[q]) / n - in_q < OTHER_LANGUAGE * (in_p - in_q)))
        return result


def fit_language(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                 rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Count character runs in a bounded sample of documents of each language.

    Rows with a null language or text are left out.  Without any labelled
    document the model knows no language and rejects every text."""
    sample = labelled_sample(docs, docs, lang_col, rows_per_language, id_col, text_col)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["label"], batch["text"]):
                sums[lang] = sums.get(lang, 0) + bucket_counts(text)
        for lang, total in sums.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    found = (sample.mapInPandas(count, "lang STRING, bucket INT, n BIGINT")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    counts = np.zeros((BUCKETS, len(languages)))
    counts[found["bucket"], np.searchsorted(languages, found["lang"])] = found["n"]
    return LanguageModel(languages, counts)


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """A struct (lang_pred, score) for a text.

    Null texts and texts without a letter are ``und`` with score 0."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred STRING, score DOUBLE")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(texts.tolist()), columns=["lang_pred", "score"])

    return predict(text)


def identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents in a language that can be told and is theirs, all columns unchanged.

    Dropped are texts without a letter, and those of which most is in another
    language than their label says: they would be counted and mixed with texts
    that they are nothing like.  Labels that are null or unknown to the model
    contradict nothing; each of several equal rows is judged alike."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def belongs(texts: pd.Series, labels: pd.Series) -> pd.Series:
        return pd.Series(shared.value.belongs(texts.tolist(), labels.tolist()), dtype=bool)

    return docs.where(belongs(docs[text_col], docs[lang_col]))

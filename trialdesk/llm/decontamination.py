"""Benchmark items copied into training documents, also edited or paraphrased.

Every run of four words of an item is a seed, and so are two pairs of words with
one word between them, which an edit of every third word leaves whole.  Both kinds
look alike, so a word added or left out between the pairs changes nothing either.
Documents are read once, and the passages around seeds are compared with every
item that has one of those seeds.
A common phrase brings many items to a passage, so items of which too few words
occur there to reach the least score are set aside first, which loses no copy.
Smith-Waterman alignment then scores the longest common stretch, allowing for
words changed, added and left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialdesk.llm.shingles import mixed, sequence_hashes, word_hashes
from trialdesk.session import checkpoint_dir

SEED_WORDS = 4
#: Least share of the score of a perfect copy.
SIMILARITY = 0.5
#: Items searched for in one reading of the documents.
ITEMS_PER_SCAN = 100_000

MATCH, MISMATCH, GAP = 2, -1, 1
WORD = re.compile(r"[^\W_]+")
COPIES = "id BIGINT, item_id BIGINT, score DOUBLE, first_word INT, end_word INT"


def plain_words(text: str | None) -> list[str]:
    """Lower-case runs of letters and digits."""
    return WORD.findall((text or "").lower())


def word_codes(words: list[str], length: int = 1) -> np.ndarray:
    """Hashes of all runs of ``length`` words; none in a shorter text."""
    return sequence_hashes([w.encode("utf-8", "replace") for w in words] if len(words) >= length else [],
                           length).view(np.int64)


def seeds_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The seeds of a text and the word at which each starts."""
    codes = word_hashes([w.encode("utf-8", "replace") for w in words])
    found = []
    for offsets in ((0, 1, 2, 3), (0, 1, 3, 4)):
        n = max(0, len(codes) - offsets[-1])
        found.append((mixed([codes[i : i + n] for i in offsets]).view(np.int64), np.arange(n)))
    seeds, starts = map(np.concatenate, zip(*found))
    return seeds, starts


class Items(NamedTuple):
    """Benchmark items, to be looked up by seed."""

    ids: np.ndarray
    texts: list[str]
    codes: np.ndarray  # of the words of all items, one item after the other
    ends: np.ndarray  # item i has the codes from ends[i] to ends[i + 1]
    seeds: np.ndarray  # sorted
    owners: np.ndarray  # the item of each seed

    @classmethod
    def of(cls, rows: pd.DataFrame) -> Items:
        """From rows (item_id, item, codes, seeds), at least one."""
        seeds = np.concatenate(rows["seeds"].to_list())
        order = np.argsort(seeds, kind="stable")
        return cls(rows["item_id"].to_numpy(np.int64), rows["item"].to_list(), np.concatenate(rows["codes"].to_list()),
                   np.cumsum([0, *map(len, rows["codes"])]), seeds[order],
                   np.repeat(np.arange(len(rows)), [len(s) for s in rows["seeds"]])[order])

    def possible(self, seeds: np.ndarray, words: list[str]) -> np.ndarray:
        """The items with any of the seeds that can reach the least score in a passage.

        A score is at most the share of the item's words that the passage has."""
        ranges = zip(np.searchsorted(self.seeds, seeds), np.searchsorted(self.seeds, seeds, "right"))
        items = np.unique(np.concatenate([self.owners[a:b] for a, b in ranges]))
        sizes = self.ends[items + 1] - self.ends[items]
        codes = np.concatenate([self.codes[self.ends[i] : self.ends[i + 1]] for i in items])
        present = np.add.reduceat(np.isin(codes, word_codes(words)).astype(int), np.cumsum(sizes) - sizes)
        return items[present >= SIMILARITY * sizes]


def align(item: list[str], passage: list[str]) -> tuple[float, int, int]:
    """Smith-Waterman: share of the perfect score, first and last + 1 word of the copy.

    One row of the matrix is filled at a time.  A gap along the row costs the
    same for each word, so a running maximum finds the best place to open it."""
    number = {w: i for i, w in enumerate(dict.fromkeys(item))}
    codes = np.array([number.get(w, -1) for w in passage])
    drift = GAP * np.arange(len(codes) + 1)
    above, begins = np.zeros(len(codes) + 1, int), np.arange(len(codes) + 1)
    best, first, last = 0, 0, 0
    for word in item:
        step = np.where(codes == number[word], MATCH, MISMATCH)
        down, across = above - GAP, above[:-1] + step
        scores, starts = np.maximum(down, 0), np.where(down > 0, begins, np.arange(len(begins)))
        better = across > scores[1:]
        scores[1:][better], starts[1:][better] = across[better], begins[:-1][better]
        level = np.maximum.accumulate(scores + drift)
        opened = np.maximum.accumulate(np.where(scores + drift == level, np.arange(len(level)), 0))
        above, begins = level - drift, starts[opened]
        end = int(above.argmax())
        if above[end] > best:
            best, first, last = int(above[end]), int(begins[end]), end
    return best / (MATCH * len(item)), first, last


def copies_of(docs: DataFrame, items: Items) -> DataFrame:
    """(id, item_id, score, first_word, end_word): the copy of an item in each passage of documents (id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    margin = int(np.diff(items.ends).max())

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                words = plain_words(text)
                seeds, starts = seeds_of(words)
                place = np.searchsorted(known.seeds, seeds)
                hits = np.flatnonzero(known.seeds[np.minimum(place, len(known.seeds) - 1)] == seeds)
                hits = hits[np.argsort(starts[hits], kind="stable")]
                for group in np.split(hits, np.flatnonzero(np.diff(starts[hits]) > margin) + 1) if len(hits) else []:
                    start = max(0, int(starts[group[0]]) - margin)
                    passage = words[start : starts[group[-1]] + SEED_WORDS + 1 + margin]
                    for i in known.possible(np.unique(seeds[group]), passage):
                        score, first, last = align(known.texts[i].split(), passage)
                        if score >= SIMILARITY:
                            found.append((doc_id, known.ids[i], score, start + first, start + last))
            yield pd.DataFrame(found, columns=["id", "item_id", "score", "first_word", "end_word"])

    return docs.mapInPandas(scan, COPIES)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text",
                 items_per_scan: int = ITEMS_PER_SCAN) -> DataFrame:
    """(doc_id, item_id, score, first_word, end_word): the best copy of each item in each document.

    Words are runs of letters and digits, in any case.  Items of fewer than four
    words are not searched for: they occur by chance.  Null texts hold nothing;
    repeated rows give one result for their id."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spark = docs.sparkSession

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [plain_words(t) for t in batch["text"]]
            yield pd.DataFrame({"item_id": batch["item_id"], "item": [" ".join(w) for w in words],
                                "codes": [word_codes(w) for w in words],
                                "seeds": [np.unique(seeds_of(w)[0]) for w in words]})

    items = (benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
             .where("item_id IS NOT NULL")
             .mapInPandas(prepare, "item_id BIGINT, item STRING, codes ARRAY<BIGINT>, seeds ARRAY<BIGINT>")
             .where(F.size("seeds") > 0).checkpoint())
    scans = -(-items.count() // items_per_scan)
    found = spark.createDataFrame([], COPIES)
    for scan in range(scans):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(scans)) == scan).toArrow().to_pandas()
        if len(part):
            found = found.unionByName(copies_of(texts, Items.of(part)))
    best = F.max_by(F.struct("score", "first_word", "end_word"), F.struct("score", -F.col("first_word"))).alias("best")
    return found.groupBy("id", "item_id").agg(best).select(F.col("id").alias(id_col), "item_id", "best.*")

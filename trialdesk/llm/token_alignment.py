"""How two tokenizers cut the same texts, token by token.

Models with different vocabularies are compared, and knowledge moved from one
to the other, along tokens that cover the same bytes.  For each document this
gives the smallest groups of tokens that cover the same bytes on both sides, and
how usual its overlaps of two token ids are in the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialdesk.llm.joins import broadcast_if_small
from trialdesk.llm.token_ends import overlaps
from trialdesk.session import shared_output_dir

#: Bytes of the texts that are aligned together; a longer text is aligned on its own.
BYTES_AT_ONCE = 1 << 21
#: Most id pairs whose counts are broadcast, at some 50 bytes each; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000

#: How byte-level vocabularies cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = ("id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups STRING, groups_sha256 STRING, "
          "pairs ARRAY<STRUCT<pair: BIGINT, times: BIGINT>>")


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others as the letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevelTokens:
    """A byte-level BPE from a tokenizer's JSON file; special tokens are plain text.

    Its vocabulary is numbered in merge order, which is what tiktoken, several
    times faster, needs to know.  Tiktoken cannot cut very long runs of white
    space; those texts are left to the tokenizer of the file itself."""

    def __init__(self, content: bytes) -> None:
        self.content = content.decode()
        known = json.loads(self.content)
        special = {token["content"] for token in known["added_tokens"]}
        letters = byte_of_letter()
        ranks = {bytes(letters[c] for c in token): i for token, i in known["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.sizes[i] = len(token)

    @cached_property
    def own(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.content)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special=set(), disallowed_special=()).astype(np.int64)
        except ValueError:
            return np.array(self.own.encode(text, add_special_tokens=False).ids, np.int64)


class PieceTokens:
    """A sentence-piece model, which puts a space before each text."""

    def __init__(self, content: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        self.bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
                      for p in pieces]
        self.sizes = np.array([len(b) for b in self.bytes])

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; none where their bytes are not those of the text, as for U+2581 itself."""
        found = self.model.encode(texts, num_threads=1)
        return [np.array(ids if b"".join([self.bytes[i] for i in ids]) == f" {text}".encode() else [], np.int64)
                for ids, text in zip(found, texts)]


@lru_cache
def digits(n: int) -> np.ndarray:
    """The numbers below n in decimal letters, one row each, with zero bytes before them."""
    width = len(str(n - 1))
    return np.array([str(i).rjust(width, "\0").encode() for i in range(n)], f"S{width}").view(np.uint8).reshape(n, width)


def written_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray,
                   ids_below: int) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;a3|b2,b3;`` as bytes, for all groups, and the place after each group."""
    a_in, b_in = np.bincount(a_group), np.bincount(b_group)
    a_end, b_end = np.cumsum(a_in), np.cumsum(b_in)
    place_a = np.arange(len(a_ids)) + (b_end - b_in)[a_group]
    place_b = np.arange(len(b_ids)) + a_end[b_group]
    ids, after = np.empty(len(a_ids) + len(b_ids), np.int64), np.full(len(a_ids) + len(b_ids), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a_ids, b_ids
    after[place_a[a_end - 1]], after[place_b[b_end - 1]] = ord("|"), ord(";")
    letters = np.concatenate([digits(ids_below)[ids], after[:, None]], axis=1)
    ends = np.cumsum(np.count_nonzero(letters, axis=1))
    return letters[letters != 0], ends[place_b[b_end - 1]]


def aligned(ids: list, texts: list[str], a: ByteLevelTokens, b: PieceTokens, with_groups: bool) -> pa.RecordBatch:
    """One row for each text, from one merge of the token ends of all of them."""
    b_parts = b.ids(texts)
    a_parts = [a.ids(f" {text}") if len(part) else part for text, part in zip(texts, b_parts)]
    n_a, n_b = (np.array([len(part) for part in parts]) for parts in (a_parts, b_parts))
    a_ids, b_ids = np.concatenate(a_parts), np.concatenate(b_parts)
    in_a, in_b, a_group, b_group = overlaps(np.cumsum(a.sizes[a_ids]), np.cumsum(b.sizes[b_ids]))

    # Every text ends a group, so the groups of a text are those up to its last token.
    last = np.cumsum(n_a)
    groups_to = np.append(a_group + 1, 0)[last - 1] * (last > 0)
    groups_from = np.append(0, groups_to[:-1])
    text, ends = written_groups(a_ids, b_ids, a_group, b_group, max(len(a.sizes), len(b.sizes)))
    ends = np.append(0, ends)
    lines = [text[ends[i] : ends[j] - 1].tobytes() if i < j else b"" for i, j in zip(groups_from, groups_to)]

    owner = np.repeat(np.arange(len(texts)), n_a)[in_a]
    size = len(a.sizes) * len(b.sizes)
    keys, times = np.unique(owner * size + a_ids[in_a] * len(b.sizes) + b_ids[in_b], return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * size).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(keys % size), pa.array(times)], ["pair", "times"])
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array(n_a), pa.array(n_b), pa.array(groups_to - groups_from),
        pa.array(np.bincount(owner, minlength=len(texts))),
        pa.array([line.decode() if with_groups else None for line in lines], pa.string()),
        pa.array([hashlib.sha256(line).hexdigest() if line else "" for line in lines]),
        pa.ListArray.from_arrays(pa.array(offsets), pairs)],
        ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "groups_sha256", "pairs"])


def token_groups(docs: DataFrame, byte_level_file: str, piece_file: str, with_groups: bool = True,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens in the smallest groups that cover the same bytes.

    Columns: the id, ``n_a`` and ``n_b`` tokens of the byte-level and the piece
    vocabulary, ``n_groups``, ``n_links`` (overlapping tokens), ``groups`` as
    ``a1,a2|b1;a3|b2,b3`` in ids, or null without ``with_groups``, its SHA-256,
    and how often each pair of ids overlaps (``a * pieces + b``).  Both
    tokenizers read the text after a space.  Null and empty texts, and those
    that the pieces do not give back byte for byte, have no tokens: zeros and
    empty texts.  The files are read by the driver, a few MB in all."""
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast([Path(path).read_bytes() for path in (byte_level_file, piece_file)])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteLevelTokens(files.value[0]), PieceTokens(files.value[1])
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                size = len(text or "")
                if texts and held + size > BYTES_AT_ONCE:
                    yield aligned(ids, texts, a, b, with_groups)
                    ids, texts, held = [], [], 0
                ids.append(doc_id)
                texts.append(text or "")
                held += size
        if texts:
            yield aligned(ids, texts, a, b, with_groups)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(align, SCHEMA).withColumnRenamed("id", id_col))


def token_alignment(docs: DataFrame, byte_level_file: str, piece_file: str,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``token_groups`` without the groups' text, and with two measures of how usual the overlaps are.

    A pair's count is its number of overlaps in all documents.  ``n_best`` counts
    a document's overlaps whose pair is the most frequent one of its piece, ties
    included, and ``count_sum`` adds up the counts of all its overlaps."""
    spark = docs.sparkSession
    with open(piece_file, "rb") as f:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=f.read()).get_piece_size()
    path = shared_output_dir(spark, "token-groups")
    (token_groups(docs, byte_level_file, piece_file, False, id_col, text_col).drop("groups")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path)
    links = rows.select("row", F.inline("pairs"))
    counts = links.groupBy("pair").agg(F.sum("times").alias("count")).checkpoint()
    best = counts.groupBy((F.col("pair") % pieces).alias("piece")).agg(F.max("count").alias("best"))
    rated = (counts.join(broadcast_if_small(best), F.col("pair") % pieces == F.col("piece"))
             .select("pair", "count", (F.col("count") == F.col("best")).alias("is_best")).checkpoint())
    usual = (links.join(broadcast_if_small(rated, BROADCAST_PAIRS), "pair")
             .groupBy("row").agg(F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
                                 F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    none = F.lit(0).cast("long")
    return rows.drop("pairs").join(usual, "row", "left").select(
        id_col, "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")

"""Exact top-k inner products with a bit-sliced index.

Vectors are quantised to integers and indexed by block: bit j of attribute d
of every vector in the block is one bitmap.  A query's scores for the whole
block are then a sum of bitmaps, each weighted by a bit of the query, which
carry-save adders reduce to one bitmap per bit of the score.  Reading those
from the most significant down splits the rows into taken, undecided and
rejected until k are chosen; rows still tied at the end are resolved by id.

Blocks hold a bounded number of rows and queries stream past them, so memory
does not depend on the number of vectors or queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one index block, on average, and the copies of each block among which queries are dealt.
BLOCK_ROWS = 32_768
STRIPES = 4

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def quantise(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * scale).astype(np.int64)


def bitmap(flags: np.ndarray) -> np.ndarray:
    """One bit per row in 64-bit words, the last word padded with zeros."""
    packed = np.packbits(flags, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)


class BitSlicedIndex:
    """Bitmaps of the bits of each attribute, of integer rows sorted by id."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, rows = ids[order], rows[order]
        self.low = rows.min(axis=0)
        above = rows - self.low  # never negative, so plain binary
        self.slices = [[bitmap((above[:, d] >> j) & 1 == 1) for j in range(int(above[:, d].max()).bit_length())]
                       for d in range(rows.shape[1])]
        self.present = bitmap(np.ones(len(rows), bool))

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """The bitmaps of the scores, lowest bit first, and what to add to them.

        A negative weight -w is applied as w times the complement of the
        slice, which differs from it by a constant."""
        offset = int(query @ self.low)
        columns: dict[int, list[np.ndarray]] = {}
        for weight, slices in zip(query.tolist(), self.slices):
            size = abs(weight)
            for j, bits in enumerate(slices):
                if weight < 0:
                    offset -= size << j
                    bits = bits ^ ALL
                for b in range(size.bit_length()):
                    if size >> b & 1:
                        columns.setdefault(b + j, []).append(bits)
        out, place = [], 0
        while columns:
            addends = columns.pop(place, [])
            carries = columns.setdefault(place + 1, [])
            while len(addends) > 2:  # three bitmaps of one place become a sum and a carry
                a, b, c = addends.pop(), addends.pop(), addends.pop()
                half = a ^ b
                carries.append((a & b) | (half & c))
                addends.append(half ^ c)
            if len(addends) == 2:
                a, b = addends
                carries.append(a & b)
                addends = [a ^ b]
            out.append(addends[0] if addends else np.zeros_like(self.present))
            if not carries:
                del columns[place + 1]
            place += 1
        return out, offset

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best rows; ties go to smaller ids."""
        slices, offset = self.scores(query)
        taken, open_rows = np.zeros_like(self.present), self.present
        for bits in reversed(slices):
            high = open_rows & bits
            reached = int(np.bitwise_count(taken).sum() + np.bitwise_count(high).sum())
            if reached >= k:
                open_rows = high
            else:
                taken, open_rows = taken | high, open_rows & ~bits
        chosen = self.rows_of(taken)
        chosen = np.concatenate([chosen, self.rows_of(open_rows)[: k - len(chosen)]])
        word, bit = chosen >> 6, (chosen & 63).astype(np.uint64)
        score = sum(((s[word] >> bit) & np.uint64(1)).astype(np.int64) << p for p, s in enumerate(slices))
        return self.ids[chosen], score + offset

    def rows_of(self, bits: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))


def search(batches: Iterator[pd.DataFrame], k: int, scale: int) -> Iterator[pd.DataFrame]:
    """Blocks arrive one after another, the rows of each before its queries."""
    block, ids, rows, index = None, [], [], None
    for batch in batches:
        for key, part in batch.groupby(["block", "stripe"], sort=False):
            if key != block:
                block, ids, rows, index = key, [], [], None
            vectors = part[~part["asked"]]
            if len(vectors):
                ids.append(vectors["id"].to_numpy())
                rows.append(quantise(np.stack(vectors["vector"].to_numpy()), scale))
            asked = part[part["asked"]]
            if not len(asked) or not ids:
                continue
            index = index or BitSlicedIndex(np.concatenate(ids), np.concatenate(rows))
            found = []
            for query_id, version, vector in zip(asked["id"], asked["version"], asked["vector"]):
                query = quantise(np.asarray(vector), scale)
                # One more than asked for, as the query's own row is among them.
                best, score = index.top(query, k + 1)
                found.append(pd.DataFrame({"query_id": query_id, "version": version, "own": int(query @ query),
                                           "vec_id": best, "score": score}))
            yield pd.concat(found)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                       id_col: str = "vec_id", vector_col: str = "embedding",
                       block_rows: int = BLOCK_ROWS, stripes: int = STRIPES) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products.

    Components become floor(scale * x).  ``queries`` are rows of ``vectors``;
    a query's own row is no candidate, other rows are, even with its id.
    Ties go to the smaller id.  Rows whose id or vector is null, or whose
    vector is empty or holds a null or non-finite component, take no part; a
    repeated query is answered once per row.  All vectors must have one length."""

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
                .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")))

    rows = usable(vectors)
    blocks = -(-max(rows.count(), 1) // block_rows)
    held = rows.select(
        "id", "vector", F.lit(0).cast("long").alias("version"), F.lit(False).alias("asked"),
        F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"))
    distinct = usable(queries).groupBy("id", "vector").agg(F.count(F.lit(1)).alias("copies"))
    distinct = distinct.withColumn("version", F.xxhash64("vector"))
    asked = distinct.select(
        "id", "vector", "version", F.lit(True).alias("asked"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(F.hash("id", "version"), F.lit(stripes)).alias("stripe"))
    found = (held.unionByName(asked)
             .repartition("block", "stripe").sortWithinPartitions("block", "stripe", "asked")
             .mapInPandas(lambda batches: search(batches, k, scale),
                          "query_id BIGINT, version BIGINT, own BIGINT, vec_id BIGINT, score BIGINT"))

    query = Window.partitionBy("query_id", "version")
    best = query.orderBy(F.desc("score"), "vec_id")
    own = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own"))
    ranked = (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
              .withColumn("own_rank", F.min(F.when(own, F.col("rank"))).over(query))
              .where(F.col("own_rank").isNull() | (F.col("rank") != F.col("own_rank")))
              .withColumn("rank", F.when(F.col("rank") > F.col("own_rank"), F.col("rank") - 1)
                          .otherwise(F.col("rank")))
              .where(F.col("rank") <= k))
    copies = distinct.where("copies > 1").select(F.col("id").alias("query_id"), "version", "copies")
    return (ranked.join(copies, ["query_id", "version"], "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.coalesce("copies", F.lit(1).cast("long")))))
            .select("query_id", "rank", "vec_id", "score"))

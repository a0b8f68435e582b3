"""Near copies among embeddings: all vectors within a small angle of each other.

Vectors meet in cells of E8 lattices (see ``lattice``), their own and the
nearest around it, in several tables.  Pairs that meet are compared exactly.

Copies can come in groups of any size, so their pairs are not listed.  The
crowded cells get a centre, and vectors within half the angle of a centre are a
ball: by the triangle inequality they are all linked with each other, which
makes their links a matter of counting.  Only vectors of different balls, or of
none, are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialdesk.llm.joins import broadcast_if_small
from trialdesk.llm.lattice import LatticeTables
from trialdesk.operators.graph import connected_components
from trialdesk.session import checkpoint_dir

#: Least cosine of a link.
COSINE = 0.95
#: With these, a pair at exactly the least cosine meets in 99 of 100 cases, a closer one more often.
TABLES = 4
PROBES = 6
#: Lattice unit, as a multiple of the distance of two vectors at the least cosine.
UNIT_WIDTH = 5.0
#: Most vectors of a cell that one task compares with each other; larger cells are dealt in blocks.
BLOCK_ROWS = 4096
#: Crowded cells in whose balls a vector is tried.
CENTRES_TRIED = 3
# Rows of a similarity matrix, and linked pairs, that are looked at together.
SLAB = 512
PAIRS = 1 << 14


def usable(vector: str) -> Column:
    """No null or non-finite component, and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def placed(items: DataFrame, cosine: float) -> DataFrame:
    """(item, id, copies, unit, own, near): each vector at length one, with its cells."""
    width = UNIT_WIDTH * math.sqrt(2 - 2 * cosine)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = None
        for batch in batches:
            if not len(batch):
                continue
            vectors = np.stack(batch["vector"].to_numpy()).astype(np.float64)
            vectors /= np.abs(vectors).max(axis=1)[:, None]
            vectors /= np.linalg.norm(vectors, axis=1)[:, None]
            tables = tables or LatticeTables(vectors.shape[1], TABLES, PROBES, width)
            cells = tables.cells(vectors)
            yield pd.DataFrame({"item": batch["item"], "id": batch["id"], "copies": batch["copies"],
                                "unit": list(vectors), "own": list(cells[:, :, 0]),
                                "near": list(cells.reshape(len(cells), -1))})

    return items.mapInPandas(place, "item BIGINT, id BIGINT, copies BIGINT, unit ARRAY<DOUBLE>, "
                                    "own ARRAY<BIGINT>, near ARRAY<BIGINT>")


def dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def balls(rows: DataFrame, cosine: float) -> DataFrame:
    """(item, group, others): members of balls; ``others`` counts the vectors they are linked with there.

    A ball is named by its smallest item."""
    own = rows.select("item", "unit", F.explode("own").alias("cell"))
    crowded = own.groupBy("cell").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    tried = F.slice(F.sort_array(F.collect_list(F.struct("members", "cell")), asc=False), 1, CENTRES_TRIED)
    choice = (rows.select("item", F.explode("near").alias("cell")).join(crowded, "cell")
              .groupBy("item").agg(tried.alias("tried")).select("item", F.explode("tried").alias("at"))
              .select("item", "at.*").checkpoint())
    sums = (own.join(choice.select("cell").distinct(), "cell")
            .select("cell", F.posexplode("unit").alias("place", "x")).groupBy("cell", "place").agg(F.sum("x").alias("x")))
    centres = sums.groupBy("cell").agg(F.sort_array(F.collect_list(F.struct("place", "x"))).alias("sums"))
    centres = centres.select("cell", F.transform("sums", lambda s: s["x"]).alias("centre")).checkpoint()
    within = math.cos(math.acos(cosine) / 2) + 1e-12
    members = (choice.join(broadcast_if_small(centres, 20_000), "cell").join(rows.select("item", "copies", "unit"), "item")
               .where(dot("unit", "centre") >= within * F.sqrt(dot("centre", "centre")))
               .groupBy("item").agg(F.max(F.struct("members", "cell"))["cell"].alias("cell"), F.first("copies").alias("copies"))
               .checkpoint())
    sizes = members.groupBy("cell").agg(F.min("item").alias("group"), F.sum("copies").alias("others"))
    return members.join(broadcast_if_small(sizes.checkpoint()), "cell").select(
        "item", "group", (F.col("others") - F.col("copies")).alias("others"))


def met_before(near_a: np.ndarray, near_b: np.ndarray, cell: int) -> np.ndarray:
    """For each pair of rows, whether they also share a cell with a smaller key."""
    shared = near_a[:, :, None] == near_b[:, None, :]
    return (shared & (near_a < cell)[:, :, None]).any(axis=(1, 2))


def links_in_cell(rows: dict[str, np.ndarray], cell: int, cosine: float) -> Iterator[pd.DataFrame]:
    """(item, other, n): links between different groups, one row for each item and linked group.

    ``rows`` are the vectors of one block, or of two that are compared with each other.
    A pair that shares several cells counts in the one with the smallest key."""
    blocks, groups, near = rows["block"], rows["group"], rows["near"]
    first, second = np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks == blocks.max())
    others = rows["unit"][second].T
    for start in range(0, len(first), SLAB):
        slab = first[start : start + SLAB]
        close = (rows["unit"][slab] @ others >= cosine) & (groups[slab][:, None] != groups[second])
        if blocks[first[0]] == blocks[second[0]]:
            close &= slab[:, None] < second
        a, b = np.nonzero(close)
        for at in range(0, len(a), PAIRS):
            i, j = slab[a[at : at + PAIRS]], second[b[at : at + PAIRS]]
            new = ~met_before(near[i], near[j], cell)
            i, j = i[new], j[new]
            part = pd.DataFrame({"item": np.r_[rows["item"][i], rows["item"][j]], "other": np.r_[groups[j], groups[i]],
                                 "n": np.r_[rows["copies"][j], rows["copies"][i]]})
            yield part.groupby(["item", "other"], as_index=False, sort=False)["n"].sum()


def compared(batches: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    """Search each (cell, low block, high block), whose rows arrive one after another."""
    held, key = [], None

    def search() -> Iterator[pd.DataFrame]:
        rows = held[0] if len(held) == 1 else {c: np.concatenate([part[c] for part in held]) for c in held[0]}
        return links_in_cell(rows, key[0], cosine)

    for batch in batches:
        if not len(batch):
            continue
        columns = {c: batch[c].to_numpy() for c in ("block", "group", "item", "copies")}
        columns |= {c: np.stack(batch[c].to_numpy()) for c in ("unit", "near")}
        keys = batch[["cell", "low", "high"]].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if held and tuple(keys[start]) != key:
                yield from search()
                held = []
            held.append({c: values[start:end] for c, values in columns.items()})
            key = tuple(keys[start])
    if held:
        yield from search()


def links_between_groups(rows: DataFrame, members: DataFrame, cosine: float, block_rows: int) -> DataFrame:
    """(item, group, other, n) from the cells in which several groups meet."""
    visits = (rows.select("item", F.explode("near").alias("cell")).join(members.select("item", "group"), "item", "left")
              .select("item", "cell", F.coalesce("group", "item").alias("group")))
    mixed = (visits.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("g"), F.max("group").alias("h"))
             .where("g != h").select("cell", F.ceil(F.col("n") / block_rows).alias("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = (visits.join(mixed, "cell").withColumn("block", F.pmod(F.xxhash64("item"), "blocks"))
             .withColumn("other", other)
             .select("item", "cell", "group", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    found = (dealt.join(rows.select("item", "copies", "unit", "near"), "item")
             .repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
             .mapInPandas(lambda batches: compared(batches, cosine), "item BIGINT, other BIGINT, n BIGINT"))
    return (found.groupBy("item", "other").agg(F.sum("n").alias("n")).join(members.select("item", "group"), "item", "left")
            .select("item", F.coalesce("group", "item").alias("group"), "other", "n"))


def vector_copies(vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding",
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    ``n_links`` counts the other vectors found at ``cosine`` or more, and
    ``component_id`` is the smallest id that links lead to; the vector with that
    id is the one to keep.  No pair below ``cosine`` is linked.  Null, empty and
    zero vectors, and those with a null or non-finite component, have no links.
    Repeated rows are linked like other equal vectors; a null id comes out null.
    All vectors must have one length."""
    checkpoint_dir(vectors.sparkSession)
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                            F.when(usable(vector_col), F.xxhash64(vector_col)).alias("item"))
    equal = (source.where("item IS NOT NULL").groupBy("item")
             .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))
    rows = placed(equal, cosine).checkpoint()
    members = balls(rows, cosine).checkpoint()
    links = links_between_groups(rows, members, cosine, block_rows).checkpoint()

    ends = links.select("group").union(links.select("other")).distinct()
    components = connected_components(ends, links.select(F.col("group").alias("a"), F.col("other").alias("b")), "group")
    further = links.groupBy("item").agg(F.sum("n").alias("further"))
    linked = (rows.select("item", "id", "copies").join(members, "item", "left").join(further, "item", "left")
              .select("item", "id", F.coalesce("group", "item").alias("group"),
                      (F.coalesce("others", F.lit(0)) + F.coalesce("further", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
              .where("n_links > 0").join(components, "group", "left")
              .withColumn("component", F.coalesce("component", "group")).checkpoint())
    lowest = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    answers = linked.join(lowest, "component").select("item", "n_links", "component_id").checkpoint()
    return (source.select("id", "item").join(broadcast_if_small(answers), "item", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))

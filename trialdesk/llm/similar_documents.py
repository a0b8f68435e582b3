"""Documents linked by the Jaccard similarity of their word shingles.

Equal shingle sets are one item from the start.  Similar items meet on routes,
the lowest hashes among their shingles: an item at 0.75 shares some three
quarters of its 48 lowest with its partner.  Of those, the rarest two thirds are
followed, which always include a shared one (by a margin of more than six
standard deviations, and for sets of up to 48 shingles without exception).

First each item is compared with one central item on each of its routes.  That
links nearly all copies, and groups of any size become one name.  Only where a
route still joins several groups are its items searched with a signature tree
for further links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialdesk.llm.joins import broadcast_if_small
from trialdesk.llm.shingles import sequence_hashes, words_of
from trialdesk.llm.signature_tree import links_between, overlaps_enough
from trialdesk.operators.graph import connected_components
from trialdesk.session import checkpoint_dir

SHINGLE_WORDS = 5
#: Least similarity of a link, in percent.
SIMILARITY = 75
#: Lowest shingle hashes by which items meet.
ROUTES = 48
#: Shingles of the items of one block; a task compares two blocks.
BLOCK_SHINGLES = 1 << 21
#: Texts whose shingles are held at once on their way out of a task.
TEXTS_AT_ONCE = 500


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    return np.unique(sequence_hashes(words_of(text), SHINGLE_WORDS))


def item_of(shingles: np.ndarray) -> int:
    """The number by which equal shingle sets go."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches cut into short ones."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.iloc[start : start + TEXTS_AT_ONCE]


def sketches(docs: DataFrame) -> DataFrame:
    """For each document (id, text) its item, the size of its shingle set and its routes."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                found = shingle_set(text)
                # A copy, as a view would keep the whole set in memory.
                rows.append((doc_id, item_of(found), len(found), found[:ROUTES].view(np.int64).copy()))
            yield pd.DataFrame(rows, columns=["id", "item", "n", "routes"])

    return docs.mapInPandas(scan, "id BIGINT, item BIGINT, n BIGINT, routes ARRAY<BIGINT>")


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(item, hashes) of the wanted items (item, id), from the text of one document each."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            sets = [shingle_set(t) for t in batch["text"]]
            yield pd.DataFrame({"item": [item_of(s) for s in sets], "hashes": [s.view(np.int64) for s in sets]})

    read = docs.join(broadcast_if_small(wanted.select("id").distinct()), "id", "left_semi").mapInPandas(
        scan, "item BIGINT, hashes ARRAY<BIGINT>")
    # An id can stand for several texts and a text be repeated under its id.
    return read.join(wanted.select("item"), "item", "left_semi").dropDuplicates(["item"])


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of items whose sets are similar, compared in full."""
    left, right = (sets.select(F.col("item").alias(s), F.col("hashes").alias(f"{s}_hashes")) for s in "ab")
    shared = F.size(F.array_intersect("a_hashes", "b_hashes"))
    return (pairs.join(left, "a").join(right, "b")
            .where(overlaps_enough(shared, F.size("a_hashes"), F.size("b_hashes"), SIMILARITY)).select("a", "b"))


def grouped(links: DataFrame) -> DataFrame:
    """(item, group) of the linked items; a group is named by its smallest item."""
    ends = links.select(F.col("a").alias("item")).union(links.select("b")).distinct()
    return connected_components(ends, links, "item").withColumnRenamed("component", "group")


def links_on_routes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Search the items of each (route, block pair), which arrive one after another."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        items = rows["item"].to_numpy()
        found = links_between(rows["hashes"].tolist(), rows["group"].to_numpy(), SIMILARITY)
        return pd.DataFrame([(items[i], items[j]) for i, j in found], columns=["a", "b"])

    held, key = [], None
    for batch in batches:
        keys = batch[["route", "low", "high"]].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if held and tuple(keys[start]) != key:
                yield links(pd.concat(held))
                held = []
            held.append(batch.iloc[start:end])
            key = tuple(keys[start])
    if held:
        yield links(pd.concat(held))


def routes_followed(items: DataFrame) -> DataFrame:
    """(route, item, id, n, centre): each item's rarest routes that it shares.

    ``centre`` is larger the more other items are on an item's routes."""
    routes = items.select("item", "id", "n", F.explode("routes").alias("route"))
    users = routes.groupBy("route").agg(F.count(F.lit(1)).alias("users")).where("users > 1")
    own = Window.partitionBy("item")
    total = F.least("n", F.lit(ROUTES))
    unshared = total - F.count(F.lit(1)).over(own)
    rank = F.row_number().over(own.orderBy("users", "route"))
    return (routes.join(users, "route")
            .withColumns({"centre": F.sum(F.log2("users")).over(own), "place": rank + unshared})
            .where(F.col("place") <= F.ceil(total * 2 / 3)).select("route", "item", "id", "n", "centre"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``component_id`` is the smallest id that links of at least 75 % similarity
    lead to.  Texts under five words are one shingle; null texts and texts
    without words have none and no links.  Repeated rows are linked like other
    equal texts; a null id comes out null."""
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    drawn = sketches(docs).checkpoint()
    items = (drawn.where("n > 0").groupBy("item")
             .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"),
                  F.first("routes").alias("routes")))
    met = routes_followed(items).checkpoint()

    central = met.groupBy("route").agg(F.max_by(F.struct("item", "id", "n"), F.struct("centre", "item")).alias("to"))
    pairs = (met.join(central, "route").where("item != to.item")
             .where((100 * F.col("n") >= SIMILARITY * F.col("to.n")) & (100 * F.col("to.n") >= SIMILARITY * F.col("n")))
             .select(F.col("item").alias("a"), "id", F.col("to.item").alias("b"), F.col("to.id").alias("to_id"))
             .distinct().checkpoint())
    ends = pairs.select(F.col("a").alias("item"), "id").union(pairs.select("b", "to_id")).distinct()
    links = similar_pairs(pairs.select("a", "b"), shingle_sets(docs, ends.checkpoint()).checkpoint()).checkpoint()
    groups = grouped(links)

    # Routes that still join several groups, their items dealt to blocks; each pair of blocks is a task's work.
    named = met.join(groups, "item", "left").select(
        "route", "item", "id", "n", F.coalesce("group", "item").alias("group"))
    mixed = (named.groupBy("route").agg(F.sum("n").alias("n"), F.min("group").alias("g"), F.max("group").alias("h"))
             .where("g != h").select("route", F.ceil(F.col("n") / BLOCK_SHINGLES).alias("blocks")))
    open_items = named.join(mixed, "route").withColumn("block", F.pmod(F.xxhash64("item"), "blocks")).checkpoint()
    sets = shingle_sets(docs, open_items.select("item", "id").distinct().checkpoint())
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    across = (open_items.withColumn("other", other)
              .select("route", "item", "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
              .join(sets, "item").repartition("route", "low", "high").sortWithinPartitions("route", "low", "high")
              .mapInPandas(links_on_routes, "a BIGINT, b BIGINT").distinct().checkpoint())
    if not across.isEmpty():
        groups = grouped(links.unionByName(across))

    ids = drawn.where("n > 0").groupBy("item").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    ids = ids.join(groups, "item", "left").where("copies > 1 OR group IS NOT NULL").select(
        "item", "id", F.coalesce("group", "item").alias("group"))
    lowest = ids.groupBy("group").agg(F.min("id").alias("component"))
    components = ids.join(lowest, "group").select("item", "component").checkpoint()
    return drawn.join(broadcast_if_small(components), "item", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"))

"""Sharding that keeps linked documents together, by balanced label propagation.

Documents with the same text are linked.  They start in shards dealt by hash;
then, round after round, they settle in the open shard that holds most of their
neighbours, as far as its quota of places goes.  Documents of one text and
one starting cell always move together, so the rounds join and group compact
counts instead of documents, and a text that a third of all documents share is
64 rows like any other.

Documents without links are free to go anywhere.  In the end they fill up the
shards, and what exceeds a shard's quota goes to shards that have places left,
so the numbers of documents differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialdesk.llm.joins import broadcast_if_small
from trialdesk.session import checkpoint_dir

#: Cells into which the documents of one text are dealt; those of a cell move as one.
CELLS = 64
#: Rounds of moving after which the shards are taken as they are.
MAX_ROUNDS = 12
#: Documents numbered by one task.
ROWS_PER_PART = 100_000


def by_shard(values: list[int], shard: Column) -> Column:
    """The value of a shard from a list with one for each."""
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), shard)


def propagate(groups: DataFrame, quotas: list[int], max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Settle rows (key, cell, n, shard) in the shards of their neighbours; adds ``settled``.

    ``n`` is the number of documents of a row; rows with one key are linked.
    Each round a key picks, among the shards with places left, the one where it
    has most documents, and its rows ask to settle there.  If more ask than fit,
    a share picked by hash is let in and the rest ask again in the next round."""
    groups = groups.withColumn("settled", F.lit(False)).checkpoint()
    for round_no in range(max_rounds):
        load = {r["shard"]: r["n"] for r in
                groups.where("settled").groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        free = [quota - load.get(s, 0) for s, quota in enumerate(quotas)]
        places = [f if f > max(quotas) // 64 else 0 for f in free]
        here = groups.groupBy("key", "shard").agg(
            F.sum("n").alias("n"), F.sum(F.when(~F.col("settled"), F.col("n"))).alias("asking"))
        has_places = by_shard(places, F.col("shard")) > 0
        goal = here.groupBy("key").agg(
            F.max_by(F.when(has_places, F.col("shard")),
                     F.struct(has_places, "n", F.hash("key", "shard"))).alias("goal"), F.sum("asking").alias("asking"))
        wish = groups.join(goal.where("asking > 0 AND goal IS NOT NULL"), "key", "left").checkpoint()
        asks = ~F.col("settled") & F.col("goal").isNotNull()
        asked = {r["goal"]: r["n"] for r in wish.where(asks).groupBy("goal").agg(F.sum("n").alias("n")).collect()}
        if not asked:
            break
        share = [F.lit(min(1.0, p / asked[s]) if s in asked else 0.0) for s, p in enumerate(places)]
        # A text that fills much of a shard settles cell by cell, others at once.
        unit = F.when(F.col("asking") > max(quotas) // 16, F.xxhash64("key", "cell", F.lit(round_no))).otherwise(
            F.xxhash64("key", F.lit(round_no)))
        admitted = asks & (F.pmod(unit, F.lit(10_000)) < F.get(F.array(*share), F.col("goal")) * 10_000)
        groups = wish.select("key", "cell", "n", F.when(admitted, F.col("goal")).otherwise(F.col("shard")).alias("shard"),
                             (F.col("settled") | F.coalesce(admitted, F.lit(False))).alias("settled")).checkpoint()
    return groups


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document.

    ``size`` is the UTF-8 length of the text plus one, ``slot`` numbers the
    documents of a shard from 0 without gaps.  Shards differ by one document at
    most.  A null text counts as empty; null ids and repeated rows are documents
    like others; fewer documents than shards leave some shards empty."""
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text, F.octet_length(text)).alias("key"),
        F.pmod(F.xxhash64(F.col(id_col), text), F.lit(CELLS)).cast("int").alias("cell")).checkpoint()
    total = placed.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]

    cells = placed.groupBy("key", "cell").agg(F.count(F.lit(1)).alias("n"))
    linked = (cells.withColumn("members", F.sum("n").over(Window.partitionBy("key"))).where("members > 1")
              .select("key", "cell", "n", (F.col("cell") % shards).alias("shard")))
    moved = propagate(linked, quotas).select("key", "cell", F.col("shard").alias("home"), "settled")
    labelled = placed.join(moved, ["key", "cell"], "left").select(
        "id", "size", "crc", "key", F.coalesce("home", F.col("cell") % shards).alias("shard"),
        (~F.coalesce("settled", F.lit(False))).alias("free"))

    # Number the documents of each shard, those without links last: parts of
    # bounded size are numbered apart, then shifted by what comes before them.
    parts = -(-total // (shards * ROWS_PER_PART)) + 1
    labelled = labelled.withColumn("part", F.pmod(F.xxhash64("key", "id"), F.lit(parts)).cast("int"))
    part = ["shard", "free", "part"]
    earlier = Window.partitionBy("shard").orderBy("free", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = labelled.groupBy(part).agg(F.count(F.lit(1)).alias("n")).select(
        *part, "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")).checkpoint()
    load = {r["shard"]: r["n"] for r in starts.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    numbered = (labelled.withColumn("row", F.row_number().over(Window.partitionBy(part).orderBy("key", "id")) - 1)
                .join(broadcast_if_small(starts.drop("n")), part)
                .withColumn("row", F.col("row") + F.col("start")))

    # Rows beyond a quota are numbered on through all shards and dealt to free places.
    over, left, seen_over, seen_left = [], [], 0, 0
    for s, quota in enumerate(quotas):
        count = load.get(s, 0)
        over.append(seen_over)
        left.append(seen_left)
        seen_over += max(0, count - quota)
        seen_left += max(0, quota - count)
    surplus = F.col("row") - by_shard(quotas, F.col("shard")) + by_shard(over, F.col("shard"))
    taker = F.array_size(F.filter(F.array(*[F.lit(v).cast("long") for v in left]), lambda v: v <= F.col("surplus"))) - 1
    loads = [load.get(s, 0) for s in range(shards)]
    stays = F.col("row") < by_shard(quotas, F.col("shard"))
    return (numbered.withColumn("surplus", F.when(~stays, surplus)).withColumn("taker", taker)
            .select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"),
                    F.when(stays, F.col("shard")).otherwise(F.col("taker")).cast("int").alias("shard"),
                    F.when(stays, F.col("row")).otherwise(
                        by_shard(loads, F.col("taker")) + F.col("surplus") - by_shard(left, F.col("taker")))
                    .cast("long").alias("slot")))

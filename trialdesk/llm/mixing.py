"""Mixing sources to target weights by entropy balancing.

Of all ways to weight documents so that every source supplies its target of
words, entropy balancing picks the one closest to the corpus as it is: the rate
of a document is exp(multiplier of its source).  The multipliers solve a convex
dual problem by Newton's method.  Each document belongs to one source, so the
Hessian is diagonal and every source takes its own steps, all sources at once.

Rates then become whole copies.  All documents of a source get the whole part
of its rate; a further copy goes to those whose hash falls below a cut, set by
size class from the largest texts to the smallest so that each class makes up
for what the last one missed.  Only sums by source reach a shuffle, not texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialdesk.llm.joins import broadcast_if_small
from trialdesk.session import checkpoint_dir

#: Most copies of a document, so also most words of a source as a multiple of its size.
MAX_COPIES = 3
#: Steps in which a cut can fall.
CUTS = 512


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], limit: float = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    the total size.  A source stops at ``limit`` times its size; what it can't
    take is shared among the others by weight until none is above its limit."""
    spread = sizes.repartitionByRange(F.asc_nulls_last("source")).withColumn(
        "part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (spread.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))) - 1 + F.col("start")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))).cast("int"))
    weighted = spread.join(starts, "part").select("source", "source_size", weight.alias("weight")).checkpoint()

    most = F.col("source_size") * float(limit)
    per_weight, full = 0.0, -1
    while True:
        capped = most <= F.col("weight") * per_weight
        row = weighted.agg(F.sum("source_size").alias("all"), F.sum(F.when(capped, most)).alias("taken"),
                           F.sum(F.when(~capped, F.col("weight"))).alias("weight"),
                           F.count(F.when(capped, 1)).alias("full")).first()
        if row["full"] == full or not row["weight"]:
            break
        full, per_weight = row["full"], (row["all"] - (row["taken"] or 0.0)) / row["weight"]
    return weighted.select("source", "source_size", F.least(most, F.col("weight") * per_weight).alias("target"))


def balanced_rate(size: Column, target: Column, steps: int = 60) -> Column:
    """Newton's method on the dual: the m that minimises size * exp(m) - target * m, as exp(m).

    Steps are kept to 1 either way, which leaves the method's convergence and
    stops it from overshooting.  Empty sources and targets get rate 0."""
    def step(m: Column, _: Column) -> Column:
        return m + F.greatest(F.lit(-1.0), F.least(F.lit(1.0), target / (size * F.exp(m)) - 1))

    solved = F.exp(F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(0.0), step))
    return F.when((size > 0) & (target > 0), solved).otherwise(0.0)


def place_cuts(classes: pd.DataFrame) -> pd.DataFrame:
    """Cut of each size class of one source; rows are sums of words by class and hash step."""
    rate, source = classes["rate"].iloc[0], classes["source"].iloc[0]
    whole = np.floor(rate + 1e-9)
    missing, cuts = 0.0, []
    for size_class, rows in sorted(classes.groupby("size_class"), reverse=True):
        words = np.bincount(rows["step"], rows["words"], minlength=CUTS)
        missing += (rate - whole) * words.sum()
        reached = np.concatenate([[0.0], np.cumsum(words)])
        cut = int(np.abs(reached - missing).argmin())
        missing -= reached[cut]
        cuts.append((source, size_class, int(whole), cut))
    return pd.DataFrame(cuts, columns=["source", "size_class", "whole", "cut"])


def mix_sources(docs: DataFrame, weights: tuple[float, ...], source_col: str = "source", text_col: str = "text",
                id_col: str = "doc_id", prefix: str = "mix_") -> DataFrame:
    """The documents with ``size`` (words), ``source_size``, ``target`` (of the
    source) and ``copies`` (0 to 3), each name after ``prefix``.

    Null sources form one source, the last.  Documents without words get
    the whole part of their source's rate.
    Equal rows get equal copies, so reruns and retries agree."""
    checkpoint_dir(docs.sparkSession)
    col = lambda name: F.col(prefix + name)
    sized = docs.withColumns({prefix + "source": F.col(source_col), prefix + "size": word_count(F.col(text_col))})
    sized = sized.withColumns({
        prefix + "class": F.floor(F.log2(col("size") + 1)).cast("int"),
        prefix + "step": F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(CUTS)).cast("int")})
    sums = (sized.groupBy(col("source").alias("source"), col("class").alias("size_class"), col("step").alias("step"))
            .agg(F.sum(col("size")).alias("words"))).checkpoint()
    sources = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    sources = sources.withColumn("rate", balanced_rate(F.col("source_size"), F.col("target")))
    same = lambda a, b: a.eqNullSafe(b)
    rated = sums.join(sources.select(F.col("source").alias("s"), "rate"), same(F.col("source"), F.col("s"))).drop("s")
    cuts = rated.groupBy("source").applyInPandas(
        place_cuts, "source STRING, size_class INT, whole INT, cut INT")
    plan = cuts.alias("c").join(sources.alias("s"), same(F.col("c.source"), F.col("s.source"))).select(
        F.col("c.source").alias(prefix + "of"), F.col("size_class").alias(prefix + "of_class"),
        F.col("whole").alias(prefix + "whole"), F.col("cut").alias(prefix + "cut"),
        F.col("source_size").alias(prefix + "source_size"), F.col("target").alias(prefix + "target")).checkpoint()
    joined = sized.join(broadcast_if_small(plan), same(col("source"), col("of")) & (col("class") == col("of_class")))
    copies = col("whole") + (col("step") < col("cut")).cast("int")
    return joined.withColumn(prefix + "copies", copies).select(
        *[joined[c] for c in docs.columns],
        *[prefix + c for c in ("size", "source_size", "target", "copies")])

"""Matching two lists of names despite typos.

Names within a few edits of each other still share most of their character
runs.  If each name is looked up by only its rarest runs, three for each edit
allowed and one more, a pair within that many edits shares at least one of
them, so no match is lost and common runs join next to nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of a run.
RUN = 3
#: A match may differ in one character of so many of the longer name.
CHARACTERS_PER_EDIT = 10


def character_runs(name: str) -> Column:
    """The distinct runs of a name, and the name itself for those that are too short to differ."""
    places = F.sequence(F.lit(1), F.length(name) - RUN + 1)
    runs = F.transform(places, lambda i: F.substring(F.col(name), i, F.lit(RUN)))
    whole = F.array(F.concat(F.lit("="), F.col(name)))
    return F.when(F.length(name) >= CHARACTERS_PER_EDIT - 1, F.array_distinct(F.concat(whole, runs))).otherwise(whole)


def rarest_runs(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, run): the runs by which each name is looked up."""
    # A partner that is a tenth longer allows more edits than the name's own length does.
    edits = F.floor(F.length("name") / (CHARACTERS_PER_EDIT - 1))
    rank = F.row_number().over(Window.partitionBy("name").orderBy("n", "run"))
    runs = names.select("name", F.explode(character_runs("name")).alias("run"))
    whole = runs.where("run = concat('=', name)")
    parts = runs.where("run != concat('=', name)").join(counts, "run").withColumn("place", rank)
    return whole.unionByName(parts.where(F.col("place") <= RUN * edits + 1).select("name", "run"))


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """(left, right, distance): pairs of distinct names (one column ``name`` each)
    at most a tenth of the longer one's characters apart, counted as single
    characters to insert, delete or replace.  Empty names match nothing."""
    left, right = (side.select("name").where("name != ''").distinct() for side in (left, right))
    # Both sides rank runs alike, or a shared one could be left out on one of them.
    counts = (left.unionByName(right).select(F.explode(character_runs("name")).alias("run"))
              .groupBy("run").agg(F.count(F.lit(1)).alias("n")))
    a, b = (rarest_runs(side, counts) for side in (left, right))
    pairs = (a.withColumnRenamed("name", "left").join(b.withColumnRenamed("name", "right"), "run")
             .where(CHARACTERS_PER_EDIT * F.abs(F.length("left") - F.length("right"))
                    <= F.greatest(F.length("left"), F.length("right")))
             .select("left", "right").distinct())
    return (pairs.withColumn("distance", F.levenshtein("left", "right"))
            .where(CHARACTERS_PER_EDIT * F.col("distance") <= F.greatest(F.length("left"), F.length("right"))))

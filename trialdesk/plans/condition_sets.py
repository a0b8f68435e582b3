"""Conditions that are studied together, in sets of any size, and the rules they imply."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialdesk.functions.text import split_string

#: A set is frequent from so many studies on, and from this share of all studies.
MIN_STUDIES = 10
MIN_SHARE = 0.001


def frequent_condition_sets(records: DataFrame, min_studies: int = MIN_STUDIES, min_share: float = MIN_SHARE) -> DataFrame:
    """(conditions, n, share): every frequent set, single conditions included.

    ``records`` has one row per study, those without conditions included.  A set's
    conditions are in code-point order and compare exactly; order and repetition
    within a study don't matter.  Sets grow by parallel FP-growth: a study is sent
    only to the tasks of frequent conditions that it has."""
    tokens = F.array_distinct(F.filter(split_string("conditions", "|"), lambda t: t != ""))
    studies = records.select(tokens.alias("items"))
    sizes = studies.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.size("items") > 0).alias("with_items")).first()
    least = max(min_studies, min_share * sizes["all"])
    with_items = studies.where(F.size("items") > 0)
    if sizes["with_items"] < least:
        return with_items.select(F.col("items").alias("conditions"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("share")).limit(0)
    # Half a study less, as the share is turned into a count again, rounding up.
    model = FPGrowth(minSupport=(least - 0.5) / sizes["with_items"]).fit(with_items)
    return (model.freqItemsets.where(F.col("freq") >= least)
            .select(F.array_sort("items").alias("conditions"), F.col("freq").alias("n"), (F.col("freq") / sizes["all"]).alias("share")))


def condition_rules(sets: DataFrame) -> DataFrame:
    """For each frequent set of two or more and each member: how often the other
    members come with it (confidence), and how much more often than any study does (lift).

    Every part of a frequent set is frequent itself, so both counts are in ``sets``."""
    rules = (sets.where(F.size("conditions") > 1)
             .select("conditions", "n", F.explode("conditions").alias("consequent"))
             .withColumn("antecedent", F.array_remove("conditions", F.col("consequent"))))
    before = sets.select(F.col("conditions").alias("antecedent"), F.col("n").alias("n_antecedent"))
    after = sets.where(F.size("conditions") == 1).select(F.col("conditions")[0].alias("consequent"), "share")
    confidence = F.col("n") / F.col("n_antecedent")
    return (rules.join(before, "antecedent").join(after, "consequent")
            .select("antecedent", "consequent", "n", confidence.alias("confidence"), (confidence / F.col("share")).alias("lift")))

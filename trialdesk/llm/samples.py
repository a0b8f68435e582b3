"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows_per_label: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(label, text) of at most ``rows_per_label`` documents for each label.

    Ids with the lowest hashes are picked, so a rerun fits on the same rows.  A
    label's total tells below which hash those lie, give or take, so that a few
    thousand ids are ranked however common the label is.  The picked ids are
    few enough to broadcast, and the texts are filtered where they are read."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna().distinct()
    # One row for each class that the classifier tells apart.
    totals = known.groupBy("label").agg(F.count(F.lit(1)).alias("total"))
    below = (F.xxhash64("id") / F.lit(2.0**64) + 0.5) * F.col("total")
    by_hash = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    picked = (known.join(F.broadcast(totals), "label").where(below <= 2 * rows_per_label + 100)
              .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= rows_per_label)
              .select("id", "label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    return texts.join(F.broadcast(picked), "id").select("label", "text")

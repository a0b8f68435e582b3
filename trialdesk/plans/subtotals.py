"""Counts by status, type and completion year with every subtotal, kept as summaries.

A summary holds, for each group of the finest level, its number of rows and a
sketch of the ids and of the sponsors in it.  Sketches of different exports merge
without counting an id twice, so later exports are added without reading earlier
ones again, and any subtotal comes from the summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialdesk.functions.dates import date_of_text

LEVELS = ("status", "type", "year")
#: 2^14 registers: a standard error of 0.8 %.
REGISTERS_LOG2 = 14


def summarise(studies: DataFrame) -> DataFrame:
    """One row per status, type and completion year of the study rows."""
    rows = studies.select("status", "type", F.year(date_of_text("completion")).alias("year"), "id", "sponsor")
    return rows.groupBy(*LEVELS).agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg("id", REGISTERS_LOG2).alias("ids"),
        F.hll_sketch_agg("sponsor", REGISTERS_LOG2).alias("sponsors"))


def add_export(studies: DataFrame, path: str) -> None:
    """Add the summary of a further export to those under ``path``."""
    summarise(studies).write.mode("append").parquet(path)


def subtotals(summaries: DataFrame) -> DataFrame:
    """Rows, and estimated distinct ids and sponsors, for each group of each subset of the three columns.

    ``level`` names the columns of the subset, ``''`` for the grand total; the others are null."""
    def distinct(sketches: str):
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.lit(0).cast("long"))

    named = [F.when(F.grouping(c) == 0, F.lit(c)) for c in LEVELS]
    counted = summaries.cube(*LEVELS).agg(
        F.concat_ws(",", *named).alias("level"), F.sum("n_rows").alias("n_rows"),
        distinct("ids").alias("n_ids"), distinct("sponsors").alias("n_sponsors"))
    return counted.where("n_rows > 0").select("level", *LEVELS, "n_rows", "n_ids", "n_sponsors")

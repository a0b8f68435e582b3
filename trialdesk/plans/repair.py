"""Study records that a line break split over several export lines, joined again.

A complete line starts and, before its padding commas, ends with a double
quote.  A head line lacks the closing quote and the lines after it lack the
opening one.  Whether a line continues a record depends on the nearest opening
and closing quotes above it, so two running maxima settle it in one pass over
each delivered file, whose lines are sorted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialdesk.plans.studies import STUDY_COLUMNS, clean_studies

DELIVERY = ("source_file", "loaded_at")


def joined_records(lines: DataFrame) -> DataFrame:
    """(line_id, value, n_lines): each record's text, its lines joined by a line break.

    ``line_id`` is that of the record's first line.  Lines of only quotes and
    commas are left out."""
    filled = lines.where(F.col("value").rlike(r'[^",]')).select(
        *DELIVERY, F.struct("line_no", "line_id").alias("at"), "value")
    opens = F.col("value").startswith('"')
    closes = F.rtrim("value", F.lit(",")).endswith('"')
    order = Window.partitionBy(*DELIVERY).orderBy("at")
    above = order.rowsBetween(Window.unboundedPreceding, -1)
    opened, closed = (F.max(F.when(is_so, F.col("at"))).over(above) for is_so in (opens, closes))
    continues = ~opens & opened.isNotNull() & (closed.isNull() | (closed < opened))
    first = F.max(F.when(~F.col("continues"), F.col("at"))).over(order)
    parts = filled.withColumn("continues", continues).withColumn("first", first)
    records = parts.groupBy(*DELIVERY, "first").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
    return records.select(F.col("first.line_id").alias("line_id"), F.array_join("parts.value", "\n").alias("value"),
                          F.size("parts").cast("long").alias("n_lines"))


def repaired_studies(lines: DataFrame) -> DataFrame:
    """The study table of the joined records, with the number of lines of each."""
    return clean_studies(joined_records(lines), keep=("line_id", "n_lines")).select("line_id", *STUDY_COLUMNS, "n_lines")

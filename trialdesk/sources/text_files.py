"""Plain text and delimited file scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialdesk.functions.text import literal_replace, split_string


def scan_text_lines(spark: SparkSession, path: str, with_file: bool = False,
                    line_sep: str | None = None) -> DataFrame:
    """One row per line of the text file(s) at ``path``, blank lines kept.

    Lines end at ``\n``, ``\r\n`` or ``\r`` unless ``line_sep`` names the
    one separator.  ``with_file`` adds the file each line came from, read
    from the scan's hidden ``_metadata`` column.
    """
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    df = reader.text(path)
    if with_file:
        df = df.select("value", F.col("_metadata.file_path").alias("file_path"))
    return df


def scan_delimited_raw(lines: DataFrame, sep: str, value: str = "value",
                       delete: str | None = None, out: str = "fields") -> DataFrame:
    """Split each line into a positional array, ignoring any quoting.

    ``delete`` first removes a literal substring (for example the quote
    character) everywhere in the line.
    """
    text = F.col(value)
    if delete:
        text = literal_replace(text, delete)
    return lines.withColumn(out, split_string(text, sep))


def scan_csv_infer(spark: SparkSession, path: str, header: bool = True,
                   infer_schema: bool = True, sep: str = ",", schema=None) -> DataFrame:
    """Quote-aware CSV with a header.  A doubled quote inside a quoted field is
    one quote.  Pass ``schema`` to skip the inference pass over the file."""
    reader = spark.read.option("escape", '"').option("sep", sep).option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.csv(path)

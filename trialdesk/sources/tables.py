"""Loading the delivered tables (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REGISTRY_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

COMPANY_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (filters and projections
    applied later are pushed into the Parquet scan)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def registry_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered export lines."""
    return read_table(spark, folder, "registry_lines")


def company_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered company-file lines."""
    return read_table(spark, folder, "company_lines")


def export_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered zip archives (path, content, ...)."""
    return read_table(spark, folder, "export_archives")

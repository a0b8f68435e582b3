"""Incremental study ingest: keep the study table current as export files
land, replacing a file's rows when the file is delivered again.

State lives in two append-only folders:
  * the study rows, each with its delivery (source_file, loaded_at) and the
    run that wrote it;
  * a ledger of applied deliveries (source_file, loaded_at, run), appended
    after the rows are written.

Readers take the rows of each file's newest delivery in the ledger, so a later
delivery replaces an earlier one, also if it holds no data line.  Rows of a run
that stopped before its ledger entry belong to no recorded run and are never
read; the next run applies those deliveries again.  ``compact_study_table``
writes the current rows to new folders, without the replaced ones.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialdesk.plans.studies import CLEAN_STUDIES_SQL, STUDY_COLUMNS, clean_studies

TABLE_COLUMNS = ["line_id", "source_file", "line_no", *STUDY_COLUMNS]
DELIVERY = ["source_file", "loaded_at"]
LEDGER_SCHEMA = "source_file STRING, loaded_at TIMESTAMP_NTZ, run STRING"
ROWS_SCHEMA = ", ".join(["line_id BIGINT", "line_no BIGINT", LEDGER_SCHEMA, *[f"{c} STRING" for c in STUDY_COLUMNS]])


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def applied_deliveries(ledger: DataFrame) -> DataFrame:
    """The newest applied delivery of each file and the run that wrote it."""
    return (ledger.groupBy("source_file").agg(F.max(F.struct("loaded_at", "run")).alias("newest"))
            .select("source_file", "newest.loaded_at", "newest.run"))


def pending_deliveries(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per source_file, its newest delivery in ``lines`` when that is newer
    than the newest one already applied."""
    newest = lines.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    applied = applied_deliveries(ledger).select("source_file", F.col("loaded_at").alias("_applied"))
    return (newest.join(applied, "source_file", "left")
            .where(F.col("_applied").isNull() | (F.col("loaded_at") > F.col("_applied")))
            .select(*DELIVERY))


def ingest_new_deliveries(lines: DataFrame, table_path: str, ledger_path: str) -> int:
    """Apply every pending delivery in ``lines``; return how many files changed.

    The pending list is first written to its own folder so that the table
    write and the ledger append use exactly the same deliveries."""
    spark = lines.sparkSession
    run = uuid.uuid4().hex
    pending_path = f"{ledger_path.rstrip('/')}_pending/{run}"
    pending_deliveries(lines, read_or_empty(spark, ledger_path, LEDGER_SCHEMA)).write.parquet(pending_path)
    todo = spark.read.parquet(pending_path)
    n_files = todo.count()
    if n_files:
        rows = clean_studies(lines.join(todo, DELIVERY, "left_semi"), keep=("line_id", "line_no", *DELIVERY))
        rows.withColumn("run", F.lit(run)).write.mode("append").parquet(table_path)
        todo.withColumn("run", F.lit(run)).write.mode("append").parquet(ledger_path)
    return n_files


def current_rows(spark: SparkSession, table_path: str, ledger_path: str) -> DataFrame:
    """The stored rows of each file's newest applied delivery."""
    applied = applied_deliveries(read_or_empty(spark, ledger_path, LEDGER_SCHEMA))
    return read_or_empty(spark, table_path, ROWS_SCHEMA).join(applied, [*DELIVERY, "run"], "left_semi")


def read_study_table(spark: SparkSession, table_path: str, ledger_path: str) -> DataFrame:
    """The current study table."""
    return current_rows(spark, table_path, ledger_path).select(*TABLE_COLUMNS)


def compact_study_table(spark: SparkSession, table_path: str, ledger_path: str,
                        new_table_path: str, new_ledger_path: str) -> None:
    """Write the current rows and their ledger to new folders, from which later runs go on.

    The old folders are left as they are, for readers that still use them."""
    current_rows(spark, table_path, ledger_path).write.parquet(new_table_path)
    (applied_deliveries(read_or_empty(spark, ledger_path, LEDGER_SCHEMA))
     .write.parquet(new_ledger_path))


# DuckDB reference SQL: clean_studies over the newest delivery of each file.
INCREMENTAL_STUDY_INGEST_SQL = """
WITH latest AS (SELECT * FROM registry_lines r
  WHERE loaded_at = (SELECT max(loaded_at) FROM registry_lines x WHERE x.source_file = r.source_file)),
s AS (""" + CLEAN_STUDIES_SQL.replace("FROM registry_lines", "FROM latest") + """)
SELECT s.line_id, l.source_file, l.line_no, s.* EXCLUDE (line_id) FROM s JOIN latest l USING (line_id)
"""

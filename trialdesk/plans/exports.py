"""Writing the study table for downstream readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialdesk.functions.dates import date_of_text
from trialdesk.plans.sqltext import sql_date, with_studies
from trialdesk.plans.studies import CLEAN_STUDIES_SQL


def partitioned_study_export(studies: DataFrame, path: str) -> DataFrame:
    """Write every study row once into the partition of its completion year
    (rows without a date go to the NULL partition) and return the rows per
    partition, counted from the written folder.

    Rows are first rebalanced by year: Spark brings each year together in
    tasks of an even size and splits the large years, so the number of files
    follows the size of the data and not tasks times years."""
    spark = studies.sparkSession
    dated = studies.withColumn("completion_year", F.year(date_of_text(F.col("completion"))))
    (spark.sql("SELECT /*+ REBALANCE(completion_year) */ * FROM {dated}", dated=dated)
     .write.mode("overwrite").partitionBy("completion_year").parquet(path))
    back = spark.read.parquet(path)
    return (back.groupBy(F.col("completion_year").cast("int").alias("completion_year"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


PARTITIONED_STUDY_EXPORT_SQL = with_studies(
    CLEAN_STUDIES_SQL,
    f"SELECT CAST(year({sql_date('completion')}) AS INTEGER) AS completion_year, count(*) AS n_rows FROM s GROUP BY 1")

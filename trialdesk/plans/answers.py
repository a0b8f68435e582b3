"""One run that ingests the export and answers every registry question.

The study table is cleaned once and written; every answer is computed from
that written table (so the raw lines are parsed a single time), written as
its own table, and the answers are returned together as one long table of
(question, position, label, n).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialdesk.plans import studies as st
from trialdesk.plans.companies import COMPANY_TYPES, INGEST_COMPANY_LIST_SQL, ingest_company_list
from trialdesk.plans.sqltext import MONTH_ABBR_SQL, sql_date

ANSWER_COLUMNS = ["question", "position", "label", "n"]


def _ranked(df: DataFrame, question: str, label: str) -> DataFrame:
    """Positions 1, 2, ... in the answer's order (count desc, label asc).

    The inputs are small ranked answers (k rows, or one row per study type),
    so a window without partitions is fine here."""
    order = Window.orderBy(F.desc("n"), F.asc_nulls_last(label))
    return df.select(F.lit(question).alias("question"), F.row_number().over(order).cast("int").alias("position"),
                     F.col(label).cast("string").alias("label"), F.col("n").cast("bigint").alias("n"))


def answer_questions(studies: DataFrame, companies: DataFrame, year: int, month_suffix: str = "") -> dict[str, DataFrame]:
    """Every registry question, by name, asked of a written study table.

    The monthly questions take the completion months of ``year``; their names
    end in ``month_suffix``."""
    chart = st.monthly_chart_series(studies, year)
    monthly = {s.lower() + month_suffix: chart.where(F.col("status") == s) for s in (st.COMPLETED, st.TERMINATED)}
    return {
        "study_count": st.study_count(studies).select(
            F.lit("study_count").alias("question"), F.lit(1).alias("position"),
            F.lit(None).cast("string").alias("label"), F.col("n_studies").alias("n")),
        "study_types": _ranked(st.study_type_frequencies(studies), "study_types", "type"),
        "top_conditions": _ranked(st.top_conditions(studies), "top_conditions", "condition"),
        "top_non_pharma_sponsors": _ranked(st.top_non_pharma_sponsors(studies, companies),
                                           "top_non_pharma_sponsors", "sponsor"),
        "top_sponsors": _ranked(st.top_sponsors(studies), "top_sponsors", "sponsor"),
        **{q: df.select(F.lit(q).alias("question"), F.col("month").cast("int").alias("position"),
                        F.col("month_abbr").alias("label"), F.col("n").cast("bigint").alias("n"))
           for q, df in monthly.items()},
    }


def registry_answers(lines: DataFrame, company_lines: DataFrame, out_dir: str, year: int = 2023) -> DataFrame:
    """Clean once, write the study table, null profile and every answer; return the answers as one long table."""
    spark = lines.sparkSession
    base = out_dir.rstrip("/")
    st.clean_studies(lines).write.mode("overwrite").parquet(f"{base}/studies")
    studies = spark.read.parquet(f"{base}/studies")
    answers = answer_questions(studies, ingest_company_list(company_lines, COMPANY_TYPES), year, f"_{year}")
    extra = {"null_profile": st.null_profile(studies)}
    # The answers are small, independent jobs over the written study table;
    # submitting them from several threads lets Spark run them side by side.
    with ThreadPoolExecutor(max_workers=min(8, len(answers))) as pool:
        writes = [pool.submit(answer.write.mode("overwrite").parquet, f"{base}/answers/{question}")
                  for question, answer in answers.items()]
        writes += [pool.submit(df.write.mode("overwrite").parquet, f"{base}/{name}") for name, df in extra.items()]
        for done in writes:
            done.result()
    return spark.read.parquet(*[f"{base}/answers/{q}" for q in answers]).select(*ANSWER_COLUMNS)


def answers_by_year(studies: DataFrame, companies: DataFrame, years: Sequence[int]) -> DataFrame:
    """The answers for each snapshot_year of a study table partitioned by it,
    each year's questions reading that year's partition only."""
    answers = [answer.select(F.lit(year).alias("snapshot_year"), *ANSWER_COLUMNS)
               for year in years
               for answer in answer_questions(studies.where(F.col("snapshot_year") == year), companies, year).values()]
    return reduce(DataFrame.unionByName, answers)


def _ranked_sql(question: str, label: str, body_sql: str) -> str:
    return (f"SELECT '{question}' AS question, CAST(row_number() OVER (ORDER BY n DESC, {label} NULLS LAST) AS INTEGER) "
            f"AS position, {label} AS label, n FROM ({body_sql})")


def answers_sql(studies_sql: str, year: int) -> str:
    """Reference SQL of all answers over the study rows of ``studies_sql``."""
    return f"""
WITH s AS ({studies_sql}), c AS ({INGEST_COMPANY_LIST_SQL})
SELECT 'study_count' AS question, 1 AS position, CAST(NULL AS VARCHAR) AS label, count(*) AS n
  FROM (SELECT DISTINCT id FROM s)
UNION ALL {_ranked_sql('study_types', 'type', "SELECT type, count(*) AS n FROM s WHERE type IS NOT NULL GROUP BY type")}
UNION ALL {_ranked_sql('top_conditions', 'condition', "SELECT condition, count(*) AS n FROM (" + st.CONDITION_TOKENS_SQL + ") GROUP BY condition ORDER BY n DESC, condition LIMIT 5")}
UNION ALL {_ranked_sql('top_sponsors', 'sponsor', "SELECT sponsor, count(*) AS n FROM s GROUP BY sponsor ORDER BY n DESC, sponsor NULLS LAST LIMIT 5")}
UNION ALL SELECT 'top_non_pharma_sponsors', CAST(row_number() OVER (ORDER BY n DESC, sponsor) AS INTEGER), sponsor, n FROM (
  SELECT sponsor, count(*) AS n FROM s WHERE sponsor IS NOT NULL
  AND sponsor NOT IN (SELECT Parent_Company FROM c WHERE Parent_Company IS NOT NULL)
  GROUP BY sponsor ORDER BY n DESC, sponsor LIMIT 10)
UNION ALL SELECT lower(st.status) || '_{year}', CAST(m.month AS INTEGER), {MONTH_ABBR_SQL.format(m='m.month')},
  CAST(coalesce(c2.n, 0) AS BIGINT)
  FROM (VALUES ('COMPLETED'), ('TERMINATED')) st(status) CROSS JOIN range(1, 13) m(month)
  LEFT JOIN (SELECT status, month(d) AS month, count(*) AS n FROM (
      SELECT status, {sql_date('completion')} AS d FROM s WHERE status IN ('COMPLETED', 'TERMINATED'))
    WHERE year(d) = {year} GROUP BY 1, 2) c2 ON c2.status = st.status AND c2.month = m.month
"""


REGISTRY_ANSWERS_SQL = answers_sql(st.CLEAN_STUDIES_SQL, 2023)

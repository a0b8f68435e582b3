"""How long studies run, with open ones taken into account.

A mean over finished studies would leave out those that take longest.  The
Kaplan-Meier estimate counts an open study among those at risk for as long as it
is known to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialdesk.functions.dates import date_of_text
from trialdesk.plans.analysis import LATEST_STUDY_RECORDS_SQL
from trialdesk.plans.sqltext import sql_date
from trialdesk.plans.studies import COMPLETED, TERMINATED

ENDED_STATUSES = (COMPLETED, TERMINATED)
OPEN_STATUSES = ("RECRUITING", "ACTIVE_NOT_RECRUITING", "ENROLLING_BY_INVITATION")


def study_survival(records: DataFrame) -> DataFrame:
    """Per study type and number of months at which a study ended: studies at
    risk, studies ended, and the estimated share that runs longer.

    ``records`` has one row per study with loaded_at, up to which an open study is
    known to run.  Studies without the dates they need, or that end before they
    start, are left out.  The windows run over one row per type and month number."""
    ended = F.col("status").isin(*ENDED_STATUSES)
    start = date_of_text(F.col("start"))
    end = F.when(ended, date_of_text(F.col("completion"))).otherwise(F.col("loaded_at").cast("date"))
    months = 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)
    lengths = (records.where(F.col("status").isin(*ENDED_STATUSES, *OPEN_STATUSES))
               .select("type", months.alias("months"), ended.alias("ended")).where("months >= 0")
               .groupBy("type", "months").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("n_ended")))
    of_type = Window.partitionBy("type")
    at_risk = F.sum("n").over(of_type.orderBy(F.desc("months")))
    left = F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(of_type.orderBy("months"))
    return (lengths.withColumn("n_at_risk", at_risk).where("n_ended > 0")
            .select("type", "months", "n_at_risk", "n_ended", left.alias("share_running")))


# --- DuckDB reference SQL -----------------------------------------------------

_START, _COMPLETION = sql_date("start"), sql_date("completion")

STUDY_SURVIVAL_SQL = (
    f"WITH l AS ({LATEST_STUDY_RECORDS_SQL}),\n"
    "m AS (SELECT type, status IN ('COMPLETED', 'TERMINATED') AS ended, CAST(date_diff('month', "
    f"{_START}, CASE WHEN status IN ('COMPLETED', 'TERMINATED') THEN {_COMPLETION} ELSE CAST(loaded_at AS DATE) END) AS INTEGER) "
    "AS months FROM l WHERE status IN ('COMPLETED', 'TERMINATED', 'RECRUITING', 'ACTIVE_NOT_RECRUITING', "
    "'ENROLLING_BY_INVITATION')),\n"
    "t AS (SELECT DISTINCT type, months FROM m WHERE ended AND months >= 0),\n"
    "r AS (SELECT t.type, t.months, count(*) AS n_at_risk, count(*) FILTER (ended AND m.months = t.months) AS n_ended "
    "FROM t JOIN m ON m.type IS NOT DISTINCT FROM t.type AND m.months >= t.months GROUP BY 1, 2)\n"
    "SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY type ORDER BY months) AS share_running FROM r")

"""The pharmaceutical-company list and the jobs that join it to studies.

The list arrives as CSV text lines.  It is a reference list whose size does
not grow with the registry, so Spark broadcasts it where its size allows and
shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialdesk.functions.dates import date_of_text
from trialdesk.functions.names import name_key
from trialdesk.operators.matching import similar_names
from trialdesk.operators.relational import (
    group_count,
    join_left_outer,
    join_not_in,
    sort_by_count,
)
from trialdesk.plans.analysis import LATEST_STUDY_RECORDS_SQL
from trialdesk.plans.sqltext import sql_date, with_studies
from trialdesk.plans.studies import CLEAN_STUDIES_SQL
from trialdesk.sources.csv_lines import apply_types, infer_types, parse_csv_lines, select_columns_by_name

PARENT = "Parent_Company"

# Declared types of the company file's typed columns; all others are text.
COMPANY_TYPES = {"Penalty_USD": "double", "Penalty_Year": "int", "Action_Date": "date"}


def ingest_company_list(lines: DataFrame, types: dict[str, str] | None = None,
                        infer: bool = False) -> DataFrame:
    """Company CSV lines -> typed table, one row per data line (repeats kept).

    Columns whose header name contains a double quote are dropped.  Types come
    from ``types`` (default ``COMPANY_TYPES``), or from one inference pass
    over the data with ``infer=True``.
    """
    raw = select_columns_by_name(parse_csv_lines(lines))
    if infer:
        types = infer_types(raw)
    return apply_types(raw, COMPANY_TYPES if types is None else types)


def enforcement_actions(lines: DataFrame, names: list[str] | None = None) -> DataFrame:
    """(line_no, parent_company, action_date) of each company line that has both.

    ``names``, the names in the header line, must be given where lines arrive as a stream."""
    records = apply_types(parse_csv_lines(lines, names, keep_line_no=True).select("line_no", PARENT, "Action_Date"),
                          COMPANY_TYPES)
    return records.dropna(subset=[PARENT, "Action_Date"]).toDF("line_no", "parent_company", "action_date")


def studies_running_at_penalty(records: DataFrame, actions: DataFrame) -> DataFrame:
    """For each enforcement action, the parent company's studies under way that
    day, and how many of them were terminated.

    ``records`` has one row per study.  Starts and ends are summed by sponsor and
    day, so the running totals see at most one row per calendar day of a sponsor,
    however many studies it has."""
    ended_early = F.coalesce(F.col("status") == "TERMINATED", F.lit(False)).cast("long")
    dated = records.select("sponsor", ended_early.alias("ended_early"), date_of_text("start").alias("start"),
                           date_of_text("completion").alias("completion")).where("start <= completion")
    change = lambda day, sign: F.struct(day.alias("day"), F.lit(sign).cast("long").alias("n"),
                                        (sign * F.col("ended_early")).alias("ended"))
    changes = dated.select("sponsor", F.inline(F.array(
        change(F.col("start"), 1), change(F.date_add("completion", 1), -1))))
    asked = actions.select(F.col("parent_company").alias("sponsor"), F.col("action_date").alias("day")).distinct()
    days = (changes.join(asked.select("sponsor").distinct(), "sponsor", "left_semi")
            .unionByName(asked.withColumns({"n": F.lit(0).cast("long"), "ended": F.lit(0).cast("long")}))
            .groupBy("sponsor", "day").agg(F.sum("n").alias("n"), F.sum("ended").alias("ended")))
    so_far = Window.partitionBy("sponsor").orderBy("day")
    totals = days.select(F.col("sponsor").alias("parent_company"), F.col("day").alias("action_date"),
                         F.sum("n").over(so_far).alias("n_running"), F.sum("ended").over(so_far).alias("n_terminated"))
    return actions.join(totals, ["parent_company", "action_date"]).select(
        "line_no", "parent_company", "action_date", "n_running", "n_terminated")


def parent_names(companies: DataFrame) -> DataFrame:
    """Distinct non-NULL parent-company names."""
    return companies.select(F.col(PARENT)).where(F.col(PARENT).isNotNull()).distinct()


def penalty_totals_by_parent(companies: DataFrame) -> DataFrame:
    """Per non-NULL parent: records, summed penalties, first and last year."""
    return (companies.where(F.col(PARENT).isNotNull())
            .groupBy(F.col(PARENT).alias("parent_company"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum("Penalty_USD").alias("total_penalty_usd"),
                 F.min("Penalty_Year").alias("first_year"),
                 F.max("Penalty_Year").alias("last_year")))


def studies_with_company_records(studies: DataFrame, companies: DataFrame) -> DataFrame:
    """Each study row with every company record whose parent equals its
    sponsor; unmatched rows (NULL sponsors included) once with NULLs."""
    right = (companies.where(F.col(PARENT).isNotNull()).select(
        F.col(PARENT).alias("_parent"), F.col("Company").alias("company"),
        F.col("Penalty_USD").alias("penalty_usd")))
    joined = join_left_outer(studies.select("line_id", "sponsor"), right, "sponsor", "_parent")
    return joined.select("line_id", "sponsor", "company", "penalty_usd")


def sponsors_not_in_parent_list(studies: DataFrame, companies: DataFrame) -> DataFrame:
    """Rows per sponsor passing ``sponsor NOT IN (all Parent_Company values)``
    under SQL null logic (one NULL parent empties the result).  Counting runs
    before the exclusion; both key on sponsor, so the result is the same."""
    counts = group_count(studies.where(F.col("sponsor").isNotNull()), "sponsor")
    return sort_by_count(join_not_in(counts, companies.select(PARENT), "sponsor", PARENT), "sponsor")


def pharma_sponsor_activity(studies: DataFrame, companies: DataFrame) -> DataFrame:
    """For parents that sponsor at least one study row: rows, distinct ids and
    their penalty record count and total."""
    totals = penalty_totals_by_parent(companies)
    parents = totals.select("parent_company")
    pharma_rows = studies.join(parents, F.col("sponsor") == F.col("parent_company"), "left_semi")
    activity = (pharma_rows.groupBy(F.col("sponsor").alias("parent_company"))
                .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids")))
    return (activity.join(totals, "parent_company")
            .select("parent_company", "n_rows", "n_ids", "n_records", "total_penalty_usd"))


def match_sponsors_to_parents(studies: DataFrame, companies: DataFrame) -> DataFrame:
    """Each sponsor spelling with the parent company that it most likely means.

    Names are compared by their matching keys, and may differ in a tenth of the
    longer key's characters.  The nearest parent wins; ties go to the one spelled
    like the sponsor, then to the first in code-point order.  Keys and distances
    are worked out for distinct names only, ``n`` counts the spelling's rows."""
    sponsors = (group_count(studies.where(F.col("sponsor").isNotNull()), "sponsor")
                .withColumn("sponsor_key", name_key("sponsor")).where("sponsor_key != ''"))
    parents = (parent_names(companies).select(F.col(PARENT).alias("parent_company"))
               .withColumn("parent_key", name_key("parent_company")).where("parent_key != ''"))
    near = similar_names(sponsors.select(F.col("sponsor_key").alias("name")), parents.select(F.col("parent_key").alias("name")))
    found = (sponsors.join(near, F.col("sponsor_key") == F.col("left"))
             .join(parents, F.col("right") == F.col("parent_key")))
    order = F.struct("distance", F.col("parent_company") != F.col("sponsor"), "parent_company")
    return (found.groupBy("sponsor").agg(F.min(order).alias("best"), F.first("n").alias("n"))
            .select("sponsor", "best.parent_company", "best.distance", "n"))


# --- DuckDB reference SQL -----------------------------------------------------

# One CSV field: quoted (doubled quotes inside) or unquoted.
_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^,"]*)'


def _csv_field_sql(index: int) -> str:
    raw = f"regexp_extract(value, '^(?:{_CSV_FIELD},){{{index}}}({_CSV_FIELD})', 1)"
    return (f"nullif(CASE WHEN starts_with({raw}, '\"') "
            f"THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END, '')")


INGEST_COMPANY_LIST_SQL = f"""
SELECT {_csv_field_sql(0)} AS Company,
       {_csv_field_sql(1)} AS Parent_Company,
       try_cast({_csv_field_sql(2)} AS DOUBLE) AS Penalty_USD,
       try_cast({_csv_field_sql(3)} AS INTEGER) AS Penalty_Year,
       try_cast({_csv_field_sql(4)} AS DATE) AS Action_Date,
       {_csv_field_sql(5)} AS Offense_Category,
       {_csv_field_sql(6)} AS Agency,
       {_csv_field_sql(7)} AS HQ_Country,
       {_csv_field_sql(8)} AS Summary
FROM company_lines WHERE line_no <> 1
"""

ENFORCEMENT_ACTIONS_SQL = f"""
SELECT * FROM (SELECT line_no, {_csv_field_sql(1)} AS parent_company, try_cast({_csv_field_sql(4)} AS DATE) AS action_date
               FROM company_lines WHERE line_no <> 1) WHERE parent_company IS NOT NULL AND action_date IS NOT NULL
"""

STUDIES_RUNNING_AT_PENALTY_SQL = f"""
WITH a AS ({ENFORCEMENT_ACTIONS_SQL}),
r AS (SELECT sponsor, status, {sql_date('start')} AS d1, {sql_date('completion')} AS d2 FROM ({LATEST_STUDY_RECORDS_SQL}))
SELECT line_no, parent_company, action_date, count(d1) AS n_running,
  count(d1) FILTER (status = 'TERMINATED') AS n_terminated
FROM a LEFT JOIN r ON sponsor = parent_company AND action_date BETWEEN d1 AND d2 GROUP BY ALL
"""


def _with_both(body: str) -> str:
    return with_studies(CLEAN_STUDIES_SQL, f", c AS ({INGEST_COMPANY_LIST_SQL})\n{body}")


TOP_NON_PHARMA_SPONSORS_SQL = _with_both(
    "SELECT sponsor, count(*) AS n FROM s WHERE sponsor IS NOT NULL "
    "AND sponsor NOT IN (SELECT Parent_Company FROM c WHERE Parent_Company IS NOT NULL) "
    "GROUP BY sponsor ORDER BY n DESC, sponsor LIMIT 10")

_PENALTY_TOTALS_BODY = (
    "SELECT Parent_Company AS parent_company, count(*) AS n_records, sum(Penalty_USD) AS total_penalty_usd, "
    "min(Penalty_Year) AS first_year, max(Penalty_Year) AS last_year FROM c "
    "WHERE Parent_Company IS NOT NULL GROUP BY 1")

PENALTY_TOTALS_BY_PARENT_SQL = f"WITH c AS ({INGEST_COMPANY_LIST_SQL})\n{_PENALTY_TOTALS_BODY}"

STUDIES_WITH_COMPANY_RECORDS_SQL = _with_both(
    "SELECT s.line_id, s.sponsor, c.Company AS company, c.Penalty_USD AS penalty_usd "
    "FROM s LEFT JOIN c ON s.sponsor = c.Parent_Company")

SPONSORS_NOT_IN_PARENT_LIST_SQL = _with_both(
    "SELECT sponsor, count(*) AS n FROM s WHERE sponsor NOT IN (SELECT Parent_Company FROM c) "
    "GROUP BY sponsor ORDER BY n DESC, sponsor")

PHARMA_SPONSOR_ACTIVITY_SQL = _with_both(
    f", t AS ({_PENALTY_TOTALS_BODY})\n"
    "SELECT t.parent_company, count(*) AS n_rows, count(DISTINCT s.id) AS n_ids, "
    "any_value(t.n_records) AS n_records, any_value(t.total_penalty_usd) AS total_penalty_usd "
    "FROM s JOIN t ON s.sponsor = t.parent_company GROUP BY t.parent_company")

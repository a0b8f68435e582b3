"""The study table and the registry's core questions.

``clean_studies`` turns raw export lines into the 14-column study table.
The export is not valid TSV: each line is wrapped in double quotes and
followed by padding commas, some lines are short (a record broken by a line
break), some carry an extra field, and the header repeats inside files.  The
cleaning runs as one map-only stage: strip quote/comma runs from the line
ends, drop header and blank lines, split on TAB, project by position.

The questions count *rows*, not distinct studies, except ``study_count``: a
repeated line counts twice everywhere else.  Every ranking orders by count
descending and then by key ascending, so ties come out in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialdesk.functions.dates import date_of_text, month_abbreviation_of_number, month_full_name
from trialdesk.functions.text import literal_replace, regex_remove, split_string
from trialdesk.operators.cleaning import (
    explode_delimited,
    filter_non_empty,
    null_profile as profile_nulls,
    positional_columns,
    raise_on_long,
    strip_line,
)
from trialdesk.operators.relational import (
    count_distinct_values,
    fill_missing_months,
    group_count,
    join_anti,
    sort_by_count,
    top_k,
)
from trialdesk.plans.sqltext import MONTH_ABBR_SQL, MONTH_NAME_SQL, sql_date, with_studies

# Field names of the export header, in file order.
REGISTRY_HEADER = [
    "id", "Study Title", "Acronym", "Status", "Conditions", "Interventions", "Sponsor",
    "Collaborators", "Enrollment", "Funder Type", "Type", "Study Design", "Start", "Completion",
]
HEADER_TEXT = "\t".join(REGISTRY_HEADER)

# Column names of the study table, in the same order.
STUDY_COLUMNS = [
    "id", "study_title", "acronym", "status", "conditions", "interventions", "sponsor",
    "collaborators", "enrollment", "funder_type", "type", "study_design", "start", "completion",
]

COMPLETED = "COMPLETED"
TERMINATED = "TERMINATED"


def study_fields(value: str = "value"):
    """(trimmed line, TAB-split fields) of a raw export line."""
    body = strip_line(F.col(value))
    return body, split_string(body, "\t")


def has_min_fields(body, min_fields: int, sep: str = "\t"):
    """True when ``body`` splits into at least ``min_fields`` fields, tested
    by counting separators, so the filter builds no array."""
    if min_fields <= 1:
        return F.lit(True)
    if min_fields == 2:
        return body.contains(sep)
    return (F.length(body) - F.length(F.replace(body, F.lit(sep), F.lit("")))) >= min_fields - 1


def is_data_line(body, min_fields: int = 2):
    """Not a header and at least ``min_fields`` fields (a blank line has one)."""
    return (body != F.lit(HEADER_TEXT)) & has_min_fields(body, min_fields)


def clean_studies(lines: DataFrame, keep=("line_id",), value: str = "value",
                  min_fields: int = 2, strict: bool = False) -> DataFrame:
    """Raw export lines -> the study table, one row per kept line.

    Every header line is dropped (files repeat it), as are lines with fewer
    than ``min_fields`` fields.  Missing trailing fields are NULL, fields past
    the 14th are ignored, empty fields stay ``''``.  Quotes are deleted from
    ``id``, quotes and commas from ``completion``; nothing else changes.

    With ``strict=True`` a kept line with more than 14 fields fails the job.
    ``keep`` names input columns carried through (``line_id`` by default).
    """
    body, fields = study_fields(value)
    # The split array is projected once and every column reads it, instead of
    # each of the 14 columns re-splitting the line.
    staged = lines.select(*[F.col(k) for k in keep], F.col(value).alias("_line"),
                          body.alias("_body"), fields.alias("_fields"))
    kept = staged.where(is_data_line(F.col("_body"), min_fields))
    if strict:
        kept = kept.where(raise_on_long(F.col("_fields"), len(STUDY_COLUMNS), F.col("_line")))
    cols = positional_columns(F.col("_fields"), STUDY_COLUMNS)
    cols[0] = literal_replace(F.get(F.col("_fields"), 0), '"').alias("id")
    cols[-1] = regex_remove(F.get(F.col("_fields"), len(STUDY_COLUMNS) - 1), '[",]').alias("completion")
    return kept.select(*[F.col(k) for k in keep], *cols)


def study_count(studies: DataFrame) -> DataFrame:
    """Distinct study ids, compared exactly; NULL counts as one more value."""
    return count_distinct_values(studies, "id", "n_studies")


def study_type_frequencies(studies: DataFrame, k: int | None = None) -> DataFrame:
    """Rows per non-NULL type, most frequent first (``''`` is a type)."""
    counts = group_count(studies.where(F.col("type").isNotNull()), "type")
    return top_k(counts, k, "type") if k else sort_by_count(counts, "type")


def condition_tokens(studies: DataFrame, keep=(), drop_empty_tokens: bool = False) -> DataFrame:
    """One row per condition token of every row whose conditions cell is
    neither NULL nor ``''``; empty tokens (``Stroke|``) are kept by default."""
    return explode_delimited(filter_non_empty(studies, "conditions"), "conditions", "|",
                             "condition", keep=keep, drop_empty_tokens=drop_empty_tokens)


def condition_frequencies(studies: DataFrame) -> DataFrame:
    """Occurrences of every condition token, most frequent first."""
    return sort_by_count(group_count(condition_tokens(studies), "condition"), "condition")


def top_conditions(studies: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent condition tokens."""
    return top_k(group_count(condition_tokens(studies), "condition"), k, "condition")


def top_non_pharma_sponsors(studies: DataFrame, parents: DataFrame, k: int = 10,
                            parent_col: str = "Parent_Company") -> DataFrame:
    """The ``k`` most frequent sponsors that are not exactly a parent company.

    Counting comes first: the join then sees one row per distinct sponsor
    instead of one per study, so a sponsor holding a large share of all rows
    does not skew it.  NULL parents never match, NULL sponsors are dropped.
    """
    counts = group_count(studies.where(F.col("sponsor").isNotNull()), "sponsor")
    names = parents.select(F.col(parent_col).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    return top_k(join_anti(counts, names, "sponsor", "_parent"), k, "sponsor")


def top_sponsors(studies: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent sponsors of any kind; NULL is a group (last on ties)."""
    return top_k(group_count(studies, "sponsor"), k, "sponsor")


def with_completion_date(studies: DataFrame, name: str = "completion_date") -> DataFrame:
    """The rows with the validated completion date added."""
    return studies.withColumn(name, date_of_text(F.col("completion")))


def status_by_month(studies: DataFrame, statuses, year: int) -> DataFrame:
    """(status, month, n) of rows with one of ``statuses`` whose completion
    date lies in ``year``; months without rows are absent."""
    d = date_of_text(F.col("completion"))
    rows = studies.where(F.col("status").isin(list(statuses)) & (F.year(d) == year))
    return (rows.select("status", F.month(d).alias("month"))
            .groupBy("status", "month").agg(F.count(F.lit(1)).alias("n")))


def completed_by_month(studies: DataFrame, year: int = 2023, status: str = COMPLETED) -> DataFrame:
    """Rows with ``status`` per completion month of ``year``, full month names."""
    counts = status_by_month(studies, [status], year)
    return (counts.select("month", month_full_name(F.col("month")).alias("month_name"), "n")
            .orderBy("month"))


def terminated_by_month(studies: DataFrame, year: int = 2023, status: str = TERMINATED) -> DataFrame:
    """Rows with ``status`` per completion month of ``year``, month abbreviations."""
    counts = status_by_month(studies, [status], year)
    return (counts.select("month", month_abbreviation_of_number(F.col("month")).alias("month_abbr"), "n")
            .orderBy("month"))


def monthly_chart_series(studies: DataFrame, year: int = 2023,
                         statuses=(COMPLETED, TERMINATED)) -> DataFrame:
    """Twelve zero-filled monthly points per status, as drawn in bar charts."""
    counts = status_by_month(studies, statuses, year)
    filled = fill_missing_months(counts, keys={"status": list(statuses)})
    return (filled.select("status", "month", month_abbreviation_of_number(F.col("month")).alias("month_abbr"), "n")
            .orderBy("status", "month"))


def null_profile(studies: DataFrame) -> DataFrame:
    """Missing (NULL or NaN-text) cells per study column, in one row."""
    return profile_nulls(studies, STUDY_COLUMNS)


# --- DuckDB reference SQL over the raw tables -------------------------------

_HEADER_SQL = " || chr(9) || ".join(f"'{h}'" for h in REGISTRY_HEADER)
_FIELDS_SQL = ",\n       ".join(
    f"f[{i + 1}] AS {name}" for i, name in enumerate(STUDY_COLUMNS) if name not in ("id", "completion"))

CLEAN_STUDIES_SQL = f"""
SELECT line_id,
       replace(f[1], '"', '') AS id,
       {_FIELDS_SQL},
       regexp_replace(f[14], '[",]', '', 'g') AS completion
FROM (
  SELECT line_id, string_split(b, chr(9)) AS f
  FROM (SELECT line_id, regexp_replace(value, '^[",]+|[",]+$', '', 'g') AS b FROM registry_lines)
  WHERE b <> {_HEADER_SQL}
)
WHERE len(f) >= 2
"""

STUDY_COUNT_SQL = with_studies(CLEAN_STUDIES_SQL, "SELECT count(*) AS n_studies FROM (SELECT DISTINCT id FROM s)")

STUDY_TYPE_FREQUENCIES_SQL = with_studies(
    CLEAN_STUDIES_SQL,
    "SELECT type, count(*) AS n FROM s WHERE type IS NOT NULL GROUP BY type ORDER BY n DESC, type")

CONDITION_TOKENS_SQL = ("SELECT unnest(string_split(conditions, '|')) AS condition FROM s "
                        "WHERE conditions IS NOT NULL AND conditions <> ''")

CONDITION_FREQUENCIES_SQL = with_studies(
    CLEAN_STUDIES_SQL,
    f"SELECT condition, count(*) AS n FROM ({CONDITION_TOKENS_SQL}) GROUP BY condition "
    "ORDER BY n DESC, condition")

TOP_CONDITIONS_SQL = with_studies(
    CLEAN_STUDIES_SQL,
    f"SELECT condition, count(*) AS n FROM ({CONDITION_TOKENS_SQL}) GROUP BY condition "
    "ORDER BY n DESC, condition LIMIT 5")

TOP_SPONSORS_SQL = with_studies(
    CLEAN_STUDIES_SQL,
    "SELECT sponsor, count(*) AS n FROM s GROUP BY sponsor ORDER BY n DESC, sponsor NULLS LAST LIMIT 5")


def _monthly_sql(status: str, label: str, label_sql: str) -> str:
    d = sql_date("completion")
    return with_studies(
        CLEAN_STUDIES_SQL,
        f"SELECT CAST(month(d) AS INTEGER) AS month, {label_sql.format(m='month(d)')} AS {label}, "
        f"count(*) AS n FROM (SELECT {d} AS d FROM s WHERE status = '{status}') "
        "WHERE year(d) = 2023 GROUP BY 1, 2 ORDER BY 1")


COMPLETED_BY_MONTH_SQL = _monthly_sql(COMPLETED, "month_name", MONTH_NAME_SQL)
TERMINATED_BY_MONTH_SQL = _monthly_sql(TERMINATED, "month_abbr", MONTH_ABBR_SQL)

MONTHLY_CHART_SERIES_SQL = with_studies(
    CLEAN_STUDIES_SQL,
    f"""SELECT st.status, CAST(m.month AS INTEGER) AS month, {MONTH_ABBR_SQL.format(m='m.month')} AS month_abbr,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (VALUES ('COMPLETED'), ('TERMINATED')) st(status)
CROSS JOIN range(1, 13) m(month)
LEFT JOIN (
  SELECT status, month(d) AS month, count(*) AS n
  FROM (SELECT status, {sql_date('completion')} AS d FROM s WHERE status IN ('COMPLETED', 'TERMINATED'))
  WHERE year(d) = 2023 GROUP BY 1, 2
) c ON c.status = st.status AND c.month = m.month
ORDER BY 1, 2""")

NULL_PROFILE_SQL = with_studies(
    CLEAN_STUDIES_SQL,
    "SELECT " + ", ".join(
        f"CAST(count_if({c} IS NULL OR lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) = 'nan') AS BIGINT) AS {c}" for c in STUDY_COLUMNS)
    + " FROM s")

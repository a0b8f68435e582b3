"""Single-operator views of the registry tables.

Each function applies one building block (a projection, a filter, a join, a
sort, a column function) to the delivered tables and returns the result, so
every operator can be run, inspected and checked on its own.  The reference
SQL beside each states the same result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialdesk.functions import (
    array_pad,
    date_parts,
    date_text_parts,
    is_missing,
    literal_replace,
    month_abbreviation,
    month_full_name,
    regex_remove,
    split_string,
    trim_chars,
)
from trialdesk.operators.cleaning import (
    drop_header,
    explode_delimited,
    filter_min_fields,
    filter_non_empty,
    filter_null,
    last_field,
    scan_ragged_tsv,
)
from trialdesk.operators.relational import (
    count_distinct_values,
    distinct_values,
    fill_missing_months,
    group_count,
    join_anti,
    join_left_outer,
    join_not_in,
    preview_rows,
    sort_by_count,
    sort_by_key,
    sort_by_label,
    top_k,
)
from trialdesk.plans.companies import INGEST_COMPANY_LIST_SQL, ingest_company_list
from trialdesk.plans.sqltext import MONTH_ABBR_SQL, MONTH_NAME_SQL, sql_date, with_studies
from trialdesk.plans.studies import (
    _HEADER_SQL,
    CLEAN_STUDIES_SQL,
    COMPLETED,
    HEADER_TEXT,
    STUDY_COLUMNS,
    TERMINATED,
    clean_studies,
    status_by_month,
    study_fields,
)
from trialdesk.functions.dates import month_abbreviation_of_number
from trialdesk.sources import tables
from trialdesk.sources.text_files import scan_delimited_raw


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.registry_lines(spark, folder)


def _studies(spark: SparkSession, folder: str) -> DataFrame:
    return clean_studies(_lines(spark, folder))


def _parents(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_company_list(tables.company_lines(spark, folder)).select(
        F.col("Parent_Company").alias("parent_company"))


# --- scans ------------------------------------------------------------------------

def raw_fields_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines split on TAB into the 14 named columns (no trimming, no
    header removal); short lines padded with NULL, extra fields ignored."""
    return scan_ragged_tsv(_lines(spark, folder), STUDY_COLUMNS, keep=["line_id"])


def raw_fields_without_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Positional fields of each raw line after deleting every double quote."""
    return scan_delimited_raw(_lines(spark, folder), "\t", delete='"').select("line_id", "fields")


def first_study_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` study rows in line order."""
    return preview_rows(_studies(spark, folder), n, "line_id")


# --- projections and filters -----------------------------------------------------------

def study_ids_and_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """Study id and sponsor of each cleaned row."""
    return _studies(spark, folder).select("line_id", F.col("id").alias("study_id"), "sponsor")


def first_sponsor_and_last_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields by position: the first, the seventh and the last of each trimmed line."""
    _, fields = study_fields()
    return _lines(spark, folder).select(
        "line_id", F.get(fields, 0).alias("first_field"), F.get(fields, 6).alias("seventh_field"),
        last_field(fields).alias("last_field"))


def studies_with_completion_date(spark: SparkSession, folder: str) -> DataFrame:
    """The study table with derived completion_year and completion_month."""
    year, month = date_parts(F.col("completion"))
    return _studies(spark, folder).withColumns({"completion_year": year, "completion_month": month}) \
        .select("line_id", "completion", "completion_year", "completion_month")


def lines_without_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines minus every header line (compared after trimming the ends)."""
    lines = _lines(spark, folder)
    body, _ = study_fields()
    return drop_header(lines.select("line_id", "value", body.alias("body")), "body", HEADER_TEXT) \
        .select("line_id", "value")


def lines_with_study_type_field(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with at least 11 fields, the ones that carry a study type."""
    _, fields = study_fields()
    lines = _lines(spark, folder).select("line_id", fields.alias("fields"))
    return filter_min_fields(lines, "fields", 11).select("line_id", F.size("fields").alias("n_fields"))


def studies_without_type(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows whose type is NULL."""
    return filter_null(_studies(spark, folder), "type").select("line_id", "id")


def studies_with_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows whose conditions cell is neither NULL nor empty."""
    return filter_non_empty(_studies(spark, folder), "conditions").select("line_id", "conditions")


def completed_interventional_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Completed interventional rows (exact, case-sensitive tests)."""
    s = _studies(spark, folder)
    return s.where((F.col("status") == COMPLETED) & (F.col("type") == "INTERVENTIONAL")).select("line_id", "id")


def studies_not_finished(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose status is not in the literal list (COMPLETED, TERMINATED);
    SQL null logic, so NULL statuses are left out."""
    s = _studies(spark, folder)
    return s.where(~F.col("status").isin(COMPLETED, TERMINATED)).select("line_id", "status")


def condition_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per condition token of each study row, empty tokens included."""
    return explode_delimited(filter_non_empty(_studies(spark, folder), "conditions"), "conditions", "|",
                             "condition", keep=["line_id"])


# --- joins ------------------------------------------------------------------------------

def studies_with_parent_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each study row with every equal parent-company name; unmatched rows once."""
    rows = _studies(spark, folder).select("line_id", "sponsor")
    return join_left_outer(rows, _parents(spark, folder), "sponsor", "parent_company")


def studies_of_non_parent_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """Study rows whose sponsor equals no parent company (NULL sponsors kept)."""
    rows = _studies(spark, folder).select("line_id", "sponsor")
    return join_anti(rows, _parents(spark, folder), "sponsor", "parent_company")


def studies_sponsor_not_in_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Study rows passing sponsor NOT IN the parent column, SQL null logic."""
    rows = _studies(spark, folder).select("line_id", "sponsor")
    return join_not_in(rows, _parents(spark, folder), "sponsor", "parent_company")


def completed_months_filled(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Completed rows per month of ``year``, all twelve months, zero-filled."""
    counts = status_by_month(_studies(spark, folder), [COMPLETED], year).drop("status")
    return sort_by_key(fill_missing_months(counts), "month")


# --- aggregates and sorts -------------------------------------------------------------------

def status_type_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct (status, type) pairs."""
    return distinct_values(_studies(spark, folder), ["status", "type"])


def distinct_sponsor_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct sponsors, NULL counted as a value."""
    return count_distinct_values(_studies(spark, folder), "sponsor", "n_sponsors")


def funder_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per funder type."""
    return group_count(_studies(spark, folder), "funder_type")


def sponsors_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Every sponsor by row count, most frequent first."""
    return sort_by_count(group_count(_studies(spark, folder), "sponsor"), "sponsor")


def rows_per_completion_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per validated completion month, in month order."""
    _, month = date_parts(F.col("completion"))
    rows = _studies(spark, folder).select(month.alias("month"))
    return sort_by_key(group_count(rows, "month"), "month")


def terminated_months_by_label(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Terminated rows of ``year`` per month abbreviation, alphabetical."""
    counts = status_by_month(_studies(spark, folder), [TERMINATED], year)
    labelled = counts.select(month_abbreviation_of_number(F.col("month")).alias("month_abbr"), "n")
    return sort_by_label(labelled, "month_abbr")


def top_four_study_types(spark: SparkSession, folder: str) -> DataFrame:
    """The four most frequent study types."""
    s = _studies(spark, folder).where(F.col("type").isNotNull())
    return top_k(group_count(s, "type"), 4, "type")


# --- column functions ------------------------------------------------------------------------

def completion_field_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The raw 14th field with every quote and comma deleted."""
    fields = split_string(F.col("value"), "\t")
    return _lines(spark, folder).select("line_id", regex_remove(F.get(fields, 13), '[",]').alias("completion"))


def lines_without_double_commas(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines with every doubled comma deleted."""
    return _lines(spark, folder).select("line_id", literal_replace(F.col("value"), ",,").alias("value"))


def lines_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines with quote and comma runs stripped from both ends."""
    return _lines(spark, folder).select("line_id", trim_chars(F.col("value"), '",').alias("value"))


def condition_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's conditions split on the pipe, empty tokens kept."""
    s = _studies(spark, folder)
    return s.select("line_id", split_string(F.col("conditions"), "|").alias("conditions"))


def padded_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each trimmed line's first 14 fields as an array, NULL-padded."""
    _, fields = study_fields()
    return _lines(spark, folder).select("line_id", F.array(*array_pad(fields, 14)).alias("fields"))


def completion_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Validated completion year and month of each row."""
    year, month = date_parts(F.col("completion"))
    return _studies(spark, folder).select("line_id", year.alias("year"), month.alias("month"))


def completion_text_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Completion year and month as raw text tokens."""
    ty, tm = date_text_parts(F.col("completion"))
    return _studies(spark, folder).select("line_id", ty.alias("text_year"), tm.alias("text_month"))


def completion_month_names(spark: SparkSession, folder: str) -> DataFrame:
    """English month name of each row's completion month, Unknown without one."""
    _, month = date_parts(F.col("completion"))
    return _studies(spark, folder).select("line_id", month_full_name(month).alias("month_name"))


def completion_month_abbreviations(spark: SparkSession, folder: str) -> DataFrame:
    """Month abbreviation of each row's two-digit text month token."""
    _, tm = date_text_parts(F.col("completion"))
    return _studies(spark, folder).select("line_id", month_abbreviation(tm).alias("month_abbr"))


def enrollment_missing_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each row's enrollment is missing (NULL or NaN text)."""
    return _studies(spark, folder).select("line_id", is_missing(F.col("enrollment")).alias("enrollment_missing"))


# --- DuckDB reference SQL ------------------------------------------------------------------------

def _s(body: str) -> str:
    return with_studies(CLEAN_STUDIES_SQL, body)


_BODY = "regexp_replace(value, '^[\",]+|[\",]+$', '', 'g')"
_F = f"string_split({_BODY}, chr(9))"
_D = sql_date("completion")
_PARENTS = f"(SELECT Parent_Company AS parent_company FROM ({INGEST_COMPANY_LIST_SQL}))"

RAW_FIELDS_BY_NAME_SQL = "SELECT line_id, " + ", ".join(
    f"string_split(value, chr(9))[{i + 1}] AS {c}" for i, c in enumerate(STUDY_COLUMNS)) + " FROM registry_lines"
RAW_FIELDS_WITHOUT_QUOTES_SQL = "SELECT line_id, string_split(replace(value, '\"', ''), chr(9)) AS fields FROM registry_lines"
FIRST_STUDY_ROWS_SQL = _s("SELECT * FROM s ORDER BY line_id LIMIT 20")
STUDY_IDS_AND_SPONSORS_SQL = _s("SELECT line_id, id AS study_id, sponsor FROM s")
FIRST_SPONSOR_AND_LAST_FIELDS_SQL = (
    f"SELECT line_id, {_F}[1] AS first_field, {_F}[7] AS seventh_field, {_F}[len({_F})] AS last_field FROM registry_lines")
STUDIES_WITH_COMPLETION_DATE_SQL = _s(
    f"SELECT line_id, completion, CAST(year({_D}) AS INTEGER) AS completion_year, "
    f"CAST(month({_D}) AS INTEGER) AS completion_month FROM s")
LINES_WITHOUT_HEADERS_SQL = f"SELECT line_id, value FROM registry_lines WHERE {_BODY} <> {_HEADER_SQL}"
LINES_WITH_STUDY_TYPE_FIELD_SQL = (
    f"SELECT line_id, CAST(len({_F}) AS INTEGER) AS n_fields FROM registry_lines WHERE len({_F}) >= 11")
STUDIES_WITHOUT_TYPE_SQL = _s("SELECT line_id, id FROM s WHERE type IS NULL")
STUDIES_WITH_CONDITIONS_SQL = _s("SELECT line_id, conditions FROM s WHERE conditions IS NOT NULL AND conditions <> ''")
COMPLETED_INTERVENTIONAL_STUDIES_SQL = _s(
    "SELECT line_id, id FROM s WHERE status = 'COMPLETED' AND type = 'INTERVENTIONAL'")
STUDIES_NOT_FINISHED_SQL = _s("SELECT line_id, status FROM s WHERE status NOT IN ('COMPLETED', 'TERMINATED')")
CONDITION_MENTIONS_SQL = _s(
    "SELECT line_id, unnest(string_split(conditions, '|')) AS condition FROM s "
    "WHERE conditions IS NOT NULL AND conditions <> ''")
STUDIES_WITH_PARENT_MATCHES_SQL = _s(
    f"SELECT s.line_id, s.sponsor, p.parent_company FROM s LEFT JOIN {_PARENTS} p ON s.sponsor = p.parent_company")
STUDIES_OF_NON_PARENT_SPONSORS_SQL = _s(
    f"SELECT line_id, sponsor FROM s WHERE NOT EXISTS (SELECT 1 FROM {_PARENTS} p WHERE p.parent_company = s.sponsor)")
STUDIES_SPONSOR_NOT_IN_PARENTS_SQL = _s(f"SELECT line_id, sponsor FROM s WHERE sponsor NOT IN {_PARENTS}")
COMPLETED_MONTHS_FILLED_SQL = _s(
    f"SELECT CAST(m.month AS INTEGER) AS month, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM range(1, 13) m(month) "
    f"LEFT JOIN (SELECT month(d) AS month, count(*) AS n FROM (SELECT {_D} AS d FROM s WHERE status = 'COMPLETED') "
    f"WHERE year(d) = 2023 GROUP BY 1) c ON c.month = m.month ORDER BY 1")
STATUS_TYPE_PAIRS_SQL = _s("SELECT DISTINCT status, type FROM s")
DISTINCT_SPONSOR_COUNT_SQL = _s("SELECT count(*) AS n_sponsors FROM (SELECT DISTINCT sponsor FROM s)")
FUNDER_TYPE_COUNTS_SQL = _s("SELECT funder_type, count(*) AS n FROM s GROUP BY 1")
SPONSORS_BY_FREQUENCY_SQL = _s("SELECT sponsor, count(*) AS n FROM s GROUP BY 1 ORDER BY n DESC, sponsor NULLS LAST")
ROWS_PER_COMPLETION_MONTH_SQL = _s(
    f"SELECT CAST(month({_D}) AS INTEGER) AS month, count(*) AS n FROM s GROUP BY 1 ORDER BY 1 NULLS LAST")
TERMINATED_MONTHS_BY_LABEL_SQL = _s(
    f"SELECT {MONTH_ABBR_SQL.format(m='month(d)')} AS month_abbr, count(*) AS n FROM "
    f"(SELECT {_D} AS d FROM s WHERE status = 'TERMINATED') WHERE year(d) = 2023 GROUP BY 1 ORDER BY 1")
TOP_FOUR_STUDY_TYPES_SQL = _s(
    "SELECT type, count(*) AS n FROM s WHERE type IS NOT NULL GROUP BY 1 ORDER BY n DESC, type LIMIT 4")
COMPLETION_FIELD_CLEANED_SQL = (
    "SELECT line_id, regexp_replace(string_split(value, chr(9))[14], '[\",]', '', 'g') AS completion FROM registry_lines")
LINES_WITHOUT_DOUBLE_COMMAS_SQL = "SELECT line_id, replace(value, ',,', '') AS value FROM registry_lines"
LINES_TRIMMED_SQL = f"SELECT line_id, {_BODY} AS value FROM registry_lines"
CONDITION_LISTS_SQL = _s("SELECT line_id, string_split(conditions, '|') AS conditions FROM s")
PADDED_FIELDS_SQL = "SELECT line_id, [" + ", ".join(f"{_F}[{i}]" for i in range(1, 15)) + "] AS fields FROM registry_lines"
COMPLETION_YEAR_MONTH_SQL = _s(
    f"SELECT line_id, CAST(year({_D}) AS INTEGER) AS year, CAST(month({_D}) AS INTEGER) AS month FROM s")
COMPLETION_TEXT_TOKENS_SQL = _s(
    "SELECT line_id, string_split(completion, '-')[1] AS text_year, string_split(completion, '-')[2] AS text_month FROM s")
COMPLETION_MONTH_NAMES_SQL = _s(
    f"SELECT line_id, coalesce({MONTH_NAME_SQL.format(m='month(' + _D + ')')}, 'Unknown') AS month_name FROM s")
COMPLETION_MONTH_ABBREVIATIONS_SQL = _s(
    f"SELECT line_id, CASE WHEN string_split(completion, '-')[2] IN "
    f"('01','02','03','04','05','06','07','08','09','10','11','12') "
    f"THEN {MONTH_ABBR_SQL.format(m='CAST(string_split(completion, chr(45))[2] AS INTEGER)')} END AS month_abbr FROM s")
ENROLLMENT_MISSING_FLAGS_SQL = _s(
    "SELECT line_id, enrollment IS NULL OR lower(regexp_replace(enrollment, '^\\s+|\\s+$', '', 'g')) = 'nan' "
    "AS enrollment_missing FROM s")

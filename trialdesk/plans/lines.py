"""Jobs over the raw export lines: field splits, the legacy padding
clean-up, field-count profile, per-delivery audit and line validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialdesk.functions.text import literal_replace, split_string, trim_chars
from trialdesk.operators.relational import group_count
from trialdesk.plans.studies import _HEADER_SQL, HEADER_TEXT, clean_studies, study_fields

# Export time inside a chunk file name: ctg_<yyyyMMddTHHmm>_...
EXPORT_TIME_PATTERN = r"ctg_([0-9]{8}T[0-9]{4})"
EXPORT_TIME_FORMAT = "yyyyMMdd'T'HHmm"
OPEN_STATUSES = ["RECRUITING", "ACTIVE_NOT_RECRUITING", "NOT_YET_RECRUITING", "ENROLLING_BY_INVITATION"]
# A well-formed study id: CTX and ten digits.
STUDY_ID_PATTERN = r"^CTX[0-9]{10}$"
# Strict registry date: yyyy-MM or yyyy-MM-dd, two-digit month and day.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}(-[0-9]{2})?$"


def split_registry_fields(lines: DataFrame) -> DataFrame:
    """Each raw line split on TAB with no trimming or quote handling."""
    fields = split_string(F.col("value"), "\t")
    return lines.select("line_id", fields.alias("fields"), F.size(fields).alias("n_fields"))


def strip_comma_padding(lines: DataFrame) -> DataFrame:
    """Legacy clean-up: delete every ``,,`` (left to right, no overlap), then
    strip quote and comma runs from both ends."""
    return lines.select("line_id", trim_chars(literal_replace(F.col("value"), ",,"), '",').alias("cleaned"))


def field_count_profile(lines: DataFrame) -> DataFrame:
    """Lines per number of TAB-separated fields after trimming the ends."""
    _, fields = study_fields()
    return (group_count(lines.select(F.size(fields).alias("n_fields")), "n_fields", "n_lines")
            .orderBy("n_fields"))


def exported_at(source_file) -> F.Column:
    """Export time encoded in a chunk file name (UTC, no time zone); NULL when
    the name carries no valid time."""
    text = F.regexp_extract(source_file, EXPORT_TIME_PATTERN, 1)

    def part(pos: int, n: int) -> F.Column:
        return F.substring(text, pos, n).try_cast("int")

    return F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), F.lit(0))


def minutes_between(start, end) -> F.Column:
    """Whole minutes from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(60_000_000)).cast("bigint")


def file_load_audit(lines: DataFrame) -> DataFrame:
    """One row per delivery (source_file, loaded_at): line kinds, export time,
    landing delay in whole minutes and whether a later delivery replaced it.

    The window for ``superseded`` runs after aggregation, over one row per
    delivery."""
    body, fields = study_fields()
    is_header = body == F.lit(HEADER_TEXT)
    is_blank = body == F.lit("")
    per_delivery = (lines.groupBy("source_file", "loaded_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_header).alias("n_header"),
        F.count_if(is_blank).alias("n_blank"),
        F.count_if(~is_header & ~is_blank & (F.size(fields) >= 2)).alias("n_data")))
    exp = exported_at(F.col("source_file"))
    lag = minutes_between(F.col("exported_at"), F.col("loaded_at"))
    latest = F.max("loaded_at").over(Window.partitionBy("source_file"))
    return (per_delivery.withColumn("exported_at", exp)
            .withColumn("lag_minutes", lag)
            .withColumn("superseded", F.col("loaded_at") < latest)
            .select("source_file", "loaded_at", "n_lines", "n_header", "n_blank", "n_data",
                    "exported_at", "lag_minutes", "superseded"))


def _strict_date_ok(col) -> F.Column:
    return (col == F.lit("")) | (col.rlike(STRICT_DATE_PATTERN) & col.try_cast("date").isNotNull())


def classify_registry_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with ``reason``: NULL for a valid study record, else the
    first of blank, header, short, long, bad_id, bad_date that applies."""
    body, fields = study_fields()
    n = F.size(fields)
    study_id = literal_replace(F.get(fields, 0), '"')
    start = F.get(fields, 12)
    completion = F.regexp_replace(F.get(fields, 13), '[",]', "")
    reason = (F.when(body == F.lit(""), F.lit("blank"))
              .when(body == F.lit(HEADER_TEXT), F.lit("header"))
              .when(n < 14, F.lit("short"))
              .when(n > 14, F.lit("long"))
              .when(~F.coalesce(study_id.rlike(STUDY_ID_PATTERN), F.lit(False)), F.lit("bad_id"))
              .when(~(_strict_date_ok(start) & _strict_date_ok(completion)), F.lit("bad_date")))
    return lines.withColumn("reason", reason)


def validate_registry_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: lines that are not well-formed study records, with the reason."""
    return (classify_registry_lines(lines).where(F.col("reason").isNotNull())
            .select("line_id", "source_file", "line_no", "reason"))


def valid_study_rows(lines: DataFrame) -> DataFrame:
    """Study rows of the lines that pass validation."""
    valid = classify_registry_lines(lines).where(F.col("reason").isNull()).drop("reason")
    return clean_studies(valid)


def write_validated(lines: DataFrame, studies_path: str, quarantine_path: str) -> None:
    """Write valid lines as study rows and quarantined lines with their reason.

    Each output classifies the raw lines itself: classifying is a cheap map
    step, cheaper than writing and re-reading a staged copy of every line."""
    valid_study_rows(lines).write.mode("overwrite").parquet(studies_path)
    validate_registry_lines(lines).write.mode("overwrite").parquet(quarantine_path)


# --- DuckDB reference SQL -----------------------------------------------------

_BODY_SQL = "regexp_replace(value, '^[\",]+|[\",]+$', '', 'g')"

SPLIT_REGISTRY_FIELDS_SQL = (
    "SELECT line_id, string_split(value, chr(9)) AS fields, "
    "CAST(len(string_split(value, chr(9))) AS INTEGER) AS n_fields FROM registry_lines")

STRIP_COMMA_PADDING_SQL = (
    "SELECT line_id, regexp_replace(replace(value, ',,', ''), '^[\",]+|[\",]+$', '', 'g') AS cleaned "
    "FROM registry_lines")

FIELD_COUNT_PROFILE_SQL = (
    f"SELECT CAST(len(string_split({_BODY_SQL}, chr(9))) AS INTEGER) AS n_fields, count(*) AS n_lines "
    "FROM registry_lines GROUP BY 1 ORDER BY 1")

FILE_LOAD_AUDIT_SQL = f"""
WITH d AS (
  SELECT source_file, loaded_at, count(*) AS n_lines,
         count_if(b = {_HEADER_SQL}) AS n_header,
         count_if(b = '') AS n_blank,
         count_if(b <> {_HEADER_SQL} AND b <> '' AND len(string_split(b, chr(9))) >= 2) AS n_data
  FROM (SELECT source_file, loaded_at, {_BODY_SQL} AS b FROM registry_lines)
  GROUP BY 1, 2
)
SELECT source_file, loaded_at, CAST(n_lines AS BIGINT) AS n_lines, CAST(n_header AS BIGINT) AS n_header,
       CAST(n_blank AS BIGINT) AS n_blank, CAST(n_data AS BIGINT) AS n_data,
       strptime(regexp_extract(source_file, 'ctg_([0-9]{{8}}T[0-9]{{4}})', 1), '%Y%m%dT%H%M') AS exported_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(strptime(regexp_extract(source_file, 'ctg_([0-9]{{8}}T[0-9]{{4}})', 1), '%Y%m%dT%H%M'))) / 60000000) AS BIGINT) AS lag_minutes,
       loaded_at < max(loaded_at) OVER (PARTITION BY source_file) AS superseded
FROM d
"""


def _strict_date_sql(c: str) -> str:
    return (f"({c} = '' OR (regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}(-[0-9]{{2}})?') "
            f"AND try_cast(CASE WHEN length({c}) = 7 THEN {c} || '-01' ELSE {c} END AS DATE) IS NOT NULL))")


VALIDATE_REGISTRY_LINES_SQL = f"""
SELECT line_id, source_file, line_no, reason FROM (
  SELECT line_id, source_file, line_no,
    CASE WHEN b = '' THEN 'blank'
         WHEN b = {_HEADER_SQL} THEN 'header'
         WHEN len(f) < 14 THEN 'short'
         WHEN len(f) > 14 THEN 'long'
         WHEN NOT coalesce(regexp_full_match(replace(f[1], '"', ''), 'CTX[0-9]{{10}}'), false) THEN 'bad_id'
         WHEN NOT ({_strict_date_sql('f[13]')} AND {_strict_date_sql("regexp_replace(f[14], '[\",]', '', 'g')")}) THEN 'bad_date'
    END AS reason
  FROM (SELECT line_id, source_file, line_no, {_BODY_SQL} AS b,
               string_split({_BODY_SQL}, chr(9)) AS f FROM registry_lines)
) WHERE reason IS NOT NULL
"""

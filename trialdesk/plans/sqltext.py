"""Small builders for the DuckDB reference SQL kept beside each job.

The reference SQL states, independently of the Spark code, what a job
returns; tests run it on DuckDB over the same Parquet tables and compare.
"""

from __future__ import annotations


def sql_date(expr: str) -> str:
    """DuckDB: the calendar date of yyyy, yyyy-M[M] or yyyy-M[M]-d[d] after
    trimming white space (missing month or day is 1), else NULL."""
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    part = "split_part({t}, '-', {i})"
    month = f"lpad(coalesce(nullif({part.format(t=t, i=2)}, ''), '1'), 2, '0')"
    day = f"lpad(coalesce(nullif({part.format(t=t, i=3)}, ''), '1'), 2, '0')"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}})?)?') "
            f"THEN try_cast({part.format(t=t, i=1)} || '-' || {month} || '-' || {day} AS DATE) END")


def with_studies(studies_sql: str, body: str) -> str:
    """Wrap a query over the view ``s`` (the cleaned study table)."""
    return f"WITH s AS ({studies_sql})\n{body}"


MONTH_ABBR_SQL = ("['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
                  "[{m}]")
MONTH_NAME_SQL = ("['January','February','March','April','May','June','July','August',"
                  "'September','October','November','December'][{m}]")

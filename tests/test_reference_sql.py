"""Each job against its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from trialdesk import jobs
from trialdesk.plans import analysis as an
from trialdesk.plans import companies as co
from trialdesk.plans import answers, exports, incremental
from trialdesk.plans import lines as ln
from trialdesk.plans import registry_views as views
from trialdesk.plans import studies as st
from trialdesk.plans import survival, title_search
from trialdesk.streaming import runs as stream_runs

TABLES = ["registry_lines", "company_lines", "export_archives"]

CASES = {
    "clean_studies": st.CLEAN_STUDIES_SQL,
    "study_count": st.STUDY_COUNT_SQL,
    "study_type_frequencies": st.STUDY_TYPE_FREQUENCIES_SQL,
    "top_conditions": st.TOP_CONDITIONS_SQL,
    "condition_frequencies": st.CONDITION_FREQUENCIES_SQL,
    "completed_by_month": st.COMPLETED_BY_MONTH_SQL,
    "top_sponsors": st.TOP_SPONSORS_SQL,
    "terminated_by_month": st.TERMINATED_BY_MONTH_SQL,
    "monthly_chart_series": st.MONTHLY_CHART_SERIES_SQL,
    "null_profile": st.NULL_PROFILE_SQL,
    "top_non_pharma_sponsors": co.TOP_NON_PHARMA_SPONSORS_SQL,
    "ingest_company_list": co.INGEST_COMPANY_LIST_SQL,
    "penalty_totals_by_parent": co.PENALTY_TOTALS_BY_PARENT_SQL,
    "studies_with_company_records": co.STUDIES_WITH_COMPANY_RECORDS_SQL,
    "sponsors_not_in_parent_list": co.SPONSORS_NOT_IN_PARENT_LIST_SQL,
    "pharma_sponsor_activity": co.PHARMA_SPONSOR_ACTIVITY_SQL,
    "split_registry_fields": ln.SPLIT_REGISTRY_FIELDS_SQL,
    "strip_comma_padding": ln.STRIP_COMMA_PADDING_SQL,
    "field_count_profile": ln.FIELD_COUNT_PROFILE_SQL,
    "file_load_audit": ln.FILE_LOAD_AUDIT_SQL,
    "validate_registry_lines": ln.VALIDATE_REGISTRY_LINES_SQL,
    "status_frequencies": an.STATUS_FREQUENCIES_SQL,
    "funder_type_status_counts": an.FUNDER_TYPE_STATUS_COUNTS_SQL,
    "status_monthly_counts": an.STATUS_MONTHLY_COUNTS_SQL,
    "termination_rate_by_sponsor": an.TERMINATION_RATE_BY_SPONSOR_SQL,
    "top_conditions_by_year": an.TOP_CONDITIONS_BY_YEAR_SQL,
    "top_sponsors_by_condition": an.TOP_SPONSORS_BY_CONDITION_SQL,
    "condition_pairs": an.CONDITION_PAIRS_SQL,
    "intervention_type_frequencies": an.INTERVENTION_TYPE_FREQUENCIES_SQL,
    "collaborator_frequencies": an.COLLABORATOR_FREQUENCIES_SQL,
    "enrollment_by_type": an.ENROLLMENT_BY_TYPE_SQL,
    "study_duration_by_type": an.STUDY_DURATION_BY_TYPE_SQL,
    "overdue_studies_by_sponsor": an.OVERDUE_STUDIES_BY_SPONSOR_SQL,
    "duplicate_ids": an.DUPLICATE_IDS_SQL,
    "sponsor_completion_trend": an.SPONSOR_COMPLETION_TREND_SQL,
    "studies_completed_in_year": an.STUDIES_COMPLETED_IN_YEAR_SQL,
    "sponsor_type_mix": an.SPONSOR_TYPE_MIX_SQL,
    "completion_lag_by_status": an.COMPLETION_LAG_BY_STATUS_SQL,
    "completion_date_parts": an.COMPLETION_DATE_PARTS_SQL,
    "completed_months_alphabetical": an.COMPLETED_MONTHS_ALPHABETICAL_SQL,
    "distinct_sponsors": an.DISTINCT_SPONSORS_SQL,
    "distinct_profile": an.DISTINCT_PROFILE_SQL,
    "preview_studies": an.PREVIEW_STUDIES_SQL,
    "sponsor_collaboration_degree": an.SPONSOR_COLLABORATION_DEGREE_SQL,
    "latest_study_records": an.LATEST_STUDY_RECORDS_SQL,
    "running_studies_by_month": an.RUNNING_STUDIES_BY_MONTH_SQL,
    "study_survival": survival.STUDY_SURVIVAL_SQL,
    "search_study_titles": title_search.SEARCH_STUDY_TITLES_SQL,
    "registry_answers": answers.REGISTRY_ANSWERS_SQL,
    "partitioned_study_export": exports.PARTITIONED_STUDY_EXPORT_SQL,
    "incremental_study_ingest": incremental.INCREMENTAL_STUDY_INGEST_SQL,
}

# Single-operator views: function name -> reference SQL.
VIEWS = sorted(
    name[:-4].lower() for name in dir(views)
    if name.endswith("_SQL") and not name.startswith("_")
    and getattr(getattr(views, name[:-4].lower(), None), "__module__", None) == views.__name__)

STREAMS = ["stream_clean_studies", "stream_type_frequencies", "stream_sponsor_counts", "stream_completed_by_month",
           "stream_lines_per_hour", "stream_exports_per_day", "stream_late_files", "stream_status_changes"]

# Jobs whose row order is part of the answer.
ORDERED = {"study_type_frequencies", "top_conditions", "condition_frequencies", "completed_by_month",
           "top_sponsors", "terminated_by_month", "monthly_chart_series", "top_non_pharma_sponsors",
           "status_frequencies", "condition_pairs", "intervention_type_frequencies",
           "collaborator_frequencies", "completed_months_alphabetical", "preview_studies"}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


# Spark type names and the DuckDB types the reference SQL must produce.
DUCK_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "double": "DOUBLE", "date": "DATE",
              "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN", "array<string>": "VARCHAR[]"}


def duck_con(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(folder, sql):
    return [tuple(_norm(v) for v in r) for r in duck_con(folder).sql(sql).fetchall()]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder_name, name):
    _check(spark, getattr(jobs, name), os.path.join(data_dir, folder_name), CASES[name], name in ORDERED)


@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_reference_sql(spark, data_dir, name):
    ordered = name in {"first_study_rows", "sponsors_by_frequency", "rows_per_completion_month",
                       "terminated_months_by_label", "top_four_study_types", "completed_months_filled"}
    _check(spark, getattr(views, name), os.path.join(data_dir, "odd"), getattr(views, name.upper() + "_SQL"), ordered)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_final_state_matches_batch_sql(spark, data_dir, name):
    _check(spark, getattr(stream_runs, name), os.path.join(data_dir, "sf0.01"),
           getattr(stream_runs, name.upper() + "_SQL"), False)


def _check(spark, job, folder, sql, ordered):
    df = job(spark, folder)
    schema = [(r[0], r[1]) for r in duck_con(folder).sql(f"DESCRIBE {sql}").fetchall()]
    assert [(n, DUCK_TYPES.get(t, t)) for n, t in df.dtypes] == schema
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = duck_rows(folder, sql)
    if ordered:
        assert got == want
    else:
        assert Counter(got) == Counter(want)


@pytest.mark.parametrize("name", ["file_load_audit", "stream_exports_per_day", "stream_lines_per_hour",
                                  "stream_late_files"])
def test_time_results_do_not_depend_on_session_time_zone(spark, data_dir, name):
    job = getattr(jobs, name, None) or getattr(stream_runs, name)
    sql = CASES.get(name) or getattr(stream_runs, name.upper() + "_SQL")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        _check(spark, job, os.path.join(data_dir, "sf0.01"), sql, False)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

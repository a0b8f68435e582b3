"""Physical-plan and invariance properties of the core jobs."""

from __future__ import annotations

import contextlib
import io
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trialdesk import jobs
from trialdesk.plans import analysis as an
from trialdesk.plans import studies as st
from trialdesk.sources import tables


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_rankings_plan_as_top_k(spark, folder):
    for job in (jobs.top_sponsors, jobs.top_conditions, jobs.top_non_pharma_sponsors):
        assert "TakeOrderedAndProject" in plan_of(job(spark, folder))


def test_parsing_stays_in_the_jvm(spark, folder):
    for job in (jobs.clean_studies, jobs.study_type_frequencies, jobs.completed_by_month, jobs.null_profile):
        plan = plan_of(job(spark, folder), "simple")
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # A plan without an exchange is not adaptive, so its code-generated
    # stages show before it runs: the whole parse is one fused stage.
    cleaned = st.clean_studies(tables.registry_lines(spark, folder))
    assert "*(1) Project" in plan_of(cleaned, "simple")


def test_scan_reads_only_needed_columns(spark, folder):
    plan = plan_of(jobs.top_sponsors(spark, folder))
    assert "ReadSchema: struct<value:string>" in plan


def test_null_profile_scans_once(spark, folder):
    assert plan_of(jobs.null_profile(spark, folder), "simple").count("FileScan parquet") == 1


def test_counting_before_excluding_parents(spark, folder):
    plan = plan_of(jobs.top_non_pharma_sponsors(spark, folder))
    assert "LeftAnti" in plan and "HashAggregate" in plan


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", ["clean_studies", "study_type_frequencies", "top_conditions",
                                  "completed_by_month", "monthly_chart_series", "null_profile"])
def test_results_do_not_depend_on_ansi_mode(spark, folder, name):
    expected = bag(getattr(jobs, name)(spark, folder))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert bag(getattr(jobs, name)(spark, folder)) == expected
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_results_do_not_depend_on_partitioning(spark, folder):
    lines = tables.registry_lines(spark, folder)
    one = st.clean_studies(lines.coalesce(1))
    many = st.clean_studies(lines.repartition(13, "source_file"))
    assert bag(one) == bag(many)
    assert bag(st.top_conditions(one)) == bag(st.top_conditions(many))


def test_chart_series_sums_to_monthly_counts(spark, folder):
    studies = jobs.clean_studies(spark, folder)
    chart = st.monthly_chart_series(studies)
    completed = {r.month: r.n for r in st.completed_by_month(studies).collect()}
    nonzero = {r.month: r.n for r in chart.where((F.col("status") == "COMPLETED") & (F.col("n") > 0)).collect()}
    assert nonzero == completed


def test_enrollment_statistics_scan_once(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(jobs.enrollment_by_type(spark, folder), "simple")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan


def test_latest_records_carry_wanted_columns_only_and_filter_ids_first(spark, data_dir):
    lines = tables.registry_lines(spark, os.path.join(data_dir, "sf0.001"))
    rows = st.clean_studies(lines, keep=("loaded_at", "source_file", "line_no"))
    latest = an.latest_study_records(rows, ["status"]).where("id = 'a study'")
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    aggregate, below = plan[plan.index("Aggregate"):].split("\n", 1)
    assert "status" in aggregate and "study_title" not in aggregate
    assert "a study" in below

"""Hand-worked results on the small fixture files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from trialdesk.operators.relational import join_anti, join_left_outer, join_not_in
from trialdesk.plans import companies as co
from trialdesk.plans import studies as st


@pytest.fixture(scope="module")
def studies(spark):
    return st.clean_studies(fixtures.registry_lines(spark)).cache()


@pytest.fixture(scope="module")
def companies(spark):
    return co.ingest_company_list(fixtures.company_lines(spark), infer=True)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_keeps_data_lines_only(studies):
    assert studies.count() == 11
    s07 = studies.where("id = 'S07'").first()
    assert s07.sponsor == "Uni C" and s07.type is None and s07.completion is None
    s10 = studies.where("id = 'S10'").first()
    assert s10.completion == "2023-12-01"


def test_clean_min_fields_one_keeps_blank_line(spark):
    assert st.clean_studies(fixtures.registry_lines(spark), min_fields=1).count() == 12


def test_strict_fails_on_long_line(spark):
    with pytest.raises(Exception, match="more than 14 fields"):
        st.clean_studies(fixtures.registry_lines(spark), strict=True).collect()


def test_strict_passes_without_long_lines(spark):
    lines = fixtures.registry_lines(spark).where(~F.col("value").startswith('"S10'))
    assert st.clean_studies(lines, strict=True).count() == 10


def test_study_count(studies, spark):
    assert rows(st.study_count(studies)) == [(10,)]
    assert rows(st.study_count(st.clean_studies(fixtures.registry_lines(spark), min_fields=1))) == [(11,)]


def test_study_types_in_order(studies):
    assert rows(st.study_type_frequencies(studies)) == [
        ("INTERVENTIONAL", 5), ("OBSERVATIONAL", 2), ("", 1), ("EXPANDED_ACCESS", 1)]


def test_top_conditions_in_order(studies):
    assert rows(st.top_conditions(studies)) == [
        ("Asthma", 6), ("Obesity", 4), ("Stroke", 2), ("", 1), ("Diabetes,, Type 2", 1)]


def test_top_non_pharma_sponsors(studies, companies):
    assert rows(st.top_non_pharma_sponsors(studies, companies)) == [
        ("Uni A", 3), ("Uni B", 2), ("Uni C", 1), ("acme", 1)]


def test_completed_and_terminated_by_month(studies):
    assert rows(st.completed_by_month(studies)) == [(1, "January", 3), (3, "March", 1)]
    assert rows(st.terminated_by_month(studies)) == [(4, "Apr", 1), (12, "Dec", 1)]


def test_monthly_chart_series_zero_filled(studies):
    got = rows(st.monthly_chart_series(studies))
    assert len(got) == 24
    assert [r[3] for r in got if r[0] == "COMPLETED"] == [3, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0]
    assert [r[3] for r in got if r[0] == "TERMINATED"] == [0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 1]


def test_top_sponsors_null_last_on_ties(studies):
    assert rows(st.top_sponsors(studies)) == [
        ("Uni A", 3), ("Acme", 2), ("Uni B", 2), ("Beta, Inc.", 1), ("Uni C", 1)]


def test_null_profile(studies):
    assert list(rows(st.null_profile(studies))[0]) == [0, 0, 0, 0, 1, 1, 1, 2, 2, 2, 2, 2, 2, 2]


def test_company_csv_quotes_and_dropped_column(companies):
    assert companies.columns == ["Company", "Parent_Company", "Penalty"]
    assert dict(companies.dtypes)["Penalty"] == "int"
    assert rows(companies.select("Parent_Company")) == [("Acme",), ("Acme",), ("Beta, Inc.",), (None,)]


def test_joins_against_parents(studies, companies):
    sponsor_rows = studies.select("sponsor")
    parents = companies.select("Parent_Company")
    assert join_left_outer(sponsor_rows, parents, "sponsor", "Parent_Company").count() == 13
    assert join_anti(sponsor_rows, parents, "sponsor", "Parent_Company").count() == 8
    assert join_not_in(sponsor_rows, parents, "sponsor", "Parent_Company").count() == 0
    no_null = parents.where(F.col("Parent_Company").isNotNull())
    assert join_not_in(sponsor_rows, no_null, "sponsor", "Parent_Company").count() == 7


def test_distinct_sponsor_count_counts_null(studies):
    from trialdesk.operators.relational import count_distinct_values
    assert rows(count_distinct_values(studies, "sponsor")) == [(7,)]


def test_failed_strict_write_leaves_no_data(spark, scratch):
    import glob
    import os
    path = os.path.join(scratch, "strict")
    with pytest.raises(Exception, match="more than 14 fields"):
        st.clean_studies(fixtures.registry_lines(spark), strict=True).write.parquet(path)
    assert not glob.glob(os.path.join(path, "*.parquet")) and not os.path.exists(os.path.join(path, "_SUCCESS"))


def test_validation_outputs_cover_every_line_once(spark, scratch):
    import os
    from trialdesk.plans.lines import write_validated
    lines = fixtures.registry_lines(spark)
    write_validated(lines, os.path.join(scratch, "valid"), os.path.join(scratch, "quarantine"))
    valid = spark.read.parquet(os.path.join(scratch, "valid"))
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine"))
    ids = [r.line_id for r in valid.select("line_id").union(quarantine.select("line_id")).collect()]
    assert sorted(ids) == sorted(r.line_id for r in lines.collect())
    reasons = {r.line_id: r.reason for r in quarantine.collect()}
    assert reasons[0] == "header" and reasons[len(fixtures.study_lines_text()) - 1] == "blank"

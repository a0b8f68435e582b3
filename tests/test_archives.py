"""Zip archives: the Spark unzip against a plain zipfile read, and the
snapshot comparisons against DuckDB SQL over the same snapshot rows."""

from __future__ import annotations

import io
import math
import os
import zipfile
from collections import Counter

import duckdb
import pandas as pd
import pytest

from trialdesk import jobs
from trialdesk.plans import analysis as an
from trialdesk.plans import answers
from trialdesk.plans import snapshots as sn
from trialdesk.plans import studies as st
from trialdesk.sources import tables
from trialdesk.sources.archives import archive_damage, scan_zip_lines


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    return v


def brute_force_lines(folder):
    arch = pd.read_parquet(os.path.join(folder, "export_archives.parquet"))
    rows, damaged = [], []
    for path, content in zip(arch["path"], arch["content"]):
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            damaged.append(path)
            continue
        for name in zf.namelist():
            text = zf.read(name).decode("utf-8", "replace")
            pieces = text.split("\n")
            if pieces and pieces[-1] == "":
                pieces = pieces[:-1]
            rows += [(path, name, i + 1, v) for i, v in enumerate(pieces)]
    return rows, damaged


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def brute(folder):
    return brute_force_lines(folder)


def test_unzip_matches_zipfile(spark, folder, brute):
    got = [tuple(r) for r in jobs.unzip_archive_lines(spark, folder).collect()]
    assert Counter(got) == Counter(brute[0])
    assert any(m == "README.txt" for _, m, _, _ in brute[0])


def test_damaged_archives_are_listed(spark, folder, brute):
    got = sorted(r.path for r in jobs.damaged_export_archives(spark, folder).collect())
    assert got == sorted(brute[1]) and got


@pytest.fixture(scope="module")
def duck(spark, folder, brute):
    """DuckDB with ``snapshot_rows`` cleaned by the reference SQL from the
    brute-force lines, and ``current``/``s`` from the Spark jobs' reference SQL."""
    con = duckdb.connect()
    lines = pd.DataFrame([r for r in brute[0] if r[1].startswith("ctg_export_")],
                         columns=["path", "member", "line_no", "value"])
    lines["line_id"] = range(len(lines))
    con.register("archive_lines", lines)
    con.sql("CREATE VIEW registry_lines AS SELECT line_id, value FROM archive_lines")
    con.sql(f"CREATE TABLE snap AS {st.CLEAN_STUDIES_SQL}")
    con.sql("DROP VIEW registry_lines")
    con.sql("CREATE TABLE snapshot_rows AS SELECT a.path, a.member, a.line_no, "
            "CAST(regexp_extract(a.member, 'ctg_export_([0-9]{4})', 1) AS INTEGER) AS snapshot_year, s.* EXCLUDE (line_id) "
            "FROM snap s JOIN archive_lines a USING (line_id)")
    con.sql(f"CREATE VIEW registry_lines AS SELECT * FROM read_parquet('{folder}/registry_lines.parquet')")
    con.sql(f"CREATE TABLE current AS {an.LATEST_STUDY_RECORDS_SQL}")
    con.sql(f"CREATE TABLE s AS {st.CLEAN_STUDIES_SQL}")
    return con


def test_ingest_export_archives(spark, folder, duck):
    got = [tuple(_norm(v) for v in r) for r in jobs.ingest_export_archives(spark, folder).collect()]
    want = [tuple(_norm(v) for v in r) for r in duck.sql("SELECT * FROM snapshot_rows").fetchall()]
    assert Counter(got) == Counter(want)


@pytest.mark.parametrize("name", ["merge_study_snapshots", "status_transitions", "study_changes_between_snapshots",
                                  "archive_condition_growth", "snapshot_study_counts"])
def test_snapshot_jobs(spark, folder, duck, name):
    got = [tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, folder).collect()]
    want = [tuple(_norm(v) for v in r) for r in duck.sql(getattr(sn, name.upper() + "_SQL")).fetchall()]
    assert Counter(got) == Counter(want)


def test_latest_versions_equal_the_merged_table(spark, folder):
    history = jobs.study_history(spark, folder)
    assert history.groupBy("id", "first_year").count().where("count > 1").isEmpty()
    latest = history.where("is_latest").select(*st.STUDY_COLUMNS, "last_year")
    assert Counter(map(tuple, latest.collect())) == Counter(map(tuple, jobs.merge_study_snapshots(spark, folder).collect()))


def test_returning_record_is_a_new_version(spark):
    def record(year, status):  # made-up records of one study
        return ("a.zip", 1, year, "S1", *[None if c == "acronym" else status for c in st.STUDY_COLUMNS[1:]])

    columns = ", ".join(f"{c} STRING" for c in st.STUDY_COLUMNS)
    schema = "path STRING, line_no BIGINT, snapshot_year INT, " + columns
    old = spark.createDataFrame([record(2021, "x"), record(2022, "y")], schema)
    for now, want in (("x", [(2021, 2021, False), (2022, 2022, False), (2023, 2023, True)]),
                      ("y", [(2021, 2021, False), (2022, 2023, True)])):
        current = spark.createDataFrame([record(2023, now)[3:]], columns)
        assert sorted(tuple(r)[-3:] for r in sn.study_history(old, current).collect()) == want


def test_answers_by_year(spark, folder, duck):
    got = Counter(tuple(r) for r in jobs.registry_answers_by_year(spark, folder).collect())
    duck.sql(f"CREATE VIEW company_lines AS SELECT * FROM read_parquet('{folder}/company_lines.parquet')")
    want = Counter()
    for year in (2021, 2022, 2023):
        rows = st.CLEAN_STUDIES_SQL if year == 2023 else f"SELECT * FROM snapshot_rows WHERE snapshot_year = {year}"
        for question, *rest in duck.sql(answers.answers_sql(rows, year)).fetchall():
            want[(year, question.removesuffix(f"_{year}"), *rest)] += 1
    assert got == want


def test_merge_is_idempotent(spark, folder):
    snapshot_rows = sn.ingest_export_archives(tables.export_archives(spark, folder))
    current = an.latest_study_records(st.clean_studies(tables.registry_lines(spark, folder),
                                                       keep=jobs.LINE_KEYS))
    merged = sn.merge_study_snapshots(snapshot_rows, current)
    again = sn.merge_study_snapshots(
        snapshot_rows, merged.where("source_year = 2023").drop("source_year"))
    assert Counter(map(tuple, merged.collect())) == Counter(map(tuple, again.collect()))


def test_good_members_of_a_damaged_archive_are_kept(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:  # made-up members, the first one then corrupted
        archive.writestr("README.txt", "note about the export")
        archive.writestr("ctg_export_2021.csv", "one\ntwo\n")
    content = buffer.getvalue().replace(b"note about", b"n0te about")
    table = spark.createDataFrame([("a.zip", None, 1, content), ("b.zip", None, 1, b"no zip")],
                                  "path STRING, modification_time TIMESTAMP_NTZ, length BIGINT, content BINARY")
    assert [(r.member, r.value) for r in scan_zip_lines(table).collect()] == [
        ("ctg_export_2021.csv", "one"), ("ctg_export_2021.csv", "two")]
    damage = {r.path: (r.opens, r.bad_members, bool(r.error)) for r in archive_damage(table).collect()}
    assert damage == {"a.zip": (True, ["README.txt"], True), "b.zip": (False, [], True)}

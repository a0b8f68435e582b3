"""The registry's state at the start of each month, against a scan of all records for each date."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date

import duckdb
import pytest

from trialdesk import jobs
from trialdesk.plans.snapshots import REGISTERED_STATUS_BY_MONTH_SQL, registered_status_by_month


def expected(snapshot_rows, studies, registry_lines) -> Counter:
    con = duckdb.connect()
    for name, table in (("snapshot_rows", snapshot_rows), ("studies", studies), ("registry_lines", registry_lines)):
        con.register(name, table)
    return Counter((d, None if s == "\0" else s, n) for d, s, n in con.sql(REGISTERED_STATUS_BY_MONTH_SQL).fetchall())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_status_by_month_equals_scan(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    snapshots = jobs.ingest_export_archives(spark, folder).toArrow()
    lines = jobs.tables.registry_lines(spark, folder)
    studies = jobs.st.clean_studies(lines, keep=jobs.LINE_KEYS).toArrow()
    found = jobs.registered_status_by_month(spark, folder)
    assert found.dtypes == [("as_of", "date"), ("status", "string"), ("n", "bigint")]
    assert Counter(map(tuple, found.collect())) == expected(snapshots, studies, lines.select("loaded_at").toArrow())


def test_ties_month_starts_and_null_statuses(spark):
    rows = [("A", "x", "2023-02-01 00:00:00", "f1", 1), ("A", "y", "2023-02-01 00:00:00", "f1", 2),
            ("A", None, "2023-02-01 00:00:01", "f0", 1), ("B", "", "2021-05-05 00:00:00", "f1", 3),
            (None, "x", "2023-01-05 00:00:00", "f1", 4), ("C", "x", "2023-03-31 23:59:59", "f1", 5)]
    studies = spark.createDataFrame(rows, "id STRING, status STRING, loaded_at STRING, source_file STRING, line_no BIGINT")
    studies = studies.selectExpr("id", "status", "CAST(loaded_at AS TIMESTAMP_NTZ) AS loaded_at", "source_file", "line_no")
    old = spark.createDataFrame([("A", "old", 2022, "p", 1)], "id STRING, status STRING, snapshot_year INT, path STRING, line_no BIGINT")
    landed = studies.selectExpr("max(loaded_at)")
    found = Counter(map(tuple, registered_status_by_month(old, studies, landed).collect()))
    lines = studies.select("loaded_at").toArrow()
    columns = ", ".join(f"'' AS {c}" for c in jobs.st.STUDY_COLUMNS if c not in ("id", "status"))
    assert found == expected(old.selectExpr("*", *columns.split(", ")).toArrow(), studies.toArrow(), lines)
    assert found[(date(2023, 2, 1), "y", 1)] == 1

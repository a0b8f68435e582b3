"""Enforcement actions beside the studies of the company: under way that day, and landing soon after."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date

import duckdb
import pandas as pd
import pytest

from trialdesk import jobs
from trialdesk.plans import companies as co
from trialdesk.sources.csv_lines import read_header
from trialdesk.streaming import jobs as sj
from trialdesk.streaming.runs import STREAM_PENALTY_ALERTS_SQL, run_penalty_alerts, stream_penalty_alerts


def by_sql(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    for name in ("registry_lines", "company_lines"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return Counter(con.sql(sql).fetchall())


@pytest.mark.parametrize("job, sql", [(jobs.studies_running_at_penalty, co.STUDIES_RUNNING_AT_PENALTY_SQL),
                                      (stream_penalty_alerts, STREAM_PENALTY_ALERTS_SQL)])
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_equals_a_join_of_all_rows(spark, data_dir, name, job, sql):
    folder = os.path.join(data_dir, name)
    assert Counter(map(tuple, job(spark, folder).collect())) == by_sql(folder, sql) != Counter()


def test_first_and_last_day_count(spark):
    # Made-up studies and actions for the test.
    records = spark.createDataFrame(
        [("A", "TERMINATED", "2020", "2020-03-05"), ("A", None, "2020-03-05", "2020-3"), ("A", "", "2020-03-05", "2021"),
         (None, "", "2020", "2021"), ("a", "", "2020", "2021")], "sponsor STRING, status STRING, start STRING, completion STRING")
    days = [("A", date(2020, 1, 1)), ("A", date(2020, 3, 5)), ("A", date(2020, 3, 5)), ("A", date(2020, 3, 6)), ("B", date(2020, 5, 1))]
    actions = spark.createDataFrame([(i, *d) for i, d in enumerate(days)], "line_no BIGINT, parent_company STRING, action_date DATE")
    found = co.studies_running_at_penalty(records, actions).orderBy("line_no").collect()
    assert [(r.n_running, r.n_terminated) for r in found] == [(1, 1), (2, 1), (2, 1), (1, 0), (0, 0)]


@pytest.mark.parametrize("ahead", ["lines", "companies"])
def test_alerts_do_not_depend_on_which_stream_runs_ahead(spark, data_dir, scratch, ahead):
    folder = os.path.join(data_dir, "sf0.01")
    lines = pd.read_parquet(f"{folder}/registry_lines.parquet").sort_values(["loaded_at", "source_file"])
    companies = jobs.tables.company_lines(spark, folder)
    dated = co.enforcement_actions(companies).select("line_no", "action_date").toPandas()
    listed = companies.toPandas().merge(dated, "left").sort_values("action_date", na_position="first")[["line_no", "value"]]
    folders = {name: os.path.join(scratch, name) for name in ("lines", "companies")}
    for path in folders.values():
        os.makedirs(path)

    def land(name: str, wave: int) -> None:
        table = lines if name == "lines" else listed
        rows = slice(len(table) * wave // 3, len(table) * (wave + 1) // 3)
        table.iloc[rows].to_parquet(f"{folders[name]}/{wave}.parquet", index=False)

    behind = "companies" if ahead == "lines" else "lines"
    for first, second in ((0, None), (1, 0), (2, 1), (None, 2), (None, None)):
        if first is not None:
            land(ahead, first)
        if second is not None:
            land(behind, second)
        run_penalty_alerts(spark, folders["lines"], folders["companies"], read_header(companies),
                           f"{scratch}/out", f"{scratch}/checkpoint")
    found = sj.read_table(spark, f"{scratch}/out", sj.PENALTY_ALERT_COLUMNS)
    assert Counter(map(tuple, found.collect())) == by_sql(folder, STREAM_PENALTY_ALERTS_SQL)


def test_company_lines_without_parent_or_date_are_no_actions(spark):
    lines = spark.createDataFrame([(1, '"Company","Parent_Company","Action_Date"'), (2, '"x","A, Inc.",2020-02-30'),
                                   (3, '"x",,2020-02-03'), (4, '"x","A, Inc.",2020-02-03')], "line_no BIGINT, value STRING")
    assert [tuple(r) for r in co.enforcement_actions(lines).collect()] == [(4, "A, Inc.", date(2020, 2, 3))]

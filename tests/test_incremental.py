"""Incremental ingest over several runs, and the partitioned export's law."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from trialdesk import jobs
from trialdesk.plans import exports, incremental
from trialdesk.sources import tables


def bag(rows):
    return Counter(tuple(r) for r in rows)


def expected(folder):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW registry_lines AS SELECT * FROM read_parquet('{folder}/registry_lines.parquet')")
    return bag(con.sql(incremental.INCREMENTAL_STUDY_INGEST_SQL).fetchall())


def test_runs_in_landing_order_then_rerun(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    lines = tables.registry_lines(spark, folder)
    times = sorted(r[0] for r in lines.select("loaded_at").distinct().collect())
    table, ledger = os.path.join(scratch, "table"), os.path.join(scratch, "ledger")
    for t in times:
        # Each run sees what has landed so far, as a scheduler would.
        incremental.ingest_new_deliveries(lines.where(F.col("loaded_at") <= t), table, ledger)
    got = incremental.read_study_table(spark, table, ledger).collect()
    assert bag(got) == expected(folder)
    assert incremental.ingest_new_deliveries(lines, table, ledger) == 0
    assert bag(incremental.read_study_table(spark, table, ledger).collect()) == expected(folder)


def test_older_delivery_arriving_late_is_ignored(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    lines = tables.registry_lines(spark, folder)
    table, ledger = os.path.join(scratch, "table"), os.path.join(scratch, "ledger")
    incremental.ingest_new_deliveries(lines, table, ledger)
    first = min(r[0] for r in lines.select("loaded_at").distinct().collect())
    assert incremental.ingest_new_deliveries(lines.where(F.col("loaded_at") == first), table, ledger) == 0
    assert bag(incremental.read_study_table(spark, table, ledger).collect()) == expected(folder)


def test_partitioned_export_reads_back_whole(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    studies = jobs.clean_studies(spark, folder)
    path = os.path.join(scratch, "export")
    counts = exports.partitioned_study_export(studies, path).collect()
    assert sum(r.n_rows for r in counts) == studies.count()
    back = spark.read.parquet(path).select(*studies.columns)
    assert bag(back.collect()) == bag(studies.collect())


def test_redelivery_without_data_lines_clears_the_file(spark, scratch):
    from tests import fixtures
    lines = fixtures.registry_lines(spark)
    table, ledger = os.path.join(scratch, "table"), os.path.join(scratch, "ledger")
    incremental.ingest_new_deliveries(lines, table, ledger)
    assert incremental.read_study_table(spark, table, ledger).count() == 11
    # The same file delivered again later, holding only its header line.
    again = lines.where(F.col("line_id") == 0).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY"))
    assert incremental.ingest_new_deliveries(again, table, ledger) == 1
    assert incremental.read_study_table(spark, table, ledger).count() == 0


def test_run_stopped_before_its_ledger_entry_is_applied_again(spark, scratch):
    from tests import fixtures
    lines = fixtures.registry_lines(spark)
    table, ledger = os.path.join(scratch, "table"), os.path.join(scratch, "ledger")
    incremental.ingest_new_deliveries(lines, table, os.path.join(scratch, "lost_ledger"))
    assert incremental.read_study_table(spark, table, ledger).count() == 0
    assert incremental.ingest_new_deliveries(lines, table, ledger) > 0
    assert incremental.read_study_table(spark, table, ledger).count() == 11


def test_compaction_keeps_current_rows_only_and_later_runs_go_on(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    lines = tables.registry_lines(spark, folder)
    old, new = ([os.path.join(scratch, f"{age}_{part}") for part in ("table", "ledger")] for age in ("old", "new"))
    first = min(r[0] for r in lines.select("loaded_at").distinct().collect())
    incremental.ingest_new_deliveries(lines.where(F.col("loaded_at") == first), *old)
    incremental.ingest_new_deliveries(lines, *old)
    incremental.compact_study_table(spark, *old, *new)
    assert bag(incremental.read_study_table(spark, *new).collect()) == expected(folder)
    assert spark.read.parquet(new[0]).count() == sum(expected(folder).values())
    assert incremental.ingest_new_deliveries(lines, *new) == 0


def test_export_writes_few_files_a_year(spark, data_dir, scratch):
    studies = jobs.clean_studies(spark, os.path.join(data_dir, "sf0.01")).repartition(40)
    path = os.path.join(scratch, "export")
    years = exports.partitioned_study_export(studies, path).count()
    files = spark.read.parquet(path).select(F.input_file_name()).distinct().count()
    assert files <= 2 * years

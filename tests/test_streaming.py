"""Streaming jobs fed delivery by delivery, stopped and restarted on the same
checkpoint: the final state must equal the batch result, with no loss and no
double counting."""

from __future__ import annotations

import os
import time
from collections import Counter

import pandas as pd
import pytest

from trialdesk import jobs
from trialdesk.streaming import jobs as sj
from trialdesk.streaming.runs import run_stream, stream_status_changes
from trialdesk.streaming.sinks import keyed_totals_writer, read_keyed_totals


def land_deliveries(data_dir: str, landing: str) -> list[list[str]]:
    """Write each delivery of the sf0.01 lines as its own Parquet file, in
    landing-time order; return the file paths grouped in three waves."""
    lines = pd.read_parquet(os.path.join(data_dir, "sf0.01", "registry_lines.parquet"))
    groups = sorted(lines.groupby(["source_file", "loaded_at"]), key=lambda kv: kv[0][1])
    paths = []
    for i, (_, part) in enumerate(groups):
        path = os.path.join(landing, f"delivery_{i:04d}.parquet")
        part.to_parquet(path, index=False)
        paths.append(path)
    cut = max(1, len(paths) // 3)
    return [paths[:cut], paths[cut:2 * cut], paths[2 * cut:]]


@pytest.fixture(scope="module")
def waves(data_dir, tmp_path_factory):
    staging = str(tmp_path_factory.mktemp("staged"))
    return land_deliveries(data_dir, staging)


def run_in_waves(spark, waves, start, base):
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    for wave in waves:
        for path in wave:
            os.link(path, os.path.join(landing, os.path.basename(path)))
        # One availableNow pass per wave: the query stops after each wave and
        # the next pass restarts it from the checkpoint.
        run_stream(spark, start, landing, os.path.join(base, "out"), os.path.join(base, "checkpoint"))
    # A pass with nothing new must change nothing.
    run_stream(spark, start, landing, os.path.join(base, "out"), os.path.join(base, "checkpoint"))
    return os.path.join(base, "out")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_clean_studies_stream_appends_each_line_once(spark, data_dir, waves, scratch):
    out = run_in_waves(spark, waves, sj.start_clean_studies, scratch)
    got = sj.read_table(spark, out, sj.STUDY_TABLE_COLUMNS)
    assert bag(got) == bag(jobs.clean_studies(spark, os.path.join(data_dir, "sf0.01")))


def test_type_totals_after_restarts(spark, data_dir, waves, scratch):
    out = run_in_waves(spark, waves, sj.start_type_frequencies, scratch)
    got = sj.read_totals(spark, out, ["type"], ["n"])
    assert bag(got) == bag(jobs.study_type_frequencies(spark, os.path.join(data_dir, "sf0.01")))


def test_sponsor_totals_sum_to_rows(spark, data_dir, waves, scratch):
    out = run_in_waves(spark, waves, sj.start_sponsor_counts, scratch)
    got = sj.read_totals(spark, out, ["sponsor"], ["n"])
    assert sum(r.n for r in got.collect()) == jobs.clean_studies(spark, os.path.join(data_dir, "sf0.01")).count()


def test_status_changes_after_restarts(spark, data_dir, waves, scratch):
    out = run_in_waves(spark, waves, sj.start_status_changes, scratch)
    got = sj.read_table(spark, out, ["line_id", "id", "old_status", "new_status", "loaded_at"])
    assert bag(got) == bag(stream_status_changes(spark, os.path.join(data_dir, "sf0.01"))) != Counter()


def test_status_changes_of_many_studies_over_replayed_batches(spark, scratch):
    # Made-up studies: each changes in the second batch, which is replayed, and is left alone by the third.
    write = sj.status_changes_writer(os.path.join(scratch, "out"), os.path.join(scratch, "statuses"))
    studies = spark.range(200_000).selectExpr("id AS line_id", "'f' AS source_file", "id AS line_no", "concat('S', id) AS id")
    began = time.monotonic()
    for batch_id, status in [(0, "RECRUITING"), (1, "COMPLETED"), (1, "COMPLETED"), (2, "COMPLETED")]:
        landed = f"TIMESTAMP_NTZ'2023-01-01 00:00:00' + make_interval(0, 0, 0, {batch_id})"
        batch = studies.selectExpr("*", f"'{status}' AS status", f"{landed} AS loaded_at")
        write(batch, batch_id)
    assert time.monotonic() - began < 60  # a call of Python for each study takes minutes
    got = sj.read_table(spark, os.path.join(scratch, "out"), sj.STATUS_CHANGE_COLUMNS)
    assert got.groupBy("old_status", "new_status").count().collect() == [("RECRUITING", "COMPLETED", 200_000)]


def test_totals_carry_over_to_the_next_volume(spark, scratch):
    write = keyed_totals_writer(scratch, ["k"], batches=2)
    # Made-up running totals: each batch updates one or two keys.
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("a", 3)], [(None, 1)]]):
        write(spark.createDataFrame(rows, "k STRING, n BIGINT"), batch_id)
    write(spark.createDataFrame([(None, 1)], "k STRING, n BIGINT"), 4)  # replayed after a failure
    assert bag(read_keyed_totals(spark, scratch, ["k"], ["n"])) == Counter([("a", 3), ("b", 1), ("c", 1), (None, 1)])


def test_late_file_alerts_once_per_delivery(spark, waves, scratch):
    out = run_in_waves(spark, waves, sj.start_late_files, scratch)
    rows = sj.read_table(spark, out, ["source_file", "loaded_at", "exported_at", "lag_hours"]).collect()
    keys = [(r.source_file, r.loaded_at) for r in rows]
    assert len(keys) == len(set(keys)) and all(r.lag_hours > 24 for r in rows)


def test_export_day_counts_include_files_landing_late(spark, scratch):
    # Made-up deliveries for the test: three export days, the first file
    # landing 40 days after its export, after the others were processed.
    from tests import fixtures
    data = [t for t in fixtures.study_lines_text() if t.startswith('"S')]
    deliveries = [
        ("registry_export_2023/ctg_20230301T0900_000_00000.csv", "2023-03-02 10:00:00"),
        ("registry_export_2023/ctg_20230310T0900_000_00001.csv", "2023-03-11 10:00:00"),
        ("registry_export_2023/ctg_20230201T0900_000_00002.csv", "2023-03-13 10:00:00"),
    ]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    line_id = 0
    for i, (source_file, loaded_at) in enumerate(deliveries):
        rows = []
        for no, text in enumerate(data, start=1):
            rows.append((line_id, source_file, no, text, pd.Timestamp(loaded_at)))
            line_id += 1
        frame = pd.DataFrame(rows, columns=["line_id", "source_file", "line_no", "value", "loaded_at"])
        frame.to_parquet(os.path.join(landing, f"delivery_{i}.parquet"), index=False)
        run_stream(spark, sj.start_exports_per_day, landing, out, checkpoint)
    got = {str(r.export_day): r.n_data for r in sj.read_totals(spark, out, ["export_day"], ["n_data"]).collect()}
    assert got == {"2023-03-01": len(data), "2023-03-10": len(data), "2023-02-01": len(data)}

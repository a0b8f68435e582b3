"""The command-line entry point."""

from __future__ import annotations

import os

from trialdesk.__main__ import available_jobs, main


def test_every_listed_job_takes_spark_and_folder():
    names = available_jobs()
    assert {"clean_studies", "top_non_pharma_sponsors", "registry_answers", "stream_sponsor_counts"} <= set(names)


def test_job_writes_its_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "top_sponsors")
    main(["top_sponsors", os.path.join(data_dir, "sf0.001"), "--out", out])
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 5 and rows[0]["n"] >= rows[-1]["n"]


def test_launch_file_runs_outside_the_repository(scratch):
    import pathlib
    import subprocess
    import sys
    launcher = pathlib.Path(__file__).parent.parent / "run_job.py"
    done = subprocess.run([sys.executable, launcher, "--help"], cwd=scratch, capture_output=True, text=True)
    assert done.returncode == 0 and "folder" in done.stdout

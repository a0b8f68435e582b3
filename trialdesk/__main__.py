"""Run one registry job from the command line.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/checkpoints \\
        --py-files trialdesk.zip run_job.py top_non_pharma_sponsors hdfs:///registry/delivered --out hdfs:///reports/sponsors

or ``python -m trialdesk <job> <folder> [--out PATH] [--show N]``.  Without
``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from trialdesk import jobs
from trialdesk.session import build_session
from trialdesk.streaming import runs as stream_runs


def available_jobs() -> dict:
    """Job functions taking (spark, folder), by name."""
    found = {}
    for module in (jobs, stream_runs):
        for name, fn in inspect.getmembers(module, callable):
            if name.startswith("_") or getattr(fn, "__module__", "").split(".")[0] != "trialdesk":
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="trialdesk", description="Run a registry job over delivered tables.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("folder", help="folder holding registry_lines, company_lines and export_archives")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"trialdesk-{args.job}")
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

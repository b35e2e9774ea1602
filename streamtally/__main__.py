"""Run one job over a folder of tables from the command line.

    python -m streamtally window_totals /data/archive
    python -m streamtally audit_window_runs /data/archive --out /data/validation --master local[8]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to that folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from .plans import audit, checks, generation, logs, streams, totals
from .session import build_session

JOB_MODULES = (totals, logs, audit, checks, generation, streams)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m streamtally", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. window_totals, validate_windows, audit_batch_runs")
    parser.add_argument("folder", help="folder holding purchase_log.parquet, runs.parquet, ...")
    parser.add_argument("--out", help="write the result to this new folder as Parquet instead of printing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(args.master)
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

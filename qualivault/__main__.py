"""Command line: run one job over a folder of feed tables.

    python -m qualivault JOB SOURCE_DIR [--warehouse DIR] [--show N] [--output PATH] [--master URL]

Without ``--output`` the first N rows are printed; with it the full result
is written as Parquet to PATH.  Jobs that write tables continue the warehouse in
``--warehouse``, or start a new one; the reports on a warehouse take its folder
in place of SOURCE_DIR.  ``python -m qualivault --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from qualivault import jobs
from qualivault.session import build_session


HELPERS = {"feeds_of", "context"}


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if (fn.__module__ == jobs.__name__ and params[:2] in (["spark", "source_dir"], ["spark", "warehouse"])
                and name not in HELPERS and not name.startswith("_")):
            names.append(name)
    return sorted(names)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m qualivault", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--warehouse")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in job_names() or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing SOURCE_DIR (see --list)")
    job = getattr(jobs, args.job)
    options = {"warehouse": args.warehouse} if args.warehouse else {}
    if options and "warehouse" not in list(inspect.signature(job).parameters)[2:]:
        parser.error(f"{args.job} writes no warehouse tables")
    spark = build_session(args.master)
    df = job(spark, args.source_dir, **options)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())

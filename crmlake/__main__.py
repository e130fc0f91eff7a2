"""Command line: run one job over a landing folder.

    python -m crmlake deal_report /data/landing --output /data/reports/deal_report
    python -m crmlake --list

Without ``--output`` the first rows are printed.  The session uses the
recommended settings; pass ``--master`` for a local run, or submit with
spark-submit and let the cluster decide.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from crmlake import jobs
from crmlake.session import build_session


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
        and list(inspect.signature(f).parameters)[:2] == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crmlake", description="Run a crmlake job over a landing folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("landing", nargs="?", help="folder holding the landing tables")
    parser.add_argument("--output", help="write the result here as Parquet (overwrites)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.landing:
        parser.error("give a job from --list and a landing folder")
    spark = build_session(args.master) if args.master else build_session()
    result = getattr(jobs, args.job)(spark, args.landing)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())

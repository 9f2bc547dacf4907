"""Run one job from the command line.

    python -m keyflow <job> <folder of Parquet tables> [--show N] [--out FOLDER] [--cores N]

Lists the jobs when called without arguments.  The result is written as
Parquet to ``--out`` when given, and its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from keyflow.plans import catalog
from keyflow.session import local_session
from keyflow.streaming import jobs as streaming_jobs


def all_jobs() -> dict:
    jobs = catalog()
    jobs.update({n: getattr(streaming_jobs, n) for n in streaming_jobs.JOBS})
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="python -m keyflow", description="Run a keyflow job.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("folder", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster master is set")
    args = parser.parse_args(argv)
    if not args.job or not args.folder:
        print("\n".join(sorted(jobs)))
        return 0
    spark = local_session(cores=args.cores)
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())

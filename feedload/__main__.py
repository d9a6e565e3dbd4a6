"""Command line: ``python -m feedload <job> <folder> [--show N]`` or ``--list``."""

from __future__ import annotations

import argparse
import sys

from feedload.plans.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedload", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder of <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.folder:
        parser.error("give a known job and a folder")
    from feedload.session import build_session
    spark = build_session(args.master)
    JOBS[args.job](spark, args.folder).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

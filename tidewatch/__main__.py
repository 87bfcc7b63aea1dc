"""Command line: run one job on a data folder and write or show its result.

    python -m tidewatch <job> <data_dir> [--out PATH] [--show N]
    python -m tidewatch --list
"""

from __future__ import annotations

import argparse

from tidewatch.plans.catalog import all_jobs, job
from tidewatch.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewatch", description="Flow-threat detection jobs on Spark")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in all_jobs():
            print(name)
        return
    spark = build_session(args.master)
    result = job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

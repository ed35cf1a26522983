"""Run one named job from the command line and save or show its result.

    python -m tessera list
    python -m tessera run flow_report /data/lake --out /data/out/flow_report --format parquet
    python -m tessera run cell_describe /data/lake --show 20

The session comes from ``spark-submit`` settings when launched that way (``--master`` etc.);
run directly, a local session is created.
"""

from __future__ import annotations

import argparse
import sys


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description="Run a tessera job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data", help="folder holding the input tables (<table>.parquet)")
    run.add_argument("--out", help="write the result to this new folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "orc", "json", "csv"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    from tessera.plans import JOBS

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job}; see 'python -m tessera list'")

    from pyspark.sql import SparkSession

    from tessera.session import build_session, use_utc

    spark = SparkSession.getActiveSession() or build_session(app=f"tessera-{args.job}")
    use_utc(spark)
    result = JOBS[args.job](spark, args.data)
    if args.out:
        result.write.format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())

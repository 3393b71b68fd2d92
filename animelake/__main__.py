"""Run one job over a folder of catalog tables.

    python -m animelake list
    python -m animelake run genre_advanced_stats /data/tables --out /data/out/genres --format csv
    python -m animelake run anl_clean_records /data/tables --show 20

Outputs of jobs that write (ingest, batches, snapshots) go under the session's
``spark.checkpoint.dir``; set it to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from animelake.jobs import JOBS
from animelake.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="animelake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding the <table>.parquet inputs")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(master=args.master)
    df = JOBS[args.job](spark, args.folder)
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        elif args.format == "json":
            writer.option("ignoreNullFields", "false").json(args.out)
        else:
            writer.parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

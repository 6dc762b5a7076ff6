"""Command-line entry for the table-writing jobs.

    python -m plantwatch full-refresh --raw /data/landed --warehouse /warehouse
    python -m plantwatch days-refresh --raw /data/landed --warehouse /warehouse --since "2024-03-28 00:00:00"
    python -m plantwatch files-refresh --logs /landed/logs --relation /landed/maps --equipment /landed/equipment --warehouse /warehouse
    python -m plantwatch answers --warehouse /warehouse
    python -m plantwatch register --warehouse /warehouse

The session comes from ``SparkSession.builder.getOrCreate()``, so under
``spark-submit`` the cluster's settings apply; errors exit non-zero so a
scheduler's retry can rerun the job.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from plantwatch.plans import refresh


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="plantwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-refresh", help="rebuild all silver and gold tables")
    days = sub.add_parser("days-refresh", help="rewrite fact days touched by files landed after --since")
    reg = sub.add_parser("register", help="register the stored tables in the session catalog")
    files = sub.add_parser("files-refresh", help="rebuild all tables from log, CSV and JSON Lines files and answer the four questions")
    for kind in ("logs", "relation", "equipment"):
        files.add_argument(f"--{kind}", required=True, help=f"folder or glob of the {kind} files")
    answers = sub.add_parser("answers", help="answer the four questions from the stored tables")
    for p in (full, days):
        p.add_argument("--raw", required=True, help="folder of landed tables")
    for p in (full, days, files, answers, reg):
        p.add_argument("--warehouse", required=True, help="folder of the silver and gold tables")
    days.add_argument("--since", default=None, help="landing time after which files count (zone-less)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"plantwatch-{args.command}").getOrCreate()
    if args.command == "full-refresh":
        rows = refresh.full_refresh(spark, args.raw, args.warehouse).count()
        print(f"gold fact rows: {rows}")
    elif args.command == "days-refresh":
        rows = refresh.fact_days_refresh(spark, args.raw, args.since, args.warehouse).count()
        print(f"rewritten fact rows: {rows}")
    elif args.command in ("files-refresh", "answers"):
        if args.command == "answers":
            rows = refresh.stored_answers(spark, args.warehouse)
        else:
            rows = refresh.refresh_from_files(spark, args.logs, args.relation, args.equipment, args.warehouse)
        print("\t".join(rows.columns))
        for row in rows.toLocalIterator():
            print("\t".join("" if x is None else str(x) for x in row))
    else:
        print("\n".join(refresh.register_warehouse(spark, args.warehouse)))
    return 0


if __name__ == "__main__":
    sys.exit(main())

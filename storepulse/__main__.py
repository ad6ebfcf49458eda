"""Runs one job from the command line.

    python -m storepulse daily_report_run --root /data/warehouse --date 2026-12-15 \\
        --output-root /shared/reports
    python -m storepulse daily_store_scorecard --root /data/warehouse --write /shared/out
    python -m storepulse store_scorecard_backfill --root /data/warehouse \\
        --start 2026-11-01 --end 2026-11-30 --output-root /shared/reports

The session takes the master and settings that ``spark-submit`` was given.  Options
that a job does not take are refused.  The result is shown, or written as
Parquet to a new folder with ``--write``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from storepulse import jobs


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "root"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storepulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("--root", required=True, help="folder of the warehouse tables")
    parser.add_argument("--date", help="report date, yyyy-MM-dd (default: latest bill date)")
    parser.add_argument("--start", help="first report date of a backfill, yyyy-MM-dd")
    parser.add_argument("--end", help="last report date of a backfill, yyyy-MM-dd")
    parser.add_argument("--output-root", help="folder for published outputs")
    parser.add_argument("--campaign", help="campaign name of the messages")
    parser.add_argument("--base-url", help="address below which the cards are published")
    parser.add_argument("--fallback-phone", help="phone for recipients without one")
    parser.add_argument("--write", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job)
    given = {"report_date": args.date, **{name: getattr(args, name) for name in (
        "start", "end", "output_root", "campaign", "base_url", "fallback_phone")}}
    kwargs = {name: value for name, value in given.items() if value is not None}
    if unknown := [name for name in kwargs if name not in inspect.signature(job).parameters]:
        parser.error(f"{args.job} takes no {', '.join(unknown)}")

    spark = SparkSession.builder.appName("storepulse").getOrCreate()
    result = job(spark, args.root, **kwargs)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

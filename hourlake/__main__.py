"""Command line: run the scheduled jobs with spark-submit or python -m hourlake.

    python -m hourlake run-daily --base-url URL --lake PATH --table NAME --start 2026-01-01 --end 2026-01-31
    python -m hourlake land --base-url URL --lake PATH --start 2026-01-01 --end 2026-01-31
    python -m hourlake stage --lake PATH --table NAME --start 2026-01-01 --end 2026-01-31
    python -m hourlake publish --table NAME
    python -m hourlake incremental-load --lake PATH --table NAME --checkpoint PATH [--every "10 minutes"]
    python -m hourlake report engagement_report --tables PATH [--out PATH]

The session comes from the environment (spark-submit settings or a local
default); the jobs set the session time zone to UTC themselves.
"""

from __future__ import annotations

import argparse
import json
import sys

REPORTS = (
    "engagement_report", "engagement_report_for_period", "engagement_report_without_bots", "cap_engagement",
    "top_repositories", "hourly_report", "hourly_engagement_report", "hourly_report_by_date",
    "weekday_hour_distribution", "daily_type_counts", "engagement_rollup", "table_partition_stats",
)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hourlake", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    steps = {
        "run-daily": ("land, stage, upsert and publish views for a date range", "base-url lake table start end"),
        "land": ("copy missing archives of a date range into the lake", "base-url lake start end"),
        "stage": ("merge the lake's events of a date range into the table", "lake table start end"),
        "publish": ("publish the report views over the table", "table"),
    }
    for name, (text, options) in steps.items():
        step = sub.add_parser(name, help=text)
        for option in options.split():
            step.add_argument(f"--{option}", required=True)

    inc = sub.add_parser("incremental-load", help="merge lake files not seen before into the table")
    inc.add_argument("--lake", required=True)
    inc.add_argument("--table", required=True)
    inc.add_argument("--checkpoint", required=True)
    inc.add_argument("--max-files", type=int, default=None)
    inc.add_argument("--every", default=None, help='keep running on this trigger, such as "10 minutes"')

    rep = sub.add_parser("report", help="compute a report over an events table folder")
    rep.add_argument("name", choices=REPORTS)
    rep.add_argument("--tables", required=True, help="folder holding core_events.parquet")
    rep.add_argument("--out", default=None, help="write Parquet here instead of printing")
    return p


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments and run one job."""
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"hourlake-{args.command}").getOrCreate()
    if args.command == "run-daily":
        from hourlake.plans.daily import run_daily

        log = run_daily(spark, args.base_url, args.lake, args.table, args.start, args.end)
        print(json.dumps(log, default=str))
    elif args.command == "land":
        from hourlake.sources.landing import land_archives

        statuses = land_archives(spark, args.start, args.end, args.base_url, args.lake)
        print(json.dumps({r.status: r["count"] for r in statuses.groupBy("status").count().collect()}))
    elif args.command == "stage":
        from hourlake.plans.daily import load_range

        print(json.dumps(load_range(spark, args.lake, args.table, args.start, args.end), default=str))
    elif args.command == "publish":
        from hourlake.plans.table_jobs import register_report_views

        print(json.dumps(register_report_views(spark, args.table)))
    elif args.command == "incremental-load":
        from hourlake.streaming.feeds import lake_line_stream
        from hourlake.streaming.jobs import incremental_load

        query = incremental_load(spark, lake_line_stream(spark, args.lake, args.max_files), args.table,
                                 args.checkpoint, every=args.every)
        if query is not None:
            query.awaitTermination()
    else:
        from hourlake.plans import reports

        df = getattr(reports, args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            for row in df.toLocalIterator():
                print(json.dumps(row.asDict(), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())

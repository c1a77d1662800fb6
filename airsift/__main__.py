"""Command line: run the air-quality jobs in the order a data team runs them.

    python -m airsift extract --tables DIR --out ROOT       stage the latest poll's live snapshot
    python -m airsift clean   --raw CSV --out ROOT          clean a landed messy readings file
    python -m airsift load    --tables DIR --out ROOT       rebuild the readings table
    python -m airsift export  --tables DIR --out DIR        write the dashboard CSVs
    python -m airsift report  NAME --tables DIR             show one report
    python -m airsift monitor --tables DIR --once           one monitor cycle (latest poll)
    python -m airsift monitor --landing GLOB --tables DIR --log ROOT --checkpoint DIR
                                                            poll continuously as files land

``--tables`` names a folder with one Parquet dataset per input table. Summaries are printed the
way each step reports what it did.
"""

from __future__ import annotations

import argparse
import sys

from airsift import settings
from airsift.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m airsift", description=__doc__.split("\n\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)

    extract = commands.add_parser("extract", help="stage the latest poll's live snapshot as CSV")
    extract.add_argument("--tables", required=True)
    extract.add_argument("--out", required=True)

    clean = commands.add_parser("clean", help="clean a landed messy readings CSV")
    clean.add_argument("--raw", required=True)
    clean.add_argument("--out", required=True)

    load = commands.add_parser("load", help="rebuild the readings table from the staged snapshot and raw readings")
    load.add_argument("--tables", required=True)
    load.add_argument("--out", required=True)

    export = commands.add_parser("export", help="write the dashboard CSV exports")
    export.add_argument("--tables", required=True)
    export.add_argument("--out", required=True)

    report = commands.add_parser("report", help="show one report over the readings table")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--rows", type=int, default=20)

    monitor = commands.add_parser("monitor", help="raise alerts from landed polls")
    monitor.add_argument("--tables", required=True, help="folder with the site registry (and responses for --once)")
    monitor.add_argument("--once", action="store_true", help="run a single cycle over the latest poll and exit")
    monitor.add_argument("--landing", help="glob of landed poll files to stream")
    monitor.add_argument("--log", help="event log table root")
    monitor.add_argument("--lines", help="text log root")
    monitor.add_argument("--checkpoint", help="streaming checkpoint folder")
    monitor.add_argument("--interval", default=settings.POLL_INTERVAL)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    from airsift.plans import cleaning, export, feed, load, reports
    from airsift.sources import tables

    if args.command == "extract":
        responses = tables.read_responses(spark, args.tables)
        wrote = feed.write_live_snapshot_job(spark, responses, args.out)
        print("wrote live snapshot" if wrote else "no site returned data; previous snapshot kept")
        feed.fetch_summary(spark, args.tables).orderBy("poll_id").show(truncate=False)
    elif args.command == "clean":
        cleaning.clean_file(spark, args.raw, args.out).show(truncate=False)
    elif args.command == "load":
        table = load.load_readings_job(spark, args.tables, args.out)
        from airsift.operators.reports import load_summary

        load_summary(table).show()
    elif args.command == "export":
        export.export_job(spark, tables.read_readings(spark, args.tables), args.out).show()
    elif args.command == "report":
        job = getattr(reports, args.name, None)
        if job is None:
            print(f"unknown report {args.name!r}", file=sys.stderr)
            return 2
        job(spark, args.tables).show(args.rows, truncate=False)
    elif args.command == "monitor":
        sites = tables.read_sites(spark, args.tables)
        if args.once:
            feed.monitor_once_job(spark, tables.read_responses(spark, args.tables), sites, log_root=args.log)
        else:
            if not (args.landing and args.log and args.checkpoint):
                print("--landing, --log and --checkpoint are needed to run continuously", file=sys.stderr)
                return 2
            from airsift.streaming import jobs

            query = jobs.monitor_stream(
                spark, args.landing, sites, args.log, args.checkpoint,
                trigger=args.interval, echo=True, lines_root=args.lines,
            )
            query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line for scheduled jobs and reports (run with spark-submit or python -m leaguelens)."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from leaguelens import queries
from leaguelens.operators.reach import update_team_sketches
from leaguelens.plans import jobs
from leaguelens.plans.leaderboard import refresh_with_leaderboard
from leaguelens.session import configure
from leaguelens.sources import tables
from leaguelens.sources.calendar import Calendar
from leaguelens.sources.log_parts import merge_log

REPORTS = sorted(
    name
    for name, value in vars(queries).items()
    if callable(value) and getattr(value, "__module__", None) == queries.__name__ and not name.startswith("_")
    and name != "Inputs"
)


def _calendar_feeds(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(tables.INPUT_SCHEMAS["calendar_feeds"]).parquet(path)


def _calendar(spark: SparkSession, path: str) -> Calendar:
    return Calendar.latest(_calendar_feeds(spark, path))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leaguelens", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="backfill, append landed snapshots, rebuild the gameweek table")
    for flag in ("--feeds", "--history", "--calendar", "--log", "--table", "--quarantine"):
        ingest.add_argument(flag, required=True)

    for name, text in (("rebuild", "rebuild the gameweek table from the whole log"),
                       ("refresh", "refresh the gameweek table from log rows appended since it was last brought up to date")):
        job = sub.add_parser(name, help=text)
        for flag in ("--calendar", "--log", "--table"):
            job.add_argument(flag, required=True)
        if name == "refresh":
            job.add_argument("--leaderboard", help="folder of the stored leaderboard to keep current with the table")

    sketch = sub.add_parser("sketch", help="sketch the teams captured each day, for counts over any range of days")
    for flag in ("--log", "--sketches"):
        sketch.add_argument(flag, required=True)

    merge = sub.add_parser("merge", help="merge the small files of the log; run it while nothing is appended")
    merge.add_argument("--log", required=True)

    report = sub.add_parser("report", help="write one named query over an input folder as Parquet")
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--inputs", required=True, help="folder holding the four input tables")
    report.add_argument("--out", required=True)

    stream = sub.add_parser("stream", help="ingest a landing folder continuously")
    for flag in ("--landing", "--checkpoint", "--log", "--quarantine", "--calendar", "--table"):
        stream.add_argument(flag, required=flag != "--table")
    stream.add_argument("--interval", default="1 minute")
    stream.add_argument("--follow-calendar", action="store_true", help="update the table when a version lands in the --calendar folder, also without payloads")
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"leaguelens-{args.command}").getOrCreate())
    if args.command == "ingest":
        read = spark.read
        jobs.run_ingest(
            spark,
            read.schema(tables.INPUT_SCHEMAS["league_feeds"]).parquet(args.feeds),
            tables.read_history(spark, args.history),
            read.schema(tables.INPUT_SCHEMAS["calendar_feeds"]).parquet(args.calendar),
            args.log,
            args.table,
            args.quarantine,
        )
    elif args.command == "rebuild":
        jobs.rebuild_from_log(spark, args.log, _calendar(spark, args.calendar), args.table)
    elif args.command == "refresh":
        calendar = _calendar(spark, args.calendar)
        if args.leaderboard:
            refresh_with_leaderboard(spark, args.log, args.table, args.leaderboard, calendar)
        else:
            jobs.refresh_gameweeks(spark, args.log, args.table, calendar)
    elif args.command == "sketch":
        update_team_sketches(spark, args.log, args.sketches)
    elif args.command == "merge":
        merge_log(spark, args.log)
    elif args.command == "report":
        getattr(queries, args.name)(spark, args.inputs).write.mode("overwrite").parquet(args.out)
    elif args.command == "stream":
        from leaguelens.streaming.feeds import start_feed_ingest

        def calendar() -> Calendar:
            """Read anew for each batch, so that a version landed meanwhile takes effect."""
            return Calendar.latest_valid(_calendar_feeds(spark, args.calendar))

        query = start_feed_ingest(
            spark,
            args.landing,
            args.checkpoint,
            args.log,
            args.quarantine,
            args.table,
            calendar if args.table else None,
            available_now=args.once,
            interval=args.interval,
            calendar_path=args.calendar if args.table and args.follow_calendar else None,
        )
        query.awaitTermination()

"""The command line runs reports and jobs against folders."""

from __future__ import annotations

from leaguelens import cli
from leaguelens.operators.reach import read_team_sketches
from leaguelens.plans.leaderboard import StoredLeaderboard
from leaguelens.session import new_workspace
from leaguelens.sources import tables


def test_report_and_rebuild(spark, data_dir):
    base = str(data_dir / "sf0.001")
    root = new_workspace(spark, "cli")
    cli.main(["report", "team_summary", "--inputs", base, "--out", f"{root}/summary"])
    assert spark.read.parquet(f"{root}/summary").count() > 0
    log = f"{root}/log"
    tables.append_to_log(spark, tables.read_input(spark, base, "standings_log"), log)
    cli.main(["rebuild", "--calendar", f"{base}/calendar_feeds.parquet", "--log", log, "--table", f"{root}/gw"])
    cli.main(["refresh", "--calendar", f"{base}/calendar_feeds.parquet", "--log", log, "--table", f"{root}/gw"])
    assert tables.read_gameweek_table(spark, f"{root}/gw").count() > 0
    cli.main([
        "refresh", "--calendar", f"{base}/calendar_feeds.parquet", "--log", log, "--table", f"{root}/gw",
        "--leaderboard", f"{root}/board",
    ])
    assert StoredLeaderboard(spark, f"{root}/board", f"{root}/gw").report().count() > 0
    cli.main(["sketch", "--log", log, "--sketches", f"{root}/sketches"])
    assert read_team_sketches(spark, f"{root}/sketches").count() > 0


def test_ingest_and_stream_once(spark, data_dir):
    from collections import Counter

    from leaguelens.operators import gameweeks
    from leaguelens.operators.snapshots import build_snapshots
    from leaguelens.queries import Inputs
    from tests.compare import spark_rows

    base = str(data_dir / "sf0.001")
    inputs = Inputs(spark, base)
    root = new_workspace(spark, "cli-ingest")
    calendar_path = f"{base}/calendar_feeds.parquet"
    cli.main([
        "ingest", "--feeds", f"{base}/league_feeds.parquet", "--history", f"{base}/history_standings.parquet",
        "--calendar", calendar_path, "--log", f"{root}/log", "--table", f"{root}/gw", "--quarantine", f"{root}/q",
    ])
    assert tables.read_gameweek_table(spark, f"{root}/gw").count() > 0
    landing = f"{root}/landing"
    inputs.feeds.write.parquet(landing)
    cli.main([
        "stream", "--landing", landing, "--checkpoint", f"{root}/ck", "--log", f"{root}/slog",
        "--quarantine", f"{root}/sq", "--calendar", calendar_path, "--table", f"{root}/sgw", "--once",
    ])
    streamed = tables.read_log(spark, f"{root}/slog")
    assert Counter(spark_rows(streamed)) == Counter(spark_rows(build_snapshots(inputs.feeds)))
    assert Counter(spark_rows(tables.read_gameweek_table(spark, f"{root}/sgw"))) == Counter(
        spark_rows(gameweeks.gameweek_table(streamed, inputs.calendar()))
    )

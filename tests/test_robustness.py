"""Odd payloads and deadlines, session time zones, and interrupted or parallel writers."""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from leaguelens.functions import parse_instant
from leaguelens.operators import audits
from leaguelens.operators.gameweeks import gameweek_table
from leaguelens.plans.jobs import append_snapshots, rebuild_gameweeks, refresh_gameweeks
from leaguelens.session import new_workspace
from leaguelens.sources import payloads
from leaguelens.sources.calendar import Calendar, calendar_changes
from leaguelens.sources.tables import append_to_log, days_within, read_gameweek_table, read_log
from leaguelens.streaming.feeds import start_feed_ingest
from tests.builders import THREE_ROUNDS, calendar_feeds, entry, feeds, log_row, log_rows, payload, standing, utc

GOOD = payload([standing(1, 5, 1, 5)], [entry(1)])


def test_text_that_is_not_one_json_object_is_malformed(spark):
    # Deliberately broken documents, made up for this test.
    texts = [GOOD + " trailing", GOOD + GOOD, f"{GOOD},{GOOD}", "{'standings': []}", "[1]", "null", "", "<html>", GOOD[:-5]]
    texts += [f"{GOOD}]", f"{GOOD}] x", f'{GOOD}],[{{"a":1}}', f'{GOOD},{{"_closing":1}}] x', f"{GOOD},"]
    landed = feeds(spark, [(k, utc(2025, 9, 1), utc(2025, 9, 1), t) for k, t in enumerate([*texts, GOOD, f" {GOOD}\n"])])
    rejected = payloads.validate_payloads(landed).collect()
    assert {(r.league_id, r.reason) for r in rejected} == {(k, "malformed") for k in range(len(texts))}


def test_unscheduled_round_puts_no_snapshot_in_two_gameweeks(spark):
    rounds = [(1, "2025-08-15T17:30:00Z"), (2, None), (3, "2025-08-30T10:00:00Z"), (4, "2025-08-20T10:00:00Z"), (5, "2025-09-20T10:00:00Z")]
    broken = Calendar.latest(calendar_feeds(spark, [(utc(2025, 7, 1), rounds)]))
    log = log_rows(spark, [log_row(1, 5, utc(2025, 8, 1)), log_row(1, 5, utc(2025, 8, 16)), log_row(1, 6, utc(2025, 9, 25))])
    # The first round never closes, since the next one has no deadline.
    assert [(r.league_entry, r.gameweek) for r in gameweek_table(log, broken).orderBy("league_entry").collect()] == [(5, "GW1"), (6, "GW1")]
    rounds[1] = (2, "2025-08-22T10:00:00Z")
    late = Calendar.latest(calendar_feeds(spark, [(utc(2025, 7, 1), rounds)]))
    times = {utc(2025, 8, 21): "GW1", utc(2025, 8, 25): "GW2", utc(2025, 9, 1): "GW4", utc(2025, 9, 20, 10): "GW5"}
    rows = gameweek_table(log_rows(spark, [log_row(1, k, t) for k, t in enumerate(times)]), late).orderBy("league_entry").collect()
    assert [r.gameweek for r in rows] == list(times.values())


def test_one_odd_element_costs_one_row(spark):
    doc = json.loads(GOOD) | {"standings": [standing(1, 5, 1, 5), 7, standing(2, 3, 2, 3)], "league_entries": [entry(1), "x"]}
    strange = [json.dumps(doc), '{"standings": "[]"}', '{"standings": {"a": 1}, "league_entries": [{"id": 4}]}']
    landed = feeds(spark, [(k, utc(2025, 9, 1), utc(2025, 9, 1), t) for k, t in enumerate(strange)])
    rows = payloads.read_standings(landed).orderBy("pos").collect()
    assert [(r.pos, r.league_entry, r.total) for r in rows] == [(0, 1, 5), (1, None, None), (2, 2, 3)]
    assert {(r.league_id, r.reason) for r in payloads.validate_payloads(landed).collect()} == {(1, "no_standings"), (2, "no_standings")}
    assert {(r.league_id, r.id) for r in payloads.read_entries(landed).collect()} == {(0, 1), (0, None), (2, 4)}


def test_manager_changes(spark):
    # Invented managers: one hands over and returns; an unnamed capture between changes nothing.
    names = ["Ana", "Ana", None, "Bo", "bo", "Ana"]
    rows = [log_row(1, 5, utc(2025, 9, 1 + k)) | {"player_name": n} for k, n in enumerate(names)]
    changes = audits.manager_changes(log_rows(spark, rows + rows)).select(F.day("changed_at"), "old_name", "new_name").collect()
    assert sorted(map(tuple, changes)) == [(4, "Ana", "Bo"), (5, "Bo", "bo"), (6, "bo", "Ana")]


def test_only_full_instants_are_deadlines(spark):
    texts = ["2025", "17:30", "2025-08-15", "2025-08-15T17:30:00", "soon", None]
    good = ["2025-08-15T17:30:00Z", "2025-08-15T19:30:00+02:00", "2025-08-15T17:30Z"]
    rows = spark.createDataFrame([(t,) for t in texts + good], "t string").select(F.unix_seconds(parse_instant(F.col("t"))).alias("s"))
    assert [r.s for r in rows.collect()] == [None] * len(texts) + [int(utc(2025, 8, 15, 17, 30).timestamp())] * len(good)


def test_rounds_added_or_removed_without_a_deadline_are_changes(spark):
    versions = [(utc(2025, 7, 1), [(1, "2025-08-15T17:30:00Z"), (2, None)]), (utc(2025, 7, 2), [(1, "2025-08-15T17:30:00Z"), (3, None)])]
    changes = calendar_changes(calendar_feeds(spark, versions)).collect()
    assert {(r.id, r.old_deadline, r.new_deadline) for r in changes} == {(2, None, None), (3, None, None)}


@pytest.fixture
def new_york():
    """A driver whose clocks go back an hour on 2 November 2025."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_deadline_in_a_repeated_hour_keeps_its_instant(spark, new_york):
    rounds = [(1, "2025-11-02T05:30:00Z"), (2, "2025-11-02T06:30:00Z")]
    calendar = Calendar.latest(calendar_feeds(spark, [(utc(2025, 7, 1), rounds)])).require_valid()
    got = calendar.periods.select(F.unix_seconds("deadline_time").alias("s")).collect()
    assert [r.s for r in got] == [int(utc(2025, 11, 2, h, 30).timestamp()) for h in (5, 6)]


def test_refresh_from_a_session_in_another_time_zone(spark):
    calendar = Calendar.latest(calendar_feeds(spark, [(utc(2025, 7, 1), THREE_ROUNDS)]))
    folder = new_workspace(spark, "zones")
    append_to_log(spark, log_rows(spark, [log_row(1, 5, utc(2025, 8, 22, 17, 30)), log_row(1, 5, utc(2025, 8, 22, 17, 29))]), f"{folder}/log")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        refresh_gameweeks(spark, f"{folder}/log", f"{folder}/table", calendar)
        assert {r.gameweek for r in read_gameweek_table(spark, f"{folder}/table").collect()} == {"GW1", "GW2"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_refresh_restores_partitions_that_an_interrupted_commit_removed(spark):
    calendar = Calendar.latest(calendar_feeds(spark, [(utc(2025, 7, 1), THREE_ROUNDS)]))
    folder = new_workspace(spark, "interrupted")
    rows = [log_row(league, 5, utc(2025, 8, day)) for league in (1, 2) for day in (16, 23, 31)]
    append_to_log(spark, log_rows(spark, rows), f"{folder}/log")
    # The table as such a commit leaves it: the second gameweek is gone.
    kept = gameweek_table(read_log(spark, f"{folder}/log"), calendar).where("gameweek <> 'GW2'")
    kept.write.partitionBy("gameweek").parquet(f"{folder}/table")
    refresh_gameweeks(spark, f"{folder}/log", f"{folder}/table", calendar)
    rebuild_gameweeks(read_log(spark, f"{folder}/log"), calendar, f"{folder}/full")
    both = [sorted(map(str, read_gameweek_table(spark, f"{folder}/{t}").collect())) for t in ("table", "full")]
    assert both[0] == both[1] and len(both[0]) == 6


def test_refresh_opens_only_days_of_touched_gameweeks():
    days = [utc(2025, 8, d).date() for d in (16, 20, 25, 29, 31)]
    spans = [(utc(2025, 8, 15, 17, 30), utc(2025, 8, 22, 17, 30)), (utc(2025, 8, 30, 10), None)]
    assert [d.day for d in days_within(days, spans)] == [16, 20, 31]


def test_streams_with_their_own_checkpoints_keep_all_rows(spark):
    folder = new_workspace(spark, "two-streams")
    for league in (1, 2):
        landed = feeds(spark, [(league, utc(2025, 9, 1), utc(2025, 9, 1), GOOD), (league, utc(2025, 9, 1), utc(2025, 9, 1), "broken")])
        landed.write.parquet(f"{folder}/landing{league}")
        start_feed_ingest(
            spark, f"{folder}/landing{league}", f"{folder}/checkpoint{league}", f"{folder}/log", f"{folder}/quarantine"
        ).awaitTermination()
    assert {r.league_id for r in read_log(spark, f"{folder}/log").collect()} == {1, 2}
    assert {r.league_id for r in spark.read.parquet(f"{folder}/quarantine").collect()} == {1, 2}


def test_valid_payloads_are_cached_without_their_text(spark):
    folder = new_workspace(spark, "quarantined")
    append_snapshots(spark, feeds(spark, [(1, utc(2025, 9, 1), utc(2025, 9, 1), "broken"), (2, utc(2025, 9, 1), utc(2025, 9, 1), GOOD)]), f"{folder}/log", f"{folder}/q")
    assert [(r.league_id, r.payload) for r in spark.read.parquet(f"{folder}/q").collect()] == [(1, "broken")]

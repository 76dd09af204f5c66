"""Two hand-checked snapshots of a six-team league, through the whole batch path."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leaguelens.operators import gameweeks, reports
from leaguelens.operators.snapshots import build_snapshots
from leaguelens.sources.calendar import Calendar
from tests.builders import THREE_ROUNDS, calendar_feeds, entry, feeds, payload, standing, utc

# An invented league.  team: (points in round 1, rank 1, points in round 2, rank 2)
SEASON = {
    101: (60, 1, 20, 4),
    102: (55, 2, 35, 2),
    103: (50, 3, 45, 1),
    104: (45, 4, 30, 5),
    105: (40, 5, 45, 3),
    106: (30, 6, 10, 6),
}


@pytest.fixture(scope="module")
def golden(spark):
    entries = [entry(t, first=f"First{t}", last=f"Last{t}") for t in sorted(SEASON)]
    first = [standing(t, p1, r1, p1) for t, (p1, r1, _, _) in SEASON.items()]
    second = [standing(t, p2, r2, p1 + p2, last_rank=r1) for t, (p1, r1, p2, r2) in SEASON.items()]
    landed = feeds(
        spark,
        [
            (1, utc(2025, 8, 22, 0, 0, 0, 250000), utc(2025, 8, 22, 0, 1), payload(first, entries)),
            (1, utc(2025, 8, 30, 0, 0, 0, 900000), utc(2025, 8, 30, 0, 1), payload(second, entries)),
        ],
    )
    log = build_snapshots(landed)
    calendar = Calendar.latest(calendar_feeds(spark, [(utc(2025, 7, 1), THREE_ROUNDS)])).require_valid()
    table = gameweeks.gameweek_table(log, calendar)
    return log, table


def test_snapshots_are_enriched(golden):
    log, _ = golden
    rows = {(r.update.day, r.league_entry): r for r in log.collect()}
    assert len(rows) == 12
    assert rows[(30, 103)].progress == "green" and rows[(30, 101)].progress == "red"
    assert rows[(30, 102)].progress == "" and rows[(22, 103)].progress == ""
    assert sorted((d, t) for (d, t), r in rows.items() if r.best_gw == "best") == [(22, 101), (30, 103), (30, 105)]
    assert rows[(22, 104)].player_name == "First104 Last104" and rows[(22, 104)].entry_name == "Team 104"
    assert rows[(22, 104)].update.microsecond == 0


def test_gameweek_table(golden):
    _, table = golden
    labels = {(r.league_entry, r.gameweek) for r in table.collect()}
    assert len(labels) == 12
    assert {g for _, g in labels} == {"GW1", "GW2"}


def test_team_summary(golden):
    _, table = golden
    got = [
        (r.position, r.league_entry, r.total_green, r.total_red, r.progress_points, r.best_points)
        for r in reports.team_summary(table).orderBy("position").collect()
    ]
    assert got == [
        (1, 103, 1, 0, 2, 1),
        (2, 105, 1, 0, 2, 1),
        (3, 102, 0, 0, 0, 0),
        (4, 106, 0, 0, 0, 0),
        (5, 101, 0, 1, -1, 1),
        (6, 104, 0, 1, -1, 0),
    ]


def test_last_standings(golden):
    _, table = golden
    rows = reports.last_standings(table).orderBy("position").collect()
    assert {r.gameweek for r in rows} == {"GW2"}
    assert [r.league_entry for r in rows] == [103, 102, 105, 101, 104, 106]
    assert rows[0].progress_symbol == "🟢⬆️" and rows[3].progress_symbol == "🔴⬇️"
    assert rows[1].progress_symbol == "➖"


def test_standings_history(golden):
    _, table = golden
    rows = reports.standings_history(table).orderBy("show_order").collect()
    assert [r.position for r in rows] == list(range(7, 13)) + list(range(1, 7))
    assert rows[0].gameweek == "GW2" and rows[0].rank == 1


def test_latest_gameweek_and_freshness(golden):
    log, table = golden
    assert reports.latest_gameweek(table).first().latest == "GW2"
    assert reports.last_update(log).first().last_update.day == 30
    assert reports.high_water_mark(table).where(F.col("league_id") == 1).first().mark.day == 30


def test_display_headers(golden):
    _, table = golden
    summary = reports.with_headers(reports.team_summary(table), reports.SUMMARY_HEADERS)
    assert summary.columns == [
        "league_id", "position", "league_entry", "Team", "Manager", "🟢⬆️", "🔴⬇️", "Progress Points", "best_points",
    ]
    standings = reports.with_headers(reports.last_standings(table), reports.STANDINGS_HEADERS)
    assert standings.columns[4:12] == [
        "GW Points", "Last GW Rank", "Rank", "Rank Sort", "Total Points", "Team", "Manager", "Best GW",
    ]

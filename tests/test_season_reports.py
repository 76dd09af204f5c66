"""Missed points, overall ranks, table changes and head-to-head tables on small hand-checked rows."""

from __future__ import annotations

from leaguelens.operators import reports
from leaguelens.sources.payloads import head_to_head_table
from pyspark.sql import functions as F
from tests.builders import entry, feeds, log_row, log_rows, payload, utc


def table(spark, rows):
    """rows: (league, team, round, points, total)."""
    log = [log_row(l, t, utc(2025, 9, r), points=p, total=total) for l, t, r, p, total in rows]
    return log_rows(spark, log).withColumn("gameweek", F.concat(F.lit("GW"), F.day("update")))


def test_missed_points_need_the_next_round(spark):
    rows = [(1, 1, 9, 10, 10), (1, 1, 10, 20, 33), (1, 1, 12, 5, 50), (1, 2, 9, 10, 10), (1, 2, 10, 1, 11)]
    got = [tuple(r) for r in reports.missed_points(table(spark, rows)).collect()]
    assert got == [(1, 1, "GW9", 10, 13, 3)]


def test_overall_rank_shares_places_across_leagues(spark):
    rows = [(1, 1, 1, 0, 50), (2, 1, 1, 0, 50), (2, 2, 1, 0, 40), (3, 1, 1, 0, None), (3, 1, 2, 0, 7)]
    got = {(r.league_id, r.league_entry, r.gameweek): (r.overall_rank, r.teams) for r in reports.overall_rank(table(spark, rows)).collect()}
    assert got == {
        (1, 1, "GW1"): (1, 4), (2, 1, "GW1"): (1, 4), (2, 2, "GW1"): (3, 4), (3, 1, "GW1"): (1, 4), (3, 1, "GW2"): (1, 1),
    }


def test_table_changes(spark):
    old = table(spark, [(1, 1, 1, 0, 5), (1, 2, 1, 0, 6), (1, 3, 1, 0, 7)])
    new = table(spark, [(1, 1, 1, 0, 5), (1, 4, 1, 0, 9), (1, 3, 1, 0, 8)])
    new = new.withColumn("update", F.when(F.col("league_entry") == 3, F.col("update") + F.expr("INTERVAL 1 HOUR")).otherwise(F.col("update")))
    got = {(r.league_entry, r.change, r.old_total, r.new_total) for r in reports.table_changes(old, new).collect()}
    assert got == {(2, "leave", 6, None), (3, "change", 7, 8), (4, "enter", None, 9)}


def test_head_to_head_takes_the_latest_usable_payload(spark):
    def match_row(team, won):
        return {"league_entry": team, "rank": 1, "matches_won": won, "matches_lost": 0, "points_for": 90}

    head_to_head = {"league": {"id": 1, "scoring": "h"}}
    older = payload([match_row(1, 9)], [], **head_to_head)
    newer = payload([match_row(1, 3), match_row(1, 4), match_row(2, 1), match_row(None, 1)], [entry(1, last=None), entry(1, "Again")], **head_to_head)
    landed = feeds(
        spark,
        [
            (1, utc(2025, 9, 1), utc(2025, 9, 1), older),
            (1, utc(2025, 9, 2), utc(2025, 9, 2), newer),
            (1, utc(2025, 9, 3), utc(2025, 9, 3), "{"),
            (2, utc(2025, 9, 3), utc(2025, 9, 3), payload([match_row(1, 3)], [])),
        ],
    )
    got = sorted(tuple(r)[:2] + tuple(r)[3:] for r in head_to_head_table(landed).collect())
    assert got == [(1, 1, "Team 1", "First ", 1, 3, None, 0, 90), (1, 2, None, None, 1, 1, None, 0, 90)]

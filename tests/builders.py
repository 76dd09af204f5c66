"""Small inputs built inside the tests: payload documents, calendars, log rows.

All league, team and manager names here are invented for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from leaguelens import schemas


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def standing(team, points, rank, total, last_rank=None, rank_sort=None):
    return {
        "event_total": points,
        "last_rank": last_rank,
        "league_entry": team,
        "rank": rank,
        "rank_sort": rank if rank_sort is None else rank_sort,
        "total": total,
    }


def entry(team, name=None, first="First", last="Last"):
    e = {"id": team, "entry_name": name if name is not None else f"Team {team}", "short_name": "TT"}
    if first is not ...:
        e["player_first_name"] = first
    if last is not ...:
        e["player_last_name"] = last
    return e


def payload(standings, entries, **extra) -> str:
    doc = {"league": {"id": 1, "name": "Test League", "scoring": "c", "size": len(entries)}}
    doc["league_entries"] = entries
    doc["standings"] = standings
    doc.update(extra)
    return json.dumps(doc)


def feeds(spark: SparkSession, rows) -> DataFrame:
    """rows: (league_id, fetched_at, landed_at, payload)."""
    return spark.createDataFrame(rows, schemas.LEAGUE_FEEDS)


def calendar_feeds(spark: SparkSession, versions) -> DataFrame:
    """versions: (fetched_at, [(id, deadline text or None), ...])."""
    rows = []
    for fetched_at, events in versions:
        doc = {
            "events": [
                {"id": i, "name": f"Round {i}", "deadline_time": d, "finished": False} for i, d in events
            ],
            "game_settings": {},
        }
        rows.append((fetched_at, json.dumps(doc)))
    return spark.createDataFrame(rows, schemas.CALENDAR_FEEDS)


def log_rows(spark: SparkSession, rows) -> DataFrame:
    """rows: dicts with any subset of the log columns."""
    full = [tuple(r.get(c) for c in schemas.SNAPSHOT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schemas.SNAPSHOT)


def log_row(league, team, update, points=10, total=10, rank=1, last_rank=None, name=..., best="", progress=""):
    return {
        "league_id": league,
        "event_total": points,
        "last_rank": last_rank,
        "league_entry": team,
        "rank": rank,
        "rank_sort": rank,
        "total": total,
        "entry_name": name if name is not ... else (None if team is None else f"Team {team}"),
        "player_name": None if team is None else "First Last",
        "update": update,
        "best_gw": best,
        "progress": progress,
    }


# Three rounds, as in a season's opening weeks.
THREE_ROUNDS = [(1, "2025-08-15T17:30:00Z"), (2, "2025-08-22T17:30:00Z"), (3, "2025-08-30T10:00:00Z")]

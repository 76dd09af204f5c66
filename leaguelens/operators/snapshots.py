"""Enriched snapshots: payload standings joined to team names and flagged.

A landed payload carries its standings and its team entries side by side,
so the name lookup and the snapshot's top score are computed inside the
row's own arrays: building snapshots is a narrow, shuffle-free plan however
many payloads arrive.  Back-filled history is different: its names come from
another table, so it uses a real join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens import schemas
from leaguelens.functions import best_flag, full_name, rank_progress
from leaguelens.sources.payloads import current_entries, parse_feeds


def snapshots_from_parsed(parsed: DataFrame, *kept: Column) -> DataFrame:
    """Snapshot rows of an already parsed feed (see ``parse_feeds``), with further columns of its payloads."""
    valid = parsed.where(F.col("reason").isNull())
    per_team = valid.select(
        "league_id",
        F.date_trunc("second", "fetched_at").alias("update"),
        F.array_max(F.transform("doc.standings", lambda s: s["event_total"])).alias("_top"),
        F.col("doc.league_entries").alias("_entries"),
        F.explode("doc.standings").alias("s"),
        F.struct(F.lit(None).alias("_"), *kept).alias("_kept"),
    )
    # Entries whose id equals the team key; an id listed twice matches twice,
    # a NULL key matches nothing, and no match keeps the row with NULL names.
    matched = per_team.select(
        "*",
        F.explode_outer(
            F.filter("_entries", lambda e: e["id"] == F.col("s.league_entry"))
        ).alias("e"),
    )
    def s(name: str):
        return F.col(f"s.{name}")

    return matched.select(
        "league_id",
        s("event_total").alias("event_total"),
        s("last_rank").alias("last_rank"),
        s("league_entry").alias("league_entry"),
        s("rank").alias("rank"),
        s("rank_sort").alias("rank_sort"),
        s("total").alias("total"),
        F.col("e.entry_name").alias("entry_name"),
        F.when(
            F.col("e").isNotNull(),
            full_name(F.col("e.player_first_name"), F.col("e.player_last_name")),
        ).alias("player_name"),
        "update",
        best_flag(s("event_total"), F.col("_top")).alias("best_gw"),
        rank_progress(s("rank"), s("last_rank")).alias("progress"),
        "_kept.*",
    ).drop("_")


def build_snapshots(feeds: DataFrame) -> DataFrame:
    """Enriched snapshot rows of every ingestible landed payload."""
    return snapshots_from_parsed(parse_feeds(feeds))


def with_group_max(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Attach the per-group maximum of ``value`` as ``name``.

    An aggregate joined back instead of a window: the maximum is combined on
    the map side, so a group holding a large share of the rows never lands
    in one task; the aggregated side is small and Spark may broadcast it.
    """
    top = df.groupBy(*keys).agg(F.max(value).alias(name))
    return df.join(top, keys, "left")


def attach_entries(standings: DataFrame, entries: DataFrame) -> DataFrame:
    """Left join of standings to a team dimension on (league_id, league_entry)."""
    names = entries.select(
        "league_id", F.col("id").alias("league_entry"), "entry_name", "player_name"
    )
    return standings.join(names, ["league_id", "league_entry"], "left")


def enrich_history(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Hand-entered standings with current names and per-snapshot flags."""
    named = attach_entries(history, entries)
    flagged = with_group_max(named, ["league_id", "update"], "event_total", "_top")
    return flagged.select(
        *[
            best_flag(F.col("event_total"), F.col("_top")).alias("best_gw")
            if c == "best_gw"
            else rank_progress(F.col("rank"), F.col("last_rank")).alias("progress")
            if c == "progress"
            else F.col(c)
            for c in schemas.SNAPSHOT_COLUMNS
        ]
    )


def backfill_history(history: DataFrame, feeds: DataFrame) -> DataFrame:
    """Past standings enriched with each league's current entries from its latest payload."""
    return enrich_history(history, current_entries(feeds))

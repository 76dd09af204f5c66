"""Gameweek assignment: period lookup and each team's newest snapshot per period.

The gameweek table keeps, per (league, team, gameweek), the row with the
greatest capture time; equal capture times fall back to the greatest total,
event_total, best_gw, progress and player_name, then the remaining columns, so the choice
is deterministic.  It is a rank-limited window: Spark keeps only the first
row per key within each map task before the shuffle (``WindowGroupLimit``),
so a heavily polled league sends at most one row per team and period from
each task, and the reduce side costs no more than for a quiet league.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens import schemas
from leaguelens.sources.calendar import Calendar

TEAM_PERIOD = ["league_id", "league_entry", "gameweek"]

# Order in which the newest row of a team and period is chosen.
NEWEST_FIRST = ["update", "total", "event_total", "best_gw", "progress", "player_name"]
_CARRIED = [c for c in schemas.SNAPSHOT_COLUMNS if c not in NEWEST_FIRST + ["league_id", "league_entry"]]


def gameweek_lookup(log: DataFrame, calendar: Calendar) -> DataFrame:
    """Every log row with ``gw``, the label of the period holding its capture time."""
    matched = calendar.match(log)
    return matched.select(*schemas.SNAPSHOT_COLUMNS, F.col("_label").alias("gw"))


def assign_gameweeks(log: DataFrame, calendar: Calendar) -> DataFrame:
    """Every log row with ``gameweek``: its period label if it is its team's newest
    capture in that period (ties all keep it), else ''."""
    counts = F.col("gw").isNotNull() & F.col("league_entry").isNotNull()
    # Rows without a team or a period need no comparison; the last key spreads them.
    spread = F.when(~counts, F.xxhash64("league_id", "update", "total"))
    newest = F.max("update").over(Window.partitionBy("league_id", "league_entry", "gw", spread))
    marked = gameweek_lookup(log, calendar).withColumn("_newest", newest)
    gameweek = F.when(counts & (F.col("update") == F.col("_newest")), F.col("gw")).otherwise(F.lit(""))
    return marked.select(*schemas.SNAPSHOT_COLUMNS, gameweek.alias("gameweek"))


def newest_per_team_period(labelled: DataFrame) -> DataFrame:
    """One row per (league_id, league_entry, gameweek): the newest, by ``NEWEST_FIRST``.

    ``labelled`` holds log columns plus ``gameweek``; rows without a team key
    or a period are dropped.
    """
    keyed = labelled.where(F.col("gameweek").isNotNull() & F.col("league_entry").isNotNull())
    order = Window.partitionBy(*TEAM_PERIOD).orderBy(*[F.desc_nulls_last(c) for c in NEWEST_FIRST + _CARRIED])
    ranked = keyed.withColumn("_n", F.row_number().over(order))
    return ranked.where(F.col("_n") == 1).select(*schemas.GAMEWEEK_COLUMNS)


def label_periods(log: DataFrame, calendar: Calendar) -> DataFrame:
    """Log rows with ``gameweek`` = the label of the period holding them (NULL if none)."""
    return calendar.match(log).select(*schemas.SNAPSHOT_COLUMNS, F.col("_label").alias("gameweek"))


def gameweek_table(log: DataFrame, calendar: Calendar) -> DataFrame:
    """The gameweek table over a whole log: each team's newest snapshot per period."""
    return newest_per_team_period(label_periods(log, calendar))

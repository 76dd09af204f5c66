"""What a season's rounds say beyond the table: missing rounds, luck with fixtures, chances of the title."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens import schemas
from leaguelens.functions import best_flag, gameweek_label, gameweek_number, rank_progress
from leaguelens.operators.snapshots import with_group_max

TEAM = ["league_id", "league_entry"]


def restore_gameweeks(table: DataFrame, rounds: Iterable[int]) -> DataFrame:
    """The gameweek table with rows for rounds in which a team was never captured, marked ``restored``.

    A team's row for the next round tells the total and rank before it.
    ``rounds`` are the calendar's round numbers.  Capture time and display
    order of a restored row are unknown.
    """
    by_round = Window.partitionBy(*TEAM).orderBy("round")
    given = table.withColumn("round", gameweek_number(F.col("gameweek")))
    before = F.lag(F.struct("round", "rank", "total")).over(by_round)
    gaps = given.withColumn("before", before).withColumn("round", F.col("round") - 1)
    gaps = gaps.where(F.col("round").isin(list(rounds)) & ~F.col("before.round").eqNullSafe(F.col("round")))
    near = F.col("before.round") == F.col("round") - 1
    total = F.col("total") - F.col("event_total")
    restored = gaps.select(
        *TEAM,
        F.when(near, total - F.col("before.total")).when(F.col("round") == 1, total).alias("event_total"),
        F.when(near, F.col("before.rank")).alias("last_rank"),
        F.col("last_rank").alias("rank"),
        total.alias("total"),
        "entry_name",
        "player_name",
        gameweek_label(F.col("round")).alias("gameweek"),
        F.lit(True).alias("restored"),
    ).withColumn("progress", rank_progress(F.col("rank"), F.col("last_rank")))
    rows = table.withColumn("restored", F.lit(False)).unionByName(restored, allowMissingColumns=True)
    topped = with_group_max(rows, ["league_id", "gameweek"], "event_total", "_top")
    best = F.when(F.col("restored"), best_flag(F.col("event_total"), F.col("_top"))).otherwise(F.col("best_gw"))
    return topped.withColumn("best_gw", best).select(*schemas.GAMEWEEK_COLUMNS, "restored")


def fixture_luck(matches: DataFrame, table: DataFrame) -> DataFrame:
    """Per head-to-head team, its share of matches won against the share of rivals it outscored round by round.

    ``matches`` is the head-to-head table.  A draw counts half on either side.
    """
    scored = table.where("event_total IS NOT NULL")
    counts = scored.groupBy("league_id", "gameweek", "event_total").count()
    gameweek = Window.partitionBy("league_id", "gameweek")
    lower = F.coalesce(F.sum("count").over(gameweek.orderBy("event_total").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shares = counts.select("league_id", "gameweek", "event_total", ((lower + (F.col("count") - 1) / 2) / F.nullif(F.sum("count").over(gameweek) - 1, F.lit(0))).alias("share"))
    rounds = scored.join(shares, ["league_id", "gameweek", "event_total"]).groupBy(*TEAM)
    all_play = rounds.agg(F.avg("share").alias("all_play_share"), F.count("share").alias("rounds"))
    played = F.col("matches_won") + F.col("matches_drawn") + F.col("matches_lost")
    share = (F.col("matches_won") + F.col("matches_drawn") / 2) / F.nullif(played, F.lit(0))
    return matches.join(all_play, TEAM, "left").select(
        *TEAM, "entry_name", "player_name", share.alias("played_share"), "all_play_share", F.coalesce("rounds", F.lit(0)).cast("long").alias("rounds")
    )


#: Final totals are told apart on at most this many steps; ordinary seasons need fewer and are exact.
_TOTALS = 1 << 20
_CHANCES = "league_id long, league_entry long, total long, rounds_left int, expected_total double, title_chance double"


def _season_ends(points: list[int], rounds: int) -> np.ndarray:
    """Probability of each sum of ``rounds`` independent draws from ``points``, which are not negative."""
    one_round = np.bincount(points) / len(points)
    ends = np.ones(1)
    for _ in range(rounds):
        ends = np.convolve(ends, one_round)
    return ends


def _league_chances(league: pd.DataFrame) -> pd.DataFrame:
    """Chance of each team of one league that no other finishes above it."""
    left = int(league["rounds_left"].iloc[0])
    league = league.assign(title_chance=np.nan)
    running = league.index[league["total"].notna()]
    drawn = {k: np.array(league.at[k, "points"] if len(league.at[k, "points"]) else [0], np.int64) for k in running}
    lowest = min((d.min() for d in drawn.values()), default=0)
    base = {k: int(league.at[k, "total"]) + left * int(lowest) for k in running}
    start, span = min(base.values(), default=0), max((d.max() - lowest for d in drawn.values()), default=0) * left
    step = (max(base.values(), default=0) - start + int(span)) // _TOTALS + 1
    ends = {k: _season_ends((drawn[k] - lowest) // step, left) for k in running}
    size = max(((base[k] - start) // step + len(e) for k, e in ends.items()), default=0)
    chances = np.zeros((len(running), size))
    for row, k in enumerate(running):
        at = (base[k] - start) // step
        chances[row, at : at + len(ends[k])] = ends[k]
    at_most = np.cumsum(chances, axis=1)
    for row, k in enumerate(running):
        league.at[k, "title_chance"] = min(1.0, float(chances[row] @ np.delete(at_most, row, axis=0).prod(axis=0)))
    return league.drop(columns="points")


def title_chances(table: DataFrame, rounds: Iterable[int]) -> DataFrame:
    """Each team's chance of winning its league, if every round left repeats one of its past scores at random.

    ``rounds`` are the calendar's round numbers.  The chances are worked out
    from the distribution of every team's final total, not sampled; a shared
    first place counts for all who share it.  A league's group holds one row
    per team with its scores, at most one a round.  A team without a total has
    no chance stated and does not count for the others.
    """
    numbered = table.withColumn("round", gameweek_number(F.col("gameweek")))
    teams = numbered.groupBy(*TEAM).agg(F.collect_list("event_total").alias("points"), F.max("round").alias("round"), F.max_by("total", "round").alias("total"))
    current = with_group_max(teams, ["league_id"], "round", "latest").where("round = latest")
    after = F.size(F.filter(F.array(*map(F.lit, rounds)), lambda r: r > F.col("round")))
    mean = F.aggregate("points", F.lit(0.0), lambda x, y: x + y) / F.nullif(F.size("points"), F.lit(0))
    expected = F.col("total") + F.when(F.col("rounds_left") > 0, F.col("rounds_left") * F.coalesce(mean, F.lit(0.0))).otherwise(0.0)
    rows = current.withColumn("rounds_left", after).withColumn("expected_total", expected)
    rows = rows.select(*TEAM, "total", "rounds_left", "expected_total", "points")
    return rows.groupBy("league_id").applyInPandas(_league_chances, _CHANCES)

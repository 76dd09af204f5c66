"""Reports over the snapshot log and the gameweek table.

Per-league numbering (``position``) runs after the gameweek table has
reduced every team to one row per period, so a league holds at most its
roster times its rounds however often it is polled, and one ranking window
numbers it.  Cross-league rankings (weekly top scorers) use a rank-limited
window, which Spark pre-filters to the top rows per map task before the
shuffle.  Reports that need no row of the table, only which team was captured
in which gameweek, aggregate labelled log rows instead.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelens import schemas
from leaguelens.functions import gameweek_label, gameweek_number, progress_symbol
from leaguelens.functions.expressions import BEST, PROGRESS_DOWN, PROGRESS_UP

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Column headers the dashboard shows for report columns; columns not listed keep their names.
SUMMARY_HEADERS = {
    "entry_name": "Team",
    "player_name": "Manager",
    "total_green": "🟢⬆️",
    "total_red": "🔴⬇️",
    "progress_points": "Progress Points",
}
STANDINGS_HEADERS = {
    "event_total": "GW Points",
    "last_rank": "Last GW Rank",
    "rank": "Rank",
    "rank_sort": "Rank Sort",
    "total": "Total Points",
    "best_gw": "Best GW",
    "entry_name": "Team",
    "player_name": "Manager",
}

# Weights of the rank-movement score: 2 points per round climbed, -1 per round fallen.
GREEN_POINTS = 2
RED_POINTS = 1


def _numbered(rows: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """``rows`` with ``name`` = 1..n within each league, following ``order``."""
    return rows.withColumn(name, F.row_number().over(Window.partitionBy("league_id").orderBy(*order)))


def with_headers(report: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Rename report columns to display headers; names absent from the report are ignored."""
    return report.withColumnsRenamed({k: v for k, v in headers.items() if k in report.columns})


def last_update(log: DataFrame) -> DataFrame:
    """Data freshness: the latest capture time per league."""
    return log.groupBy("league_id").agg(F.max("update").alias("last_update"))


def high_water_mark(labelled: DataFrame) -> DataFrame:
    """Per league of the log, the newest capture time in the gameweek table (epoch if none).

    ``labelled`` are all log rows with their period; a team's newest capture
    of a period is in the table, so the newest of all such captures is too.
    """
    in_table = F.col("gameweek").isNotNull() & F.col("league_entry").isNotNull()
    mark = F.max(F.when(in_table, F.col("update")))
    return labelled.groupBy("league_id").agg(F.coalesce(mark, F.lit(EPOCH)).alias("mark"))


def history_present(log: DataFrame, history: DataFrame, cutoff: datetime) -> DataFrame:
    """Per league of the log or the history: does the log hold a row at or before ``cutoff``?"""
    in_log = log.groupBy("league_id").agg(F.bool_or(F.col("update") <= F.lit(cutoff)).alias("_present"))
    in_history = history.select("league_id").distinct()
    return in_log.join(in_history, "league_id", "full_outer").select(
        "league_id", F.coalesce(F.col("_present"), F.lit(False)).alias("present")
    )


def latest_gameweek(table: DataFrame) -> DataFrame:
    """Per league, the numerically highest gameweek (GW10 after GW9) of the table or of its labelled log rows."""
    rounds = table.groupBy("league_id").agg(F.max(gameweek_number(F.col("gameweek"))).alias("round"))
    return rounds.where(F.col("round").isNotNull()).select(
        "league_id", "round", gameweek_label(F.col("round")).alias("latest")
    )


def team_counts(table: DataFrame) -> DataFrame:
    """What the leaderboard needs to know of each team, with the number of its gameweeks.

    Counts are of gameweek-table rows, i.e. of gameweeks, not snapshots.
    Each name is taken from the team's newest row where it is not NULL, so a
    renamed team shows its latest name; beside it stands that row's capture time.
    """
    def named_at(column: str):
        return F.when(F.col(column).isNotNull(), F.col("update"))

    return table.groupBy("league_id", "league_entry").agg(
        F.max_by("entry_name", named_at("entry_name")).alias("entry_name"),
        F.max_by("player_name", named_at("player_name")).alias("player_name"),
        F.max(named_at("entry_name")).alias("entry_named_at"),
        F.max(named_at("player_name")).alias("player_named_at"),
        F.count_if(F.col("progress") == PROGRESS_UP).alias("total_green"),
        F.count_if(F.col("progress") == PROGRESS_DOWN).alias("total_red"),
        F.count_if(F.col("best_gw") == BEST).alias("best_points"),
        F.count("*").alias("gameweeks"),
    )


def team_summary(table: DataFrame) -> DataFrame:
    """Season leaderboard by rank movement, one row per team, numbered within its league."""
    return leaderboard(team_counts(table))


def leaderboard(counted: DataFrame) -> DataFrame:
    """Score and number the teams that :func:`team_counts` counted."""
    scored = counted.withColumn(
        "progress_points", GREEN_POINTS * F.col("total_green") - RED_POINTS * F.col("total_red")
    )
    order = [
        F.desc("progress_points"),
        F.desc("total_green"),
        F.asc("total_red"),
        F.desc("best_points"),
        F.asc("league_entry"),
    ]
    numbered = _numbered(scored, "position", order)
    return numbered.select(
        "league_id",
        F.col("position").cast("int").alias("position"),
        "league_entry",
        "entry_name",
        "player_name",
        "total_green",
        "total_red",
        "progress_points",
        "best_points",
    )


def latest_gameweek_rows(table: DataFrame) -> DataFrame:
    """The gameweek-table rows of each league's latest gameweek."""
    rounds = table.withColumn("_round", gameweek_number(F.col("gameweek")))
    latest = rounds.withColumn("_latest", F.max("_round").over(Window.partitionBy("league_id")))
    return latest.where("_round = _latest").drop("_round", "_latest")


def last_standings(table: DataFrame) -> DataFrame:
    """Standings of each league's latest gameweek in display order, progress as symbols."""
    rows = latest_gameweek_rows(table)
    order = [F.asc_nulls_last("rank_sort"), F.asc("league_entry")]
    numbered = _numbered(rows, "position", order)
    return numbered.select(
        "league_id",
        "gameweek",
        F.col("position").cast("int").alias("position"),
        "league_entry",
        "event_total",
        "last_rank",
        "rank",
        "rank_sort",
        "total",
        "entry_name",
        "player_name",
        "best_gw",
        progress_symbol(F.col("progress")).alias("progress_symbol"),
    )


def standings_history(table: DataFrame) -> DataFrame:
    """Every gameweek-table row, numbered chronologically, ordered newest first for display."""
    chronological = [F.asc("update"), F.asc_nulls_last("rank_sort"), F.asc("league_entry")]
    numbered = _numbered(table, "position", chronological)
    newest_first = [F.desc("update"), F.asc_nulls_last("rank"), F.asc("position")]
    shown = _numbered(numbered, "show_order", newest_first)
    return shown.select(
        *schemas.GAMEWEEK_COLUMNS,
        F.col("position").cast("int").alias("position"),
        F.col("show_order").cast("int").alias("show_order"),
    )


def gameweek_flag_counts(table: DataFrame) -> DataFrame:
    """Per league and gameweek: teams, climbers, fallers, top scorers and the top score."""
    return table.groupBy("league_id", "gameweek").agg(
        F.count("*").alias("teams"),
        F.count_if(F.col("progress") == PROGRESS_UP).alias("greens"),
        F.count_if(F.col("progress") == PROGRESS_DOWN).alias("reds"),
        F.count_if(F.col("best_gw") == BEST).alias("bests"),
        F.max("event_total").alias("top_points"),
    )


def weekly_top_scorers(table: DataFrame, k: int = 10) -> DataFrame:
    """Per gameweek, the ``k`` highest-scoring teams across all leagues."""
    order = Window.partitionBy("gameweek").orderBy(
        F.desc("event_total"), F.asc("league_id"), F.asc("league_entry")
    )
    ranked = table.select(
        "gameweek",
        F.row_number().over(order).alias("position"),
        "league_id",
        "league_entry",
        "entry_name",
        "event_total",
        "total",
    )
    return ranked.where(F.col("position") <= k)


def rank_trajectory(table: DataFrame) -> DataFrame:
    """Per team, its gameweeks in round order with the rank and total at each."""
    points = table.groupBy("league_id", "league_entry").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    gameweek_number(F.col("gameweek")).alias("round"),
                    F.col("gameweek"),
                    F.col("rank"),
                    F.col("total"),
                )
            )
        ).alias("_points")
    )
    return points.select(
        "league_id",
        "league_entry",
        F.size("_points").cast("int").alias("rounds"),
        F.transform("_points", lambda p: p["gameweek"]).alias("gameweeks"),
        F.transform("_points", lambda p: p["rank"]).alias("ranks"),
        F.transform("_points", lambda p: p["total"]).alias("totals"),
    )


def rank_movement(table: DataFrame) -> DataFrame:
    """Per team and gameweek, the places gained since the team's previous gameweek row.

    ``places`` is the previous rank minus the current one (positive means the
    team climbed) and NULL for a team's first gameweek.  The window runs per
    team over at most one row per round.
    """
    numbered = table.select(
        "league_id",
        "league_entry",
        "gameweek",
        gameweek_number(F.col("gameweek")).alias("round"),
        "rank",
    )
    previous = Window.partitionBy("league_id", "league_entry").orderBy("round")
    with_previous = numbered.withColumn("previous_rank", F.lag("rank").over(previous))
    return with_previous.withColumn("places", F.col("previous_rank") - F.col("rank"))


def missed_points(table: DataFrame) -> DataFrame:
    """Rounds whose stored total differs from what the team had when the round was over.

    The next round's total minus its own points gives that final total.  A
    snapshot taken before late points were added lacks some; negative values
    are points taken back later.  Rounds without a row for the next one cannot
    be judged.
    """
    by_round = Window.partitionBy("league_id", "league_entry").orderBy("round")
    rounds = table.withColumn("round", gameweek_number(F.col("gameweek")))
    following = F.lead(F.struct("round", (F.col("total") - F.col("event_total")).alias("before"))).over(by_round)
    judged = rounds.withColumn("next", following).where(F.col("next.round") == F.col("round") + 1)
    return judged.select(
        "league_id",
        "league_entry",
        "gameweek",
        F.col("total").alias("recorded_total"),
        F.col("next.before").alias("final_total"),
        (F.col("next.before") - F.col("total")).alias("missed_points"),
    ).where("missed_points != 0")


def overall_rank(table: DataFrame) -> DataFrame:
    """Every team's place among all leagues' teams of its gameweek, by season total; equal totals share it.

    Places are worked out on the distinct totals of a gameweek, which are few
    however many teams play, and joined back: no gameweek is sorted in one task.
    """
    totals = table.groupBy("gameweek", "total").count()
    gameweek = Window.partitionBy("gameweek")
    above = gameweek.orderBy(F.desc_nulls_last("total")).rowsBetween(Window.unboundedPreceding, -1)
    better = F.when(F.col("total").isNotNull(), F.sum("count").over(above))
    places = totals.select(
        F.col("gameweek").alias("_gameweek"),
        F.col("total").alias("_total"),
        (F.coalesce(better, F.lit(0)) + 1).alias("overall_rank"),
        F.sum("count").over(gameweek).alias("teams"),
    )
    ranked = table.join(places, (F.col("gameweek") == F.col("_gameweek")) & F.col("total").eqNullSafe(F.col("_total")))
    return ranked.select("league_id", "league_entry", "gameweek", "total", "overall_rank", "teams")


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that enter, leave or change between two gameweek tables.

    Rows of a team and gameweek with equal capture times are the same snapshot.
    """
    keys = ["league_id", "league_entry", "gameweek"]
    before = old.select(*keys, F.col("update").alias("old_update"), F.col("total").alias("old_total"))
    after = new.select(*keys, F.col("update").alias("new_update"), F.col("total").alias("new_total"))
    change = (
        F.when(F.col("old_update").isNull(), "enter")
        .when(F.col("new_update").isNull(), "leave")
        .when(F.col("old_update") != F.col("new_update"), "change")
    )
    return (
        before.join(after, keys, "full_outer")
        .select(*keys, change.alias("change"), "old_update", "new_update", "old_total", "new_total")
        .where("change IS NOT NULL")
    )


def gameweek_points_percentiles(table: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per gameweek across leagues: rows and approximate 50th, 90th and 99th points percentiles.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches, so a large gameweek never gathers its values in one
    place.  The rank error is at most n / ``accuracy``.
    """
    quantiles = F.percentile_approx("event_total", [0.5, 0.9, 0.99], accuracy)
    agg = table.groupBy("gameweek").agg(F.count("*").alias("n"), quantiles.alias("_q"))
    return agg.select(
        "gameweek",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def gameweek_coverage(table: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per league, every calendar round from its first to its last covered one, with team counts.

    ``table`` is the gameweek table or its labelled log rows; ``rounds`` holds
    the calendar's ``id`` and ``gameweek``.  Each league's counts are a map of
    at most one entry per round, so one pass gives its range and all counts.
    """
    numbered = table.select("league_id", "league_entry", gameweek_number(F.col("gameweek")).alias("round"))
    teams = numbered.where("round IS NOT NULL").groupBy("league_id", "round").agg(F.count_distinct("league_entry").alias("teams"))
    counts = F.map_from_entries(F.collect_list(F.struct("round", "teams"))).alias("counts")
    leagues = teams.groupBy("league_id").agg(F.sequence(F.min("round"), F.max("round")).alias("span"), counts)
    wanted = leagues.select("league_id", "counts", F.explode("span").alias("round"))
    listed = wanted.join(F.broadcast(rounds.select(F.col("id").alias("round"), "gameweek")), "round")
    found = F.coalesce(F.col("counts")[F.col("round")], F.lit(0))
    return listed.select("league_id", F.col("round").cast("int").alias("round"), "gameweek", found.cast("long").alias("teams"), (found > 0).alias("covered"))


def unassigned_snapshots(labelled: DataFrame, first_deadline) -> DataFrame:
    """Per league, every log row accounted for: kept, superseded, pre-season or without a team.

    ``labelled`` are all log rows with their period.  Each team and period
    keeps one row, so counting rows per team and period tells everything.
    """
    early = F.col("update") < F.lit(first_deadline) if first_deadline is not None else F.lit(False)
    per_period = labelled.groupBy("league_id", "league_entry", "gameweek").agg(F.count("*").alias("rows"), F.count_if(early).alias("early"))
    kept = F.col("league_entry").isNotNull() & F.col("gameweek").isNotNull()
    nobody = F.when(F.col("league_entry").isNull(), F.col("rows") - F.col("early")).otherwise(0)
    counts = per_period.groupBy("league_id").agg(
        F.sum("rows").alias("rows"), F.sum("early").alias("pre_season_rows"), F.sum(nobody).alias("null_team_rows"), F.count_if(kept).alias("kept_rows")
    )
    superseded = F.greatest(F.col("rows") - F.col("pre_season_rows") - F.col("null_team_rows") - F.col("kept_rows"), F.lit(0))
    return counts.withColumn("superseded_rows", superseded)

"""What the gameweek table said at any moment, and the log without captures that say nothing new."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens import schemas
from leaguelens.operators.gameweeks import TEAM_PERIOD, label_periods
from leaguelens.operators.snapshots import snapshots_from_parsed
from leaguelens.sources.calendar import Calendar
from leaguelens.sources.payloads import parse_feeds

TEAM = ["league_id", "league_entry"]


def known_rows(log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Log rows and landed snapshots with ``known_at``: the capture time of the former, the landing of the latter."""
    landed = snapshots_from_parsed(parse_feeds(feeds), F.col("landed_at").alias("known_at"))
    return log.select(*schemas.SNAPSHOT_COLUMNS, F.col("update").alias("known_at")).unionByName(landed)


def gameweek_versions(rows: DataFrame, calendar: Calendar) -> DataFrame:
    """Every version of each gameweek-table row, with the time from which and until which it was known.

    ``rows`` are snapshots with ``known_at``.  At any moment the table holds
    each team's newest capture per period among the rows known by then.  Rows
    that became known together are first reduced to the best of them, in map
    tasks.  A running maximum then follows each row of the table through time,
    and a version begins where its points, total or rank change.
    """
    newest = F.struct("update", "total", "event_total", "best_gw", "progress", (-F.col("rank")).alias("low_rank"))
    matched = calendar.match(rows).withColumn("gameweek", F.col("_label"))
    known = matched.where("gameweek IS NOT NULL AND league_entry IS NOT NULL").groupBy(*TEAM_PERIOD, "known_at").agg(F.max(newest).alias("newest"))
    in_time = Window.partitionBy(*TEAM_PERIOD).orderBy("known_at")
    held = known.withColumn("held", F.max("newest").over(in_time))
    shown = held.withColumn("shown", F.struct("held.event_total", "held.total", (-F.col("held.low_rank")).alias("rank")))
    changed = shown.withColumn("before", F.lag("shown").over(in_time)).where(~F.col("shown").eqNullSafe(F.col("before")))
    return changed.select(*TEAM_PERIOD, F.col("known_at").alias("known_from"), F.lead("known_at").over(in_time).alias("known_to"), "shown.*")


def telling_captures(log: DataFrame, calendar: Calendar) -> DataFrame:
    """The log's captures that differ from their team's previous one or are its newest in a period.

    Of several rows of a team at one time the one with the greatest total
    counts, then points and flags, then the least rank and names.  The
    gameweek table built from the result equals that of the whole log.  One
    shuffle by team serves all steps.
    """
    greatest = ["total", "event_total", "best_gw", "progress"]
    least = ["rank", "rank_sort", "last_rank", "entry_name", "player_name"]
    in_time = Window.partitionBy(*TEAM).orderBy("update")
    best_first = in_time.orderBy("update", *map(F.desc_nulls_last, greatest), *map(F.asc_nulls_last, least))
    teams = label_periods(log.where("league_entry IS NOT NULL"), calendar)
    captures = teams.withColumn("_same", F.lag(F.struct("update")).over(best_first).eqNullSafe(F.struct("update"))).where("NOT _same")
    says = F.struct(*greatest, *least)
    compared = captures.withColumns({
        "_news": ~says.eqNullSafe(F.lag(says).over(in_time)),
        "_last": F.col("gameweek").isNotNull() & ~F.lead("gameweek").over(in_time).eqNullSafe(F.col("gameweek")),
    })
    return compared.where("_news OR _last").select(*schemas.SNAPSHOT_COLUMNS)

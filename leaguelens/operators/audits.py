"""Operational audits of the log, the landed feeds and the calendar."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens import schemas
from leaguelens.functions import utc_day
from leaguelens.sources.calendar import Calendar

_MICROS_PER_SECOND = 1_000_000
_LATE_AFTER_MICROS = 3600 * _MICROS_PER_SECOND


def feed_latency(feeds: DataFrame) -> DataFrame:
    """Per league: landed payloads, how many landed over an hour late, the worst delay."""
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    stats = feeds.groupBy("league_id").agg(
        F.count("*").alias("feeds"),
        F.count_if(delay > _LATE_AFTER_MICROS).alias("late"),
        F.max(delay).alias("_max_delay"),
    )
    return stats.select(
        "league_id",
        "feeds",
        "late",
        F.floor(F.col("_max_delay") / F.lit(_MICROS_PER_SECOND)).cast("long").alias("max_delay_seconds"),
    )


def duplicate_deliveries(feeds: DataFrame) -> DataFrame:
    """Polls that landed more than once, with the number of distinct documents among the copies.

    Repeated polls are found on the narrow key columns first; only their
    rows carry payload text into the distinct count.
    """
    repeated = (
        feeds.groupBy("league_id", "fetched_at")
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") > 1)
        .select("league_id", "fetched_at")
    )
    copies = feeds.join(repeated, ["league_id", "fetched_at"], "left_semi")
    return copies.groupBy("league_id", "fetched_at").agg(
        F.count("*").alias("copies"),
        F.count_distinct("payload").alias("payloads"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def late_feeds(feeds: DataFrame, log: DataFrame) -> DataFrame:
    """Landed payloads captured no later than the league's newest log row."""
    marks = log.groupBy("league_id").agg(F.max("update").alias("mark"))
    joined = feeds.join(marks, "league_id", "inner")
    return joined.where(F.date_trunc("second", "fetched_at") <= F.col("mark")).select(
        "league_id", "fetched_at", "landed_at", "mark"
    )


def poll_gaps(log: DataFrame) -> DataFrame:
    """Per league: first and last poll day, days without a poll and the longest run of them.

    The log is first reduced to distinct (league, day) pairs; the gap
    window then runs over at most one row per calendar day of a league.
    """
    days = log.select("league_id", utc_day(F.col("update")).alias("day")).distinct()
    previous = F.lag("day").over(Window.partitionBy("league_id").orderBy("day"))
    gaps = days.withColumn("_gap", F.date_diff(F.col("day"), previous) - 1)
    return gaps.groupBy("league_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        (F.date_diff(F.max("day"), F.min("day")) + 1 - F.count("*")).cast("int").alias("missing_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"),
    )


def _distinct_rows(log: DataFrame) -> DataFrame:
    """Distinct log rows (all columns compared) with their multiplicity ``_copies``."""
    return log.groupBy(*schemas.SNAPSHOT_COLUMNS).agg(F.count("*").alias("_copies"))


def snapshot_replays(log: DataFrame) -> DataFrame:
    """Snapshots holding some team more than once, and whether the repeats are exact copies."""
    per_team = _distinct_rows(log).groupBy("league_id", "update", "league_entry").agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_distinct")
    )
    keyed = F.col("league_entry").isNotNull()
    snapshots = per_team.groupBy("league_id", "update").agg(
        F.sum("_rows").alias("rows"),
        F.count("league_entry").alias("teams"),
        F.sum("_distinct").alias("distinct_rows"),
        F.max(F.when(keyed, F.col("_rows"))).alias("_most"),
        F.bool_and(F.when(keyed, F.col("_distinct") == 1)).alias("exact"),
    )
    return snapshots.where(F.col("_most") > 1).select(
        "league_id", "update", "rows", "teams", "distinct_rows", "exact"
    )


def team_name_history(log: DataFrame) -> DataFrame:
    """Every name each team has carried, with first and last sighting and row count."""
    named = log.where(F.col("league_entry").isNotNull() & F.col("entry_name").isNotNull())
    return named.groupBy("league_id", "league_entry", "entry_name").agg(
        F.min("update").alias("first_seen"),
        F.max("update").alias("last_seen"),
        F.count("*").alias("rows"),
    )


def manager_changes(log: DataFrame) -> DataFrame:
    """Each change of a team's manager name, with the first capture that carries the new one.

    Names are compared exactly.  Rows without a team key or a name neither
    make nor interrupt a change; of several names in one capture the greatest
    counts.
    """
    named = log.where(F.col("league_entry").isNotNull() & F.col("player_name").isNotNull())
    captures = named.groupBy("league_id", "league_entry", "update").agg(F.max("player_name").alias("new_name"))
    before = F.lag("new_name").over(Window.partitionBy("league_id", "league_entry").orderBy("update"))
    changed = captures.withColumn("old_name", before).where("old_name <> new_name")
    return changed.select("league_id", "league_entry", F.col("update").alias("changed_at"), "old_name", "new_name")


def approx_teams_per_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct teams captured per UTC day (HyperLogLog++, mergeable per task)."""
    team = F.when(F.col("league_entry").isNotNull(), F.xxhash64("league_id", "league_entry"))
    return log.groupBy(utc_day(F.col("update")).alias("day")).agg(
        F.approx_count_distinct(team, rsd).alias("teams")
    )


def league_health_report(log: DataFrame, feeds: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per league: stored rows, snapshots, replayed and unnamed rows, feeds and bad feeds."""
    stored = _distinct_rows(log).groupBy("league_id").agg(
        F.sum("_copies").alias("log_rows"),
        F.count_distinct("update").alias("snapshots"),
        F.count("*").alias("_distinct"),
        F.sum(F.when(F.col("entry_name").isNull(), F.col("_copies")).otherwise(0)).alias("unnamed_rows"),
        F.min("update").alias("first_update"),
        F.max("update").alias("last_update"),
    )
    landed = feeds.groupBy("league_id").agg(F.count("*").alias("feed_rows"))
    bad = rejected.groupBy("league_id").agg(F.count("*").alias("bad_feeds"))
    joined = stored.join(landed, "league_id", "full_outer").join(bad, "league_id", "full_outer")
    zero = F.lit(0).cast("long")
    return joined.select(
        "league_id",
        F.coalesce("log_rows", zero).cast("long").alias("log_rows"),
        F.coalesce("snapshots", zero).cast("long").alias("snapshots"),
        F.coalesce(F.col("log_rows") - F.col("_distinct"), zero).cast("long").alias("replayed_rows"),
        F.coalesce("unnamed_rows", zero).cast("long").alias("unnamed_rows"),
        "first_update",
        "last_update",
        F.coalesce("feed_rows", zero).cast("long").alias("feed_rows"),
        F.coalesce("bad_feeds", zero).cast("long").alias("bad_feeds"),
    )


def as_of_standings(log: DataFrame, instant: datetime) -> DataFrame:
    """Each league's standings as captured by its last snapshot at or before ``instant``.

    A team listed several times in that snapshot keeps its row with the
    greatest total, then event_total, then smallest rank_sort, then smallest
    team name (NULL last).
    """
    seen = log.where(F.col("update") <= F.lit(instant))
    last = seen.groupBy("league_id").agg(F.max("update").alias("update"))
    snapshot = seen.join(last, ["league_id", "update"], "left_semi").where(F.col("league_entry").isNotNull())
    first = snapshot.groupBy("league_id", "league_entry").agg(
        F.min(
            F.struct(
                (-F.col("total")).alias("_k1"),
                (-F.col("event_total")).alias("_k2"),
                F.col("rank_sort").alias("_k3"),
                F.col("entry_name").isNull().alias("_k4"),
                F.col("entry_name").alias("_k5"),
                F.col("update"),
                F.col("event_total"),
                F.col("last_rank"),
                F.col("rank"),
                F.col("rank_sort"),
                F.col("total"),
                F.col("entry_name"),
            )
        ).alias("_r")
    )
    return first.select(
        "league_id",
        "league_entry",
        *[
            F.col(f"_r.{c}").alias(c)
            for c in ["update", "event_total", "last_rank", "rank", "rank_sort", "total", "entry_name"]
        ],
    )


def _first_period(instants: DataFrame, calendar: Calendar, name: str) -> DataFrame:
    """Period id of each (league_id, update) under ``calendar``; the first match in array order."""
    matched = calendar.match(instants)
    return matched.groupBy("league_id", "update", "_rows").agg(
        F.min_by("_period_id", "_pos").alias(name)
    )


def calendar_impact(log: DataFrame, latest: Calendar, previous: Calendar) -> DataFrame:
    """Per league, log rows whose period would change between two calendar versions.

    A period depends only on the capture time, so the log is reduced to
    distinct (league, capture time) pairs with row counts before the two
    lookups.
    """
    instants = log.groupBy("league_id", "update").agg(F.count("*").alias("_rows"))
    new = _first_period(instants, latest, "_new")
    old = _first_period(instants, previous, "_old")
    both = new.join(old, ["league_id", "update", "_rows"], "inner")
    moved = F.when(~F.col("_new").eqNullSafe(F.col("_old")), F.col("_rows")).otherwise(0)
    return both.groupBy("league_id").agg(F.sum(moved).cast("long").alias("rows_moved"))

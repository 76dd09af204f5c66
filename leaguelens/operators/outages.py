"""Outages of the poller: how many leagues were overdue at the same moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leaguelens.functions import utc_day

#: Runs are daily; a league is overdue this long after its last snapshot.
OVERDUE_AFTER = "INTERVAL 36 HOURS"


def poller_outages(log: DataFrame) -> DataFrame:
    """Per UTC day of the log, the most leagues overdue at one instant, and when that was first so.

    A league is overdue from 36 hours after a snapshot until its next one, or
    until the log ends.  Every such spell adds one where it starts and takes
    one away where it ends, and the running sum of these steps is the number
    of leagues overdue.  The sum is taken within minutes, then over a day's
    minutes, then over days, so that no window holds more than the instants of
    one minute, however many leagues a day has.
    """
    dated = log.where("league_id IS NOT NULL AND update IS NOT NULL").select("league_id", "update")
    following = F.lead("update").over(Window.partitionBy("league_id").orderBy("update"))
    spells = dated.distinct().select(
        (F.col("update") + F.expr(OVERDUE_AFTER)).alias("start"),
        F.coalesce(following, dated.agg(F.max("update")).scalar()).alias("end"),
    )
    step = lambda at, size: F.struct(F.col(at).alias("at"), F.lit(size).alias("step"))
    steps = spells.where(F.col("start") < F.col("end")).select(F.inline(F.array(step("start", 1), step("end", -1))))

    span = dated.agg(utc_day(F.min("update")).alias("first"), utc_day(F.max("update")).alias("last")).where("first IS NOT NULL")
    midnights = span.select(F.explode(F.sequence("first", "last")).alias("at")).select(F.col("at").cast("timestamp"), F.lit(0).alias("step"))
    instants = steps.unionByName(midnights).groupBy("at").agg(F.sum("step").alias("step"))
    instants = instants.withColumns({"height": F.col("step"), "earliness": -F.unix_micros("at")})
    minutes = _peaks(instants, F.date_trunc("minute", "at"), "at", "minute")
    days = _peaks(minutes, utc_day(F.col("minute")), "minute", "day")

    first_seen = dated.groupBy("league_id").agg(utc_day(F.min("update")).alias("day")).groupBy("day").agg(F.count("*").alias("new"))
    by_day = Window.orderBy("day")
    overdue = _sum_before(by_day) + F.col("height")
    return days.join(first_seen, "day", "left").select(
        "day",
        F.sum(F.coalesce("new", F.lit(0))).over(by_day).alias("known_leagues"),
        overdue.alias("overdue_leagues"),
        F.when(overdue > 0, F.timestamp_micros(-F.col("earliness"))).alias("peak_from"),
    )


def _sum_before(order: WindowSpec) -> Column:
    """Sum of the steps in earlier rows."""
    return F.coalesce(F.sum("step").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _peaks(rows: DataFrame, unit: Column, order: str, name: str) -> DataFrame:
    """Per unit of time, its total step and the first greatest height, counted from the unit's start."""
    placed = rows.withColumn(name, unit)
    heights = placed.withColumn("height", _sum_before(Window.partitionBy(name).orderBy(order)) + F.col("height"))
    peaks = heights.groupBy(name).agg(F.sum("step").alias("step"), F.max(F.struct("height", "earliness")).alias("peak"))
    return peaks.select(name, "step", "peak.*")

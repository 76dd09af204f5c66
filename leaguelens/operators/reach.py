"""How many different teams were captured in any range of days, from stored daily sketches.

Daily counts cannot be added up, since most teams are captured every day.
Sketches can be merged: each day is sketched once, when its rows arrive, and a
question about any range then reads a few kilobytes a day instead of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.functions import utc_day
from leaguelens.session import path_exists
from leaguelens.sources.log_parts import read_parts, uncovered_parts
from leaguelens.sources.tables import covered_parts, store_covered_parts

SKETCHES = "day DATE, teams BINARY"
#: A sketch has 2**14 registers: a standard error below one percent, and at most 16 KB a day.
LOG_REGISTERS = 14


def team_sketches(log: DataFrame) -> DataFrame:
    """One sketch of the teams captured on each UTC day; rows without a team or a time count nothing."""
    team = F.xxhash64("league_id", "league_entry")
    rows = log.where("league_entry IS NOT NULL AND update IS NOT NULL")
    return rows.groupBy(utc_day(F.col("update")).alias("day")).agg(F.hll_sketch_agg(team, LOG_REGISTERS).alias("teams"))


def update_team_sketches(spark: SparkSession, log_path: str, sketch_path: str) -> int:
    """Sketch the parts of the stored log that have none yet; return how many there were.

    A day that receives rows again gets another sketch beside its first.
    Merging a sketch twice changes nothing, so a run that ends before it
    records what it covered is simply repeated.
    """
    parts, keys = uncovered_parts(spark, log_path, covered_parts(spark, sketch_path)[0] or set())
    if parts:
        team_sketches(read_parts(spark, parts)).write.mode("append").parquet(sketch_path)
        store_covered_parts(spark, keys, sketch_path, whole=True)
    return len(parts)


def read_team_sketches(spark: SparkSession, sketch_path: str) -> DataFrame:
    """The stored sketches; none if nothing was sketched yet."""
    if not path_exists(spark, sketch_path):
        return spark.createDataFrame([], SKETCHES)
    return spark.read.schema(SKETCHES).parquet(sketch_path)


def distinct_teams(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``teams``, the approximate number of different teams, to each distinct row of ``ranges``.

    A range holds the days from ``first_day`` to ``last_day``, both included.
    One that ends before it begins, has a NULL end or no captures has 0 teams.
    """
    names = ranges.columns
    ordered = F.when(F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day"))
    days = ranges.distinct().select("*", F.explode_outer(ordered).alias("_day"))
    merged = sketches.groupBy(F.col("day").alias("_day")).agg(F.hll_union_agg("teams").alias("_teams"))
    return days.join(merged, "_day", "left").groupBy(*names).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_teams")), F.lit(0)).alias("teams")
    )


def calendar_ranges(sketches: DataFrame) -> DataFrame:
    """``period, first_day, last_day`` of each week (from Monday) and month with captures, and of the whole time."""
    days = sketches.select("day").distinct()
    last = {"week": F.date_add("first_day", 6), "month": F.last_day("first_day")}
    parts = [
        days.select(F.lit(period).alias("period"), F.trunc("day", period).alias("first_day")).distinct().withColumn("last_day", end)
        for period, end in last.items()
    ]
    whole = days.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")).where("first_day IS NOT NULL")
    return parts[0].unionByName(parts[1]).unionByName(whole.withColumn("period", F.lit("all")))

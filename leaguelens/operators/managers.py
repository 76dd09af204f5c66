"""Managers across leagues: who plays in several, and how strong each is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.session import new_workspace

#: Forms that may differ from another in more than two places are at least this long.
LONG_FORM = 27
#: Length of the pieces by which long forms are found.
PIECE = 7


def named(log: DataFrame) -> DataFrame:
    """Rows with a manager's name."""
    return log.where(F.trim("player_name") != "")


def shared_managers(log: DataFrame) -> DataFrame:
    """Pairs of equal or nearly equal manager names that together occur in several leagues.

    Names are compared in lower case and without extra blanks; one edit is
    allowed for every full ten characters of the longer one.  ``distance`` is
    the number of edits, ``leagues`` the number of leagues of either name.  A
    name in several leagues pairs with itself.
    """
    of_league = named(log).where("league_id IS NOT NULL").select(F.col("player_name").alias("name"), "league_id").distinct()
    form = F.trim(F.regexp_replace(F.lower("name"), " +", " "))
    names = of_league.groupBy("name").agg(F.count("*").alias("leagues")).withColumn("form", form)
    near = close_forms(names.select("form").distinct())

    a, b = (names.select(*[F.col(c).alias(f"{c}_{side}") for c in names.columns]) for side in "ab")
    equal = a.join(b, F.col("form_a") == F.col("form_b")).where("name_a <= name_b").withColumn("distance", F.lit(0))
    other = near.join(a, "form_a").join(b, "form_b")
    pairs = equal.unionByName(other.select(equal.columns))

    # Leagues of both names are looked up from the name with fewer.
    fewer = F.col("leagues_a") <= F.col("leagues_b")
    pairs = pairs.select(
        F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"), "distance",
        F.when(fewer, F.col("name_a")).otherwise(F.col("name_b")).alias("name"),
        F.when(fewer, F.col("name_b")).otherwise(F.col("name_a")).alias("other"),
        (F.col("leagues_a") + F.col("leagues_b")).alias("both"),
    )
    others = of_league.select(F.col("name").alias("other"), "league_id", F.lit(1).alias("shared"))
    counted = pairs.join(of_league, "name").join(others, ["other", "league_id"], "left").groupBy("name_a", "name_b", "distance", "both")
    leagues = counted.agg(F.count("shared").alias("shared")).withColumn("leagues", F.col("both") - F.col("shared"))
    return leagues.where("leagues > 1").select("name_a", "name_b", "distance", "leagues")


def close_forms(forms: DataFrame) -> DataFrame:
    """``form_a, form_b, distance`` of different forms with at most one edit for every ten characters.

    Forms at most two edits apart become equal when up to two characters are
    left out of each, so they are joined on what such omissions leave.  With
    more edits allowed, the longer form has more separate pieces than there are edits.
    One of them stands unchanged in the shorter form, shifted by no more places than edits.
    """
    sized = forms.withColumn("size", F.length("form"))
    once = _omissions(F.col("form"))
    twice = F.flatten(F.transform(once, _omissions))
    left = F.when(F.col("size") < 9, F.array("form")).when(F.col("size") < 18, F.array_append(once, F.col("form")))
    keys = sized.where("size < 30").select("form", F.explode(F.array_distinct(left.otherwise(F.concat(F.array("form"), once, twice)))).alias("key"))
    short = _sides(keys, keys, ["key"]).where("form_a < form_b").select("form_a", "form_b")

    long = sized.where(F.col("size") >= LONG_FORM)
    place = lambda last: F.explode(F.sequence(F.lit(0), last)).alias("place")
    piece = F.col("form").substr(F.col("place") + 1, F.lit(PIECE))
    edits = F.floor(F.col("size") / 10).cast("int")
    pieces = long.where("size >= 30").select("form", "size", place(edits)).withColumn("place", F.col("place") * PIECE).withColumn("key", piece)
    grams = long.select("form", "size", place(F.col("size") - PIECE)).withColumn("key", piece)
    allowed = F.floor(F.col("size_a") / 10)
    found = _sides(pieces, grams, ["key"]).where(
        (F.col("form_a") != F.col("form_b")) & F.col("size_b").between(F.col("size_a") - allowed, F.col("size_a"))
        & (F.abs(F.col("place_a") - F.col("place_b")) <= allowed)
    )
    pairs = short.unionByName(found.select(F.least("form_a", "form_b").alias("form_a"), F.greatest("form_a", "form_b").alias("form_b"))).distinct()
    longer = F.greatest(F.length("form_a"), F.length("form_b"))
    return pairs.withColumn("distance", F.levenshtein("form_a", "form_b")).where(F.col("distance") <= F.floor(longer / 10))


def _omissions(text: Column) -> Column:
    """The texts that are left when one character is taken out."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda k: F.concat(text.substr(F.lit(1), k - 1), text.substr(k + 1, F.length(text))))


def _sides(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Join on equal columns, the others named after their side."""
    a = left.select(*on, *[F.col(c).alias(f"{c}_a") for c in left.columns if c not in on])
    return a.join(right.select(*on, *[F.col(c).alias(f"{c}_b") for c in right.columns if c not in on]), on)


def manager_strength(table: DataFrame, shrink: float = 10.0, precision: float = 1e-10) -> DataFrame:
    """Each manager's points in a typical round, allowing for the level of the leagues and rounds played.

    A row's points are the level of its league and gameweek plus the manager's
    strength.  Levels and strengths make the squared errors, plus ``shrink``
    times the squared strengths, least.  Levels follow from strengths, and the
    strengths solve a linear system by conjugate gradients: each step is two
    aggregations over the members of leagues, and only its sums reach the
    driver.  Gameweeks of a league with the same members are one group with a
    weight, which makes the members' table many times smaller than ``table``.
    Tables are merged in sorted order, as a broadcast in every step would pass
    all managers through the driver each time.
    The search ends when the remaining error has fallen by ``precision``.
    """
    spark = table.sparkSession
    played = named(table).where("event_total IS NOT NULL")
    rows = played.select("league_id", "gameweek", F.col("player_name").alias("manager"), F.col("event_total").cast("double").alias("points"))
    folder = new_workspace(spark, "strength")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def merged(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
        return left.join(right.hint("merge"), on)

    level = ["league_id", "gameweek"]
    teams = stored(rows.groupBy(*level, "manager").agg(F.sum("points").alias("points"), F.count("*").alias("teams")), "teams")
    member = [F.xxhash64(F.lit(seed), "manager", "teams") for seed in (1, 2)]
    levels = teams.groupBy(*level).agg(
        F.sum("points").alias("total"), F.sum("teams").alias("size"), *[F.bit_xor(h).alias(f"set_{k}") for k, h in enumerate(member)]
    )
    same = ["league_id", "size", "set_0", "set_1"]
    groups = levels.groupBy(*same).agg(F.count("*").alias("weight"), F.min("gameweek").alias("gameweek"))
    members = stored(merged(teams, groups, level).select(*same, "manager", "teams", (F.col("weight") / F.col("size")).alias("weight")), "members")

    above = F.col("points") - F.col("teams") * F.col("total") / F.col("size")
    start = merged(teams, levels, level).groupBy("manager").agg(
        F.sum(above).alias("residual"), F.sum("teams").alias("rounds"), F.count_distinct("league_id").alias("leagues")
    )
    scale = F.col("rounds") + F.lit(shrink)
    state = stored(start.withColumns({"strength": F.lit(0.0), "direction": F.col("residual") / scale}), "start")
    mean, first, number = teams.agg(F.sum("points") / F.sum("teams")).first()[0], None, 0
    while True:
        sums = merged(members, state.select("manager", "direction"), "manager").groupBy(*same).agg(F.sum(F.col("teams") * F.col("direction")).alias("sum"))
        taken = merged(members, sums, same).groupBy("manager").agg(F.sum(F.col("teams") * F.col("weight") * F.col("sum")).alias("taken"))
        step = stored(merged(state, taken, "manager").withColumn("image", scale * F.col("direction") - F.col("taken")).drop("taken"), f"step-{number}")
        product = lambda a, b: F.sum(F.col(a) * F.col(b) / scale)
        left, cross, squares, along = step.agg(
            product("residual", "residual"), product("residual", "image"), product("image", "image"), F.sum(F.col("direction") * F.col("image"))
        ).first()
        first = left if first is None else first
        if not left or left <= first * precision**2:
            break
        length = left / along
        turn = max(0.0, left - 2 * length * cross + length**2 * squares) / left
        residual = F.col("residual") - F.lit(length) * F.col("image")
        state = step.select(
            "manager", "rounds", "leagues", residual.alias("residual"), (F.col("strength") + F.lit(length) * F.col("direction")).alias("strength"),
            (residual / scale + F.lit(turn) * F.col("direction")).alias("direction"),
        )
        number += 1
    return state.select(F.col("manager").alias("player_name"), "leagues", "rounds", (F.col("strength") + F.lit(mean)).alias("typical_points"))

"""The season leaderboard, kept current from changed gameweeks only.

The leaderboard counts flags over all gameweeks.  When a refresh replaces some
of them, their old rows are counted and taken out of the stored counts, and
their new rows are added; no other gameweek is read.

Each update writes a new version and, as its last step, a commit file that
also names the state of the gameweek table it counts.  If the table is found
in any other state, because an update was interrupted or the table was
rebuilt, it is counted anew as a whole.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.operators.reports import leaderboard, team_counts
from leaguelens.plans.jobs import RefreshResult, refresh_gameweeks
from leaguelens.sources.calendar import Calendar
from leaguelens.sources.log_parts import read_text, write_text
from leaguelens.sources.tables import partition_values, read_gameweek_table

TEAM = ["league_id", "league_entry"]
COUNTS = ["total_green", "total_red", "best_points", "gameweeks"]
#: Each name with the capture time of the row that it comes from.
NAMES = {"entry_name": "entry_named_at", "player_name": "player_named_at"}


def exchanged(stored: DataFrame, taken: DataFrame, added: DataFrame) -> DataFrame:
    """Team counts after rows were taken out and others added, all three as :func:`team_counts` gives them.

    Counts can be subtracted, newest names cannot.  ``names_lost`` marks teams
    whose name came from a row taken out while no added row is as new: it may
    now come from any other gameweek.  Teams without any row left are gone.
    """
    def side(rows: DataFrame, name: str, sign: int) -> DataFrame:
        newest = [F.struct(at, column).alias(f"{column}_{name}") for column, at in NAMES.items()]
        return rows.select(*TEAM, *((F.col(c) * sign).alias(c) for c in COUNTS), *newest)

    sides = [side(stored, "stored", 1), side(taken, "taken", -1), side(added, "added", 1)]
    rows = sides[0].unionByName(sides[1], True).unionByName(sides[2], True)
    newest = [f"{column}_{name}" for column in NAMES for name in ("stored", "taken", "added")]
    teams = rows.groupBy(*TEAM).agg(*(F.sum(c).alias(c) for c in COUNTS), *(F.max(c).alias(c) for c in newest))
    lost = F.lit(False)
    out = []
    for column, at in NAMES.items():
        before, after = F.col(f"{column}_stored"), F.col(f"{column}_added")
        source_taken = F.coalesce(before[at] == F.col(f"{column}_taken")[at], F.lit(False))
        lost = lost | (source_taken & F.coalesce(after[at] < before[at], F.lit(True)))
        name = F.greatest(F.when(~source_taken, before), after)
        out += [name[column].alias(column), name[at].alias(at)]
    return teams.where("gameweeks > 0").select(*TEAM, *COUNTS, *out, lost.alias("names_lost"))


class StoredLeaderboard:
    """Team counts over a stored gameweek table, kept in a folder of their own."""

    def __init__(self, spark: SparkSession, path: str, table_path: str):
        self.spark = spark
        self.path = path
        self.table_path = table_path

    def report(self) -> DataFrame:
        """The leaderboard as of the last update, with the columns and order of ``team_summary``."""
        return leaderboard(self._counts(self._committed()))

    @contextmanager
    def exchange(self, gameweeks: list[str]) -> Iterator[None]:
        """Count the rows of ``gameweeks`` before and after the enclosed code replaces them."""
        commit = self._committed()
        if commit is None or commit["table"] != self._table_state():
            yield
            return
        folder = self._new_version()
        # The old rows' files are about to be replaced, so what they count is stored first.
        self._table_counts(gameweeks).write.parquet(f"{folder}/taken")
        yield
        taken = self.spark.read.parquet(f"{folder}/taken")
        exchanged(self._counts(commit), taken, self._table_counts(gameweeks)).write.parquet(f"{folder}/teams")
        teams = self.spark.read.parquet(f"{folder}/teams")
        if teams.where("names_lost").isEmpty():
            self._commit(folder, "teams")
            return
        renamed = self._table().join(teams.where("names_lost").select(*TEAM), TEAM, "left_semi")
        names = team_counts(renamed).select(*TEAM, F.struct(*NAMES, *NAMES.values()).alias("found"))
        columns = [F.when(F.col("names_lost"), F.col("found")[c]).otherwise(F.col(c)).alias(c) for c in (*NAMES, *NAMES.values())]
        teams.join(names, TEAM, "left").select(*TEAM, *COUNTS, *columns).write.parquet(f"{folder}/named")
        self._commit(folder, "named")

    def settle(self) -> None:
        """Count the whole table, unless the stored counts are those of its present state."""
        commit = self._committed()
        if commit is None or commit["table"] != self._table_state():
            folder = self._new_version()
            team_counts(self._table()).write.parquet(f"{folder}/teams")
            self._commit(folder, "teams")

    def _table(self) -> DataFrame:
        return read_gameweek_table(self.spark, self.table_path)

    def _table_counts(self, gameweeks: list[str]) -> DataFrame:
        return team_counts(self._table().where(F.col("gameweek").isin(*gameweeks)))

    def _table_state(self) -> str:
        """Changes with every write to the table, since each gives its files new names."""
        return hashlib.sha256("\n".join(sorted(self._table().inputFiles())).encode()).hexdigest()

    def _versions(self) -> list[str]:
        return sorted(partition_values(self.spark, self.path, "version"))

    def _new_version(self) -> str:
        """A folder whose number no version had, also none that was interrupted."""
        return f"{self.path}/version={int(max(self._versions(), default='0')) + 1:09d}"

    def _commit(self, folder: str, counts: str) -> None:
        write_text(self.spark, f"{folder}/commit.json", json.dumps({"counts": f"{folder}/{counts}", "table": self._table_state()}))

    def _committed(self) -> dict | None:
        for version in reversed(self._versions()):
            if text := read_text(self.spark, f"{self.path}/version={version}/commit.json"):
                return json.loads(text)
        return None

    def _counts(self, commit: dict | None) -> DataFrame:
        if commit is None:
            return team_counts(self._table().limit(0))
        return self.spark.read.parquet(commit["counts"])


def refresh_with_leaderboard(
    spark: SparkSession, log_path: str, table_path: str, leaderboard_path: str, calendar: Calendar, new_rows: DataFrame | None = None
) -> RefreshResult:
    """Refresh the stored gameweek table and its leaderboard together; the first run builds the leaderboard."""
    board = StoredLeaderboard(spark, leaderboard_path, table_path)
    result = refresh_gameweeks(spark, log_path, table_path, calendar, new_rows, replacing=board.exchange)
    board.settle()
    return result

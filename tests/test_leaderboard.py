"""The stored leaderboard equals the report over the whole gameweek table after every refresh."""

from __future__ import annotations

import random

import pytest

from leaguelens.operators.reports import team_summary
from leaguelens.plans.jobs import rebuild_from_log
from leaguelens.plans.leaderboard import StoredLeaderboard, refresh_with_leaderboard
from leaguelens.session import new_workspace
from leaguelens.sources import tables
from leaguelens.sources.calendar import Calendar
from tests.builders import THREE_ROUNDS, calendar_feeds, log_row, log_rows, utc


def calendar_of(spark, rounds):
    return Calendar.latest(calendar_feeds(spark, [(utc(2025, 7, 1), rounds)])).require_valid()


class Season:
    """A stored log, gameweek table and leaderboard of invented leagues."""

    def __init__(self, spark, rounds=THREE_ROUNDS):
        self.spark = spark
        self.calendar = calendar_of(spark, rounds)
        root = new_workspace(spark, "leaderboard")
        self.log, self.table, self.path = f"{root}/log", f"{root}/table", f"{root}/board"
        self.board = StoredLeaderboard(spark, self.path, self.table)

    def append(self, rows):
        tables.append_to_log(self.spark, log_rows(self.spark, rows), self.log)

    def refresh(self):
        refresh_with_leaderboard(self.spark, self.log, self.table, self.path, self.calendar)

    def commits(self):
        """For each version whether it was counted from changes (True) or from the whole table."""
        versions = sorted(tables.partition_values(self.spark, self.path, "version"))
        return [tables.path_exists(self.spark, f"{self.path}/version={v}/taken") for v in versions]

    def check(self):
        expected = team_summary(tables.read_gameweek_table(self.spark, self.table))
        assert self.board.report().columns == expected.columns
        assert sorted(self.board.report().collect()) == sorted(expected.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_the_report_after_each_refresh(spark, seed):
    rng = random.Random(seed)
    season = Season(spark)
    for step in range(4):
        # Late captures are among them, and captures without names.
        season.append([
            log_row(
                rng.randint(1, 2), rng.randint(1, 4), utc(2025, 8, rng.randint(14, 31), rng.randint(0, 23), step, k),
                name=rng.choice([f"Name {step}", "Other"]), best=rng.choice(["best", ""]),
                progress=rng.choice(["green", "red", ""]),
            ) | ({"player_name": None, "entry_name": None} if rng.random() < 0.3 else {})
            for k in range(12)
        ])
        season.refresh()
        season.check()
    assert season.commits() == [False, True, True, True]


def test_a_name_taken_out_comes_back_from_another_gameweek(spark):
    season = Season(spark)
    season.append([log_row(1, 1, utc(2025, 8, 16), name="First"), log_row(1, 1, utc(2025, 8, 23), name="Second", progress="green")])
    season.refresh()
    season.append([log_row(1, 1, utc(2025, 8, 24), name=None, progress="red")])
    season.refresh()
    season.check()
    (team,) = season.board.report().collect()
    assert (team.entry_name, team.player_name, team.total_green, team.total_red) == ("First", "First Last", 0, 1)


def test_a_moved_deadline_moves_counts(spark):
    season = Season(spark)
    season.append([log_row(1, t, utc(2025, 8, d), progress="green") for t, d in [(1, 16), (1, 23), (2, 23), (2, 31)]])
    season.refresh()
    moved = [(1, "2025-08-15T17:30:00Z"), (2, "2025-08-24T17:30:00Z"), (3, "2025-08-30T10:00:00Z")]
    season.calendar = calendar_of(spark, moved)
    season.refresh()
    season.check()


def test_counts_anew_after_a_rebuild_or_an_interrupted_update(spark):
    season = Season(spark)
    season.append([log_row(1, 1, utc(2025, 8, 16), progress="green")])
    season.refresh()
    season.append([log_row(1, 1, utc(2025, 8, 17), progress="red")])
    rebuild_from_log(spark, season.log, season.calendar, season.table)
    season.refresh()
    season.check()

    season.append([log_row(1, 2, utc(2025, 8, 18), progress="red")])
    with pytest.raises(RuntimeError, match="lost"), season.board.exchange(["GW1"]):
        rebuild_from_log(spark, season.log, season.calendar, season.table)
        raise RuntimeError("lost")
    season.refresh()
    season.check()


def test_nothing_stored_yet(spark):
    season = Season(spark)
    assert season.board.report().collect() == []
    tables.ensure_log(spark, season.log)
    season.refresh()
    season.check()

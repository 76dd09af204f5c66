"""Title chances, fixture luck, thinned logs and silence alerts on small invented leagues."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from leaguelens import queries
from leaguelens.operators.gameweeks import gameweek_table
from leaguelens.operators.outlooks import title_chances
from leaguelens.plans import jobs
from leaguelens.reference_sql import load
from leaguelens.session import new_workspace
from leaguelens.sources import tables
from leaguelens.sources.calendar import Calendar
from leaguelens.streaming.silence import SilenceWatch, silent_leagues
from tests.builders import THREE_ROUNDS, calendar_feeds, entry, feeds, log_row, log_rows, payload, standing, utc
from tests.compare import diff, duckdb_connection


@pytest.mark.parametrize("left", [0, 1, 3])
def test_title_chances_equal_all_outcomes(spark, left):
    scores = {1: [5, -3], 2: [0, 8], 3: [4, 4], 4: [None, 2]}
    totals = {1: 10, 2: 8, 3: 8, 4: 10}
    rows = [log_row(1, t, utc(2025, 8, 20), points=p, total=totals[t]) | {"gameweek": f"GW{r}"} for t, ps in scores.items() for r, p in enumerate(ps, 1)]
    # A team that left after the first round, one without a total, and a league with one team.
    rows += [log_row(1, 9, utc(2025, 8, 20), total=99) | {"gameweek": "GW1"}, log_row(1, 8, utc(2025, 8, 20), total=None) | {"gameweek": "GW2"}]
    rows += [log_row(2, 1, utc(2025, 8, 20), points=None, total=3) | {"gameweek": "GW2"}]
    table = _table(spark, rows)
    got = {(r.league_id, r.league_entry): r for r in title_chances(table, range(1, 3 + left)).collect()}
    drawn = {t: [p for p in ps if p is not None] * (3 - len([p for p in ps if p is not None])) for t, ps in scores.items()}
    wins, outcomes = Counter(), 0
    for draws in product(*(product(drawn[t], repeat=left) for t in totals)):
        ends = {t: totals[t] + sum(d) for t, d in zip(totals, draws, strict=True)}
        outcomes += 1
        wins.update(t for t in ends if ends[t] == max(ends.values()))
    assert set(got) == {(1, t) for t in (*totals, 8)} | {(2, 1)}
    for t in totals:
        assert got[1, t].title_chance == pytest.approx(wins[t] / outcomes)
        assert got[1, t].expected_total == pytest.approx(totals[t] + left * sum(drawn[t]) / len(drawn[t]))
    assert got[1, 8].title_chance is None and got[2, 1].title_chance == 1 and got[2, 1].rounds_left == left


def _table(spark, rows):
    columns = [*log_rows(spark, []).columns, "gameweek"]
    schema = log_rows(spark, []).schema.add("gameweek", "string")
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], schema)


def test_fixture_luck_matches_reference_sql(spark, data_dir):
    base = str(data_dir / "odd")
    luck = queries.fixture_luck(spark, base).withColumns({c: F.round(c, 9) for c in ("played_share", "all_play_share")})
    assert (problem := diff(luck, duckdb_connection(base), load("fixture_luck"))) is None, problem


def test_thinned_log_keeps_the_gameweek_table(spark):
    calendar = Calendar.latest(calendar_feeds(spark, [(utc(2025, 7, 1), THREE_ROUNDS)]))
    log = f"{new_workspace(spark, 'thin')}/log"
    points = {10: 0, 11: 0, 16: 5, 17: 5, 18: 5, 21: 5, 23: 5, 24: 9, 25: 9}
    rows = [log_row(1, 5, utc(2025, 8, day), points=p) for day, p in points.items()]
    tables.append_to_log(spark, log_rows(spark, [*rows, rows[2], log_row(1, None, utc(2025, 8, 26))]), log)
    before = gameweek_table(tables.read_log(spark, log), calendar).collect()
    for _ in range(2):
        jobs.thin_log(spark, log, calendar)
        kept = tables.read_log(spark, log)
        assert sorted(r.d for r in kept.select(F.day("update").alias("d")).collect()) == [10, 16, 21, 24, 25]
    assert sorted(map(str, gameweek_table(kept, calendar).collect())) == sorted(map(str, before))


def test_silences_open_and_close(spark):
    good, bad = payload([standing(1, 5, 1, 5)], [entry(1)]), payload([], [])
    watch = SilenceWatch(spark, f"{new_workspace(spark, 'silence')}/alerts")
    watch.start_from(log_rows(spark, [log_row(3, 1, utc(2025, 9, 1)), log_row(4, 1, utc(2025, 9, 9))]))
    landed = [[(1, 2, good), (2, 2, good)], [(1, 4, good), (2, 5, bad)], [(2, 9, good), (1, 6, good)]]

    def run(number):
        watch(feeds(spark, [(league, utc(2025, 9, day), utc(2025, 9, day), text) for league, day, text in landed[number]]), number)
        alerts = silent_leagues(spark, watch.path).collect()
        assert all((a.alert_at - a.silent_since).days == 2 for a in alerts)
        return {(a.league_id, a.silent_since.day, a.heard_again and a.heard_again.day) for a in alerts}

    assert run(0) == set()
    # The second league's payload of the fifth has no standings, but it tells the time.
    assert run(1) == run(1) == {(2, 2, None), (3, 1, None)}
    assert run(2) == run(2) == {(2, 2, 9), (3, 1, None), (1, 6, None)}

"""Distinct teams over ranges of days, from sketches stored day by day."""

from __future__ import annotations

from datetime import date

from leaguelens.operators import reach
from leaguelens.session import new_workspace
from leaguelens.sources import tables
from leaguelens.sources.log_parts import merge_log
from tests.builders import log_row, log_rows, utc

RANGES = "name STRING, first_day DATE, last_day DATE"


def test_ranges_over_a_log_sketched_in_parts(spark):
    root = new_workspace(spark, "reach")
    log, sketches = f"{root}/log", f"{root}/sketches"
    tables.ensure_log(spark, log)
    assert reach.update_team_sketches(spark, log, sketches) == 0
    assert reach.read_team_sketches(spark, sketches).collect() == []
    # Teams 0 to 9 on the 1st, 5 to 14 on the 2nd; team 1 of another league is another team.
    first = [log_row(1, t, utc(2025, 9, 1, 8)) for t in range(10)] + [log_row(1, None, utc(2025, 9, 4))]
    tables.append_to_log(spark, log_rows(spark, first), log)
    assert reach.update_team_sketches(spark, log, sketches) == 2
    second = [log_row(1, t, utc(2025, 9, 2, 8)) for t in range(5, 15)] + [log_row(2, 1, utc(2025, 9, 1, 23, 59))]
    tables.append_to_log(spark, log_rows(spark, second), log)
    assert reach.update_team_sketches(spark, log, sketches) == 2
    merge_log(spark, log)
    assert reach.update_team_sketches(spark, log, sketches) == 0

    day = lambda d: date(2025, 9, d)
    asked = [("one", day(1), day(1)), ("both", day(1), day(2)), ("both", day(1), day(2)), ("later", day(3), day(9)),
             ("backwards", day(2), day(1)), ("open", day(1), None)]
    got = reach.distinct_teams(reach.read_team_sketches(spark, sketches), spark.createDataFrame(asked, RANGES))
    assert {r.name: r.teams for r in got.collect()} == {"one": 11, "both": 16, "later": 0, "backwards": 0, "open": 0}
    assert got.count() == 5


def test_weeks_months_and_all_days_close_to_exact_counts(spark, data_dir):
    log = tables.read_input(spark, str(data_dir / "sf0.01"), "standings_log")
    sketches = reach.team_sketches(log)
    got = reach.distinct_teams(sketches, reach.calendar_ranges(sketches)).collect()
    seen = {(r[0], r[1], r[2]) for r in log.where("league_entry IS NOT NULL").selectExpr("league_id", "league_entry", "to_date(update)").distinct().collect()}
    days = {d for *_, d in seen}
    assert {(r.first_day, r.last_day) for r in got if r.period == "all"} == {(min(days), max(days))}
    assert {r.first_day for r in got if r.period == "month"} == {d.replace(day=1) for d in days}
    assert {r.first_day.weekday() for r in got if r.period == "week"} == {0}
    for r in got:
        exact = len({(league, team) for league, team, d in seen if r.first_day <= d <= r.last_day})
        assert abs(r.teams - exact) <= 0.03 * exact, r

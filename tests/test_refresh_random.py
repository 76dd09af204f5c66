"""Randomised logs: any split into stored and new rows refreshes to the full rebuild."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leaguelens.operators import gameweeks
from leaguelens.plans import jobs
from leaguelens.session import new_workspace
from leaguelens.sources import tables
from leaguelens.sources.calendar import Calendar
from tests.builders import THREE_ROUNDS, calendar_feeds, log_row, log_rows, utc
from tests.compare import spark_rows

SEASON_START = utc(2025, 8, 14)

row = st.tuples(
    st.integers(1, 2),  # league
    st.one_of(st.none(), st.integers(1, 3)),  # team, sometimes missing
    st.integers(0, 22 * 24),  # hours after the season start
    st.integers(0, 9),  # points
    st.integers(1, 3),  # rank
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=25), split_hours=st.integers(0, 22 * 24), replay=st.booleans())
def test_refresh_after_any_split_equals_rebuild(spark, rows, split_hours, replay):
    calendar = Calendar.latest(calendar_feeds(spark, [(utc(2025, 7, 1), THREE_ROUNDS)])).require_valid()
    records = [
        log_row(league, team, SEASON_START + timedelta(hours=h), points=p, total=p * 3, rank=r)
        for league, team, h, p, r in rows
    ]
    if replay:
        records += records[-3:]
    split = SEASON_START + timedelta(hours=split_hours)
    root = new_workspace(spark, "random-refresh")
    log_path, table_path = f"{root}/log", f"{root}/table"
    full = log_rows(spark, records)
    tables.append_to_log(spark, full, log_path, "seed")
    early = log_rows(spark, [r for r in records if r["update"] < split])
    jobs.rebuild_gameweeks(early, calendar, table_path)
    jobs.refresh_gameweeks(spark, log_path, table_path, calendar)
    refreshed = Counter(spark_rows(tables.read_gameweek_table(spark, table_path)))
    assert refreshed == Counter(spark_rows(gameweeks.gameweek_table(full, calendar)))

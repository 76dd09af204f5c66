"""Approximate queries stay within their stated error against brute force."""

from __future__ import annotations

import math

import pytest

from leaguelens import queries
from tests.compare import duckdb_connection


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_teams_per_day_within_five_percent(spark, data_dir, scale):
    base = str(data_dir / scale)
    got = {r.day: r.teams for r in queries.approx_teams_per_day(spark, base).collect()}
    exact = dict(
        duckdb_connection(base)
        .execute(
            "SELECT CAST(timezone('UTC', update) AS DATE) AS day, "
            "count(DISTINCT CASE WHEN league_entry IS NOT NULL THEN (league_id, league_entry) END) "
            "FROM standings_log GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for day, e in exact.items():
        assert abs(got[day] - e) <= 0.05 * e, (day, got[day], e)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_points_percentiles_within_rank_tolerance(spark, data_dir, scale):
    base = str(data_dir / scale)
    got = queries.gameweek_points_percentiles(spark, base).collect()
    values = {}
    for r in queries.rebuild_gameweeks(spark, base).select("gameweek", "event_total").collect():
        values.setdefault(r.gameweek, []).append(r.event_total)
    assert {r.gameweek for r in got} == set(values)
    for r in got:
        points = sorted(values[r.gameweek])
        n = len(points)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(points) if x == v]
            target = math.ceil(q * n)
            assert positions, (r.gameweek, q, v)
            assert min(abs(p - target) for p in positions) <= math.ceil(0.01 * n), (r.gameweek, q, v)

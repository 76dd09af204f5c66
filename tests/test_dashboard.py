"""The dashboard's sections round-trip to the individual reports."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from leaguelens import queries
from leaguelens.operators import reports
from leaguelens.plans import jobs
from leaguelens.queries import Inputs
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def rendered(spark, data_dir):
    base = str(data_dir / "odd")
    return Inputs(spark, base), queries.dashboard_render(spark, base).cache()


def section(rendered, name, like):
    _, dashboard = rendered
    rows = dashboard.where(F.col("section") == name).select(
        F.from_json("detail", like.schema, jobs.JSON_OPTIONS).alias("r")
    )
    return Counter(spark_rows(rows.select("r.*")))


def test_sections_present(rendered):
    _, dashboard = rendered
    assert {r.section for r in dashboard.select("section").distinct().collect()} == {
        "last_update", "team_summary", "last_standings", "standings_history",
    }


def test_summary_and_standings_round_trip(rendered):
    inputs, _ = rendered
    table = inputs.gameweek_table()
    summary = reports.with_headers(reports.team_summary(table), reports.SUMMARY_HEADERS)
    assert section(rendered, "team_summary", summary) == Counter(spark_rows(summary))
    latest = reports.with_headers(reports.last_standings(table), reports.STANDINGS_HEADERS)
    assert section(rendered, "last_standings", latest) == Counter(spark_rows(latest))
    history = reports.with_headers(reports.standings_history(table), reports.STANDINGS_HEADERS)
    assert section(rendered, "standings_history", history) == Counter(spark_rows(history))


def test_times_read_as_iso_text_with_offset(rendered):
    _, dashboard = rendered
    detail = dashboard.where(F.col("section") == "last_update").first().detail
    assert detail.split('"last_update":"')[1][19:25] == "+00:00"


def test_freshness_round_trip(rendered):
    inputs, _ = rendered
    fresh = reports.last_update(inputs.log)
    assert section(rendered, "last_update", fresh) == Counter(spark_rows(fresh))

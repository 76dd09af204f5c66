"""Physical plans: no Python UDFs, no pair-producing joins, pushed filters, pruned scans."""

from __future__ import annotations

import pytest

from leaguelens import queries
from leaguelens.operators.snapshots import build_snapshots


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lazy(spark, base, name):
    """A query's plan before anything is stored: queries that store a result return a plain scan of it."""
    inputs = queries.Inputs(spark, base)
    unstored = {"rebuild_gameweeks": inputs.gameweek_table, "build_snapshots": lambda: build_snapshots(inputs.feeds)}
    return unstored[name]() if name in unstored else getattr(queries, name)(spark, base)


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize(
    "name",
    [
        "rebuild_gameweeks",
        "team_summary",
        "last_standings",
        "standings_history",
        "assign_gameweeks",
        "build_snapshots",
        "backfill_history",
        "calendar_impact",
        "gameweek_coverage",
        "weekly_top_scorers",
    ],
)
def test_no_python_or_pairwise_operators(spark, base, name):
    text = plan(lazy(spark, base, name))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text, (name, forbidden)


@pytest.mark.parametrize("name", ["rebuild_gameweeks", "team_summary", "assign_gameweeks", "snapshot_replays"])
def test_standings_rows_never_meet_in_one_partition(spark, base, name):
    assert "SinglePartition" not in plan(lazy(spark, base, name))


def test_period_lookup_is_a_broadcast_hash_join(spark, base):
    assert "BroadcastHashJoin" in plan(queries.gameweek_lookup(spark, base))


def test_scan_reads_only_needed_columns(spark, base):
    text = plan(queries.last_update(spark, base))
    read_schema = text[text.index("ReadSchema:") :].split("\n")[0]
    assert "league_id" in read_schema and "update" in read_schema
    assert "entry_name" not in read_schema and "total" not in read_schema


def test_time_filter_reaches_the_scan(spark, base):
    text = plan(queries.as_of_standings(spark, base))
    assert "LessThanOrEqual(update" in text


def test_payload_is_parsed_once_per_row(spark, base):
    text = plan(lazy(spark, base, "build_snapshots"))
    # One typed parse, plus one by element for documents with an array missing.
    assert text.count("from_json(ArrayType(StructType(") == 2


@pytest.mark.parametrize("name", [
    "team_summary", "last_standings", "standings_history", "high_water_mark", "latest_gameweek", "unassigned_snapshots", "gameweek_coverage",
])
def test_reports_scan_the_log_once_and_start_no_job_on_it(spark, base, name, monkeypatch):
    opened = []
    read = queries.tables.read_input
    monkeypatch.setattr(queries.tables, "read_input", lambda spark, base, table: opened.append(table) or read(spark, base, table))
    text = plan(getattr(queries, name)(spark, base))
    assert text.count("standings_log.parquet") == 1 and opened.count("standings_log") == 1


def test_gameweek_labels_take_one_scan_of_the_log(spark, base):
    text = plan(lazy(spark, base, "assign_gameweeks"))
    assert text.count("standings_log.parquet") == 1 and "SortMergeJoin" not in text


def test_top_scorers_limit_before_the_shuffle(spark, base):
    text = plan(queries.weekly_top_scorers(spark, base))
    assert "WindowGroupLimit" in text

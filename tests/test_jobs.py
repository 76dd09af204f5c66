"""Writing jobs on small stored tables: cutoff, marks, empty results, quarantine."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from leaguelens import schemas
from leaguelens.operators import reports
from leaguelens.plans import jobs
from leaguelens.session import new_workspace
from leaguelens.sources import tables
from leaguelens.sources.calendar import Calendar, InvalidCalendar
from tests.builders import (
    THREE_ROUNDS,
    calendar_feeds,
    entry,
    feeds,
    log_row,
    log_rows,
    payload,
    standing,
    utc,
)

CUTOFF = jobs.BACKFILL_CUTOFF


@pytest.fixture(scope="module")
def calendar(spark):
    return Calendar.latest(calendar_feeds(spark, [(utc(2025, 7, 1), THREE_ROUNDS)])).require_valid()


def history(spark, leagues):
    rows = [(league, utc(2025, 8, 22), 5, None, 1, 1, 1, 5) for league in leagues]
    return spark.createDataFrame(rows, schemas.HISTORY)


def test_history_present_at_the_cutoff(spark):
    log = log_rows(
        spark,
        [
            log_row(1, 1, CUTOFF),
            log_row(2, 1, CUTOFF + timedelta(seconds=1)),
        ],
    )
    got = {r.league_id: r.present for r in reports.history_present(log, history(spark, [1, 2, 3]), CUTOFF).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_missing_or_empty_log_needs_backfill(spark):
    root = new_workspace(spark, "jobs-empty")
    tables.ensure_log(spark, f"{root}/log")
    empty = tables.read_log(spark, f"{root}/log")
    assert empty.count() == 0
    needing = jobs.leagues_needing_backfill(empty, history(spark, [4]), CUTOFF)
    assert [r.league_id for r in needing.collect()] == [4]


def test_row_exactly_at_the_mark_is_not_new(spark, calendar):
    root = new_workspace(spark, "jobs-mark")
    log_path, table_path = f"{root}/log", f"{root}/table"
    first = [log_row(1, 1, utc(2025, 8, 23), points=1)]
    tables.append_to_log(spark, log_rows(spark, first), log_path, "seed")
    jobs.rebuild_gameweeks(log_rows(spark, first), calendar, table_path)
    # Same capture time as the mark: not newer, so nothing is touched.
    tables.append_to_log(spark, log_rows(spark, [log_row(1, 2, utc(2025, 8, 23), points=2)]), log_path)
    assert jobs.refresh_gameweeks(spark, log_path, table_path, calendar).touched_gameweeks == []
    tables.append_to_log(spark, log_rows(spark, [log_row(1, 1, utc(2025, 8, 24), points=3)]), log_path)
    assert jobs.refresh_gameweeks(spark, log_path, table_path, calendar).touched_gameweeks == ["GW2"]
    got = sorted((r.league_entry, r.event_total) for r in tables.read_gameweek_table(spark, table_path).collect())
    assert got == [(1, 3), (2, 2)]


def test_rebuild_with_nothing_assignable_empties_the_table(spark, calendar):
    root = new_workspace(spark, "jobs-emptied")
    table_path = f"{root}/table"
    jobs.rebuild_gameweeks(log_rows(spark, [log_row(1, 1, utc(2025, 8, 23))]), calendar, table_path)
    assert tables.read_gameweek_table(spark, table_path).count() == 1
    pre_season = log_rows(spark, [log_row(1, 1, utc(2025, 8, 1)), log_row(1, None, utc(2025, 8, 23))])
    jobs.rebuild_gameweeks(pre_season, calendar, table_path)
    assert tables.read_gameweek_table(spark, table_path).count() == 0


def test_invalid_calendar_leaves_the_table_alone(spark, calendar):
    root = new_workspace(spark, "jobs-badcal")
    table_path = f"{root}/table"
    jobs.rebuild_gameweeks(log_rows(spark, [log_row(1, 1, utc(2025, 8, 23))]), calendar, table_path)
    bad = Calendar.latest(calendar_feeds(spark, [(utc(2025, 7, 2), [(1, "2025-08-15T17:30:00Z"), (2, None)])]))
    with pytest.raises(InvalidCalendar):
        jobs.rebuild_gameweeks(log_rows(spark, [log_row(1, 1, utc(2025, 8, 24))]), bad, table_path)
    assert tables.read_gameweek_table(spark, table_path).count() == 1


def test_append_matches_columns_by_name_and_quarantines(spark):
    root = new_workspace(spark, "jobs-append")
    log_path, quarantine = f"{root}/log", f"{root}/quarantine"
    landed = feeds(
        spark,
        [
            (1, utc(2026, 2, 1, 8), utc(2026, 2, 1, 8), payload([standing(1, 5, 1, 50)], [entry(1)])),
            (1, utc(2026, 2, 1, 9), utc(2026, 2, 1, 9), "<html>bad gateway</html>"),
        ],
    )
    jobs.append_snapshots(spark, landed, log_path, quarantine)
    jobs.append_snapshots(spark, landed, log_path, quarantine)
    log = tables.read_log(spark, log_path)
    assert log.columns == schemas.SNAPSHOT_COLUMNS
    assert [(r.total, r.event_total) for r in log.collect()] == [(50, 5), (50, 5)]
    rejected = tables.read_quarantine(spark, quarantine)
    assert [(r.reason, r.payload) for r in rejected.collect()] == [("malformed", "<html>bad gateway</html>")] * 2
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_ingest_creates_a_missing_log(spark):
    root = new_workspace(spark, "jobs-fresh")
    landed = feeds(spark, [(1, utc(2025, 8, 25, 8), utc(2025, 8, 25, 8), payload([standing(1, 5, 1, 5)], [entry(1)]))])
    history_rows = history(spark, [1])
    cal = calendar_feeds(spark, [(utc(2025, 7, 1), THREE_ROUNDS)])
    jobs.run_ingest(spark, landed, history_rows, cal, f"{root}/log", f"{root}/table", f"{root}/q")
    assert tables.read_log(spark, f"{root}/log").count() == 2
    assert sorted(r.gameweek for r in tables.read_gameweek_table(spark, f"{root}/table").collect()) == ["GW1", "GW2"]


def test_refresh_without_a_table_builds_it_whole(spark, calendar):
    from collections import Counter

    from leaguelens.operators import gameweeks
    from tests.compare import spark_rows

    root = new_workspace(spark, "jobs-notable")
    rows = [log_row(1, t, utc(2025, 8, d), points=d) for t in (1, 2) for d in (16, 23, 24, 31)]
    log = log_rows(spark, rows)
    tables.append_to_log(spark, log, f"{root}/log")
    jobs.refresh_gameweeks(spark, f"{root}/log", f"{root}/table", calendar)
    stored = Counter(spark_rows(tables.read_gameweek_table(spark, f"{root}/table")))
    assert stored == Counter(spark_rows(gameweeks.gameweek_table(log, calendar)))


def test_refresh_follows_a_moved_deadline(spark, calendar):
    from collections import Counter

    from leaguelens.operators import gameweeks
    from tests.compare import spark_rows

    root = new_workspace(spark, "jobs-moved")
    log = log_rows(spark, [log_row(1, t, utc(2025, 8, d), points=d) for t in (1, 2) for d in (16, 23, 24)])
    tables.append_to_log(spark, log, f"{root}/log")
    jobs.rebuild_gameweeks(log, calendar, f"{root}/table")
    # First only the second deadline moves between stored rows; then no row is left in the second round.
    for second in ("2025-08-23T12:00:00Z", "2025-08-29T10:00:00Z"):
        rounds = [THREE_ROUNDS[0], (2, second), THREE_ROUNDS[2]]
        moved = Calendar.latest(calendar_feeds(spark, [(utc(2025, 7, 2), rounds)]))
        assert jobs.refresh_gameweeks(spark, f"{root}/log", f"{root}/table", moved).touched_gameweeks == []
        stored = Counter(spark_rows(tables.read_gameweek_table(spark, f"{root}/table")))
        assert stored == Counter(spark_rows(gameweeks.gameweek_table(log, moved)))
        assert jobs.moved_gameweeks(spark, f"{root}/table", moved) == set()


def test_broken_newer_calendar_is_passed_over(spark):
    versions = [(utc(2025, 7, 1), THREE_ROUNDS), (utc(2025, 7, 2), [(1, None)])]
    assert Calendar.latest_valid(calendar_feeds(spark, versions)).events == 3


def test_daily_run_reads_only_the_log_parts_that_the_table_lacks(spark, calendar, monkeypatch):
    from collections import Counter

    from leaguelens.operators import gameweeks
    from tests.compare import spark_rows

    def delivery(day, total):
        moment = utc(2025, 8, day, 8)
        return feeds(spark, [(1, moment, moment, payload([standing(1, 5, 1, total)], [entry(1)]))])

    root = new_workspace(spark, "jobs-daily")
    log, table, quarantine = f"{root}/log", f"{root}/table", f"{root}/quarantine"
    seed = [log_row(1, t, utc(2025, 8, d), points=d) for t in (1, 2) for d in (16, 23, 24, 31)]
    tables.append_to_log(spark, log_rows(spark, seed), log, "seed")
    jobs.rebuild_from_log(spark, log, calendar, table)
    # No refresh follows this append; the next daily run makes up for it.
    jobs.append_snapshots(spark, delivery(17, 40), log, quarantine)
    opened, overwrite = [], jobs.overwrite_gameweeks

    def watched(rows, table_path):
        opened.extend(rows.inputFiles())
        overwrite(rows, table_path)

    monkeypatch.setattr(jobs, "overwrite_gameweeks", watched)
    jobs.daily_run(spark, delivery(25, 50), calendar, log, table, quarantine)
    assert opened and not [file for file in opened if "ingest=seed" in file]
    stored = Counter(spark_rows(tables.read_gameweek_table(spark, table)))
    assert stored == Counter(spark_rows(gameweeks.gameweek_table(tables.read_log(spark, log), calendar)))

"""Merging the log's small files changes no row, however often or when it stops."""

from __future__ import annotations

from collections import Counter

import pytest

from leaguelens.plans import jobs
from leaguelens.session import new_workspace
from leaguelens.sources import log_parts, tables
from leaguelens.sources.calendar import Calendar
from tests.builders import THREE_ROUNDS, calendar_feeds, log_row, log_rows, utc


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def captures(spark, *days, points=1):
    return log_rows(spark, [log_row(1, team, utc(2025, 8, day, 12), points=points) for day in days for team in (5, 5, 6)])


@pytest.fixture
def log(spark):
    path = f"{new_workspace(spark, 'merge-test')}/log"
    tables.append_to_log(spark, captures(spark, 20, 21, 22), path)
    for k in range(4):
        tables.put_log_batch(spark, captures(spark, 22, 23, points=k), path, f"batch-{k}")
    return path


def test_rows_survive_and_batches_land_once(spark, log):
    before = rows_of(tables.read_log(spark, log))
    assert log_parts.merge_log(spark, log) == 9
    assert rows_of(tables.read_log(spark, log)) == before
    assert len(log_parts.log_parts(spark, log, log_parts.merges(spark, log))) == 4
    tables.put_log_batch(spark, captures(spark, 22, 23, points=3), log, "batch-3")
    assert rows_of(tables.read_log(spark, log)) == before
    assert log_parts.merge_log(spark, log) == 0

    tables.put_log_batch(spark, captures(spark, 23, points=9), log, "batch-9")
    tables.append_to_log(spark, captures(spark, 23, points=8), log, "batch-1")
    before += rows_of(captures(spark, 23, points=9)) + rows_of(captures(spark, 23, points=8))
    assert log_parts.merge_log(spark, log) == 3
    assert rows_of(tables.read_log(spark, log)) == before
    assert rows_of(tables.read_log_days(spark, log, [utc(2025, 8, 21).date()])) == rows_of(captures(spark, 21))


def test_interrupted_merge_changes_nothing(spark, log, monkeypatch):
    before = rows_of(tables.read_log(spark, log))
    with monkeypatch.context() as patch:
        patch.setattr(log_parts, "write_text", lambda *args: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            log_parts.merge_log(spark, log)
    assert rows_of(tables.read_log(spark, log)) == before
    assert log_parts.merge_log(spark, log) == 9
    assert rows_of(tables.read_log(spark, log)) == before


def test_append_during_merge_is_noticed(spark, log, monkeypatch):
    seen = iter([[("file", 1)], [("file", 1), ("other", 2)]])
    monkeypatch.setattr(log_parts, "_contents", lambda *args: next(seen))
    with pytest.raises(log_parts.ChangedLog):
        log_parts.merge_log(spark, log)
    assert log_parts.merges(spark, log) == []


def test_refresh_opens_only_new_parts(spark, log, monkeypatch):
    calendar = Calendar.latest(calendar_feeds(spark, [(utc(2025, 7, 1), THREE_ROUNDS)]))
    table = f"{log}-table"
    jobs.rebuild_from_log(spark, log, calendar, table)
    log_parts.merge_log(spark, log)
    tables.append_to_log(spark, captures(spark, 20, points=7), log)
    opened = []
    monkeypatch.setattr(jobs, "read_parts", lambda spark, parts: opened.extend(parts) or log_parts.read_parts(spark, parts))
    jobs.refresh_gameweeks(spark, log, table, calendar)
    assert [p.day for p in opened] == ["2025-08-20"]
    stored = rows_of(tables.read_gameweek_table(spark, table))
    jobs.rebuild_from_log(spark, log, calendar, table)
    assert stored == rows_of(tables.read_gameweek_table(spark, table))
    jobs.refresh_gameweeks(spark, log, table, calendar)
    assert len(opened) == 1

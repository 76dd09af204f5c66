"""One small test per boundary, NULL and tie rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leaguelens.functions import full_name, gameweek_number, progress_symbol, rank_progress
from leaguelens.operators import gameweeks, reports
from leaguelens.operators.snapshots import build_snapshots
from leaguelens.sources import payloads
from leaguelens.sources.calendar import Calendar, InvalidCalendar, calendar_changes, validate_calendar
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


def one(df, column):
    return [r[column] for r in df.collect()]


def test_full_name_keeps_blanks(spark):
    df = spark.createDataFrame([("A", None), (None, "B"), (None, None), (" Ana ", "")], "f string, l string")
    assert one(df.select(full_name(F.col("f"), F.col("l")).alias("n")), "n") == ["A ", " B", " ", " Ana  "]


def test_rank_progress(spark):
    df = spark.createDataFrame([(1, 2), (3, 2), (2, 2), (2, None)], "r int, l int")
    assert one(df.select(rank_progress(F.col("r"), F.col("l")).alias("p")), "p") == ["green", "red", "", ""]


def test_progress_symbol_unknown_is_null(spark):
    df = spark.createDataFrame([("green",), ("red",), ("",), ("purple",), (None,)], "p string")
    assert one(df.select(progress_symbol(F.col("p")).alias("s")), "s") == ["🟢⬆️", "🔴⬇️", "➖", None, None]


def test_gameweek_number_orders_numerically(spark):
    df = spark.createDataFrame([("GW9",), ("GW10",), ("",), ("GWx",)], "g string")
    assert one(df.select(gameweek_number(F.col("g")).alias("n")), "n") == [9, 10, None, None]
    table = log_rows(spark, [log_row(1, 1, utc(2025, 9, 1)), log_row(1, 2, utc(2025, 9, 2))])
    table = table.withColumn("gameweek", F.when(F.col("league_entry") == 1, "GW9").otherwise("GW10"))
    assert reports.latest_gameweek(table).first().latest == "GW10"


def _snapshots(spark, standings, entries, **extra):
    return build_snapshots(feeds(spark, [(1, utc(2025, 9, 1, 12), utc(2025, 9, 1, 12), payload(standings, entries, **extra))]))


def test_unmatched_team_keeps_row_with_null_names(spark):
    rows = _snapshots(spark, [standing(1, 5, 1, 5), standing(2, 3, 2, 3)], [entry(1)]).collect()
    names = {r.league_entry: (r.entry_name, r.player_name) for r in rows}
    assert names == {1: ("Team 1", "First Last"), 2: (None, None)}


def test_entry_listed_twice_gives_two_rows_and_null_key_never_matches(spark):
    rows = _snapshots(spark, [standing(1, 5, 1, 5), standing(None, 4, 2, 4)], [entry(1), entry(1)]).collect()
    assert sorted((r.league_entry or 0, r.entry_name or "-") for r in rows) == [(0, "-"), (1, "Team 1"), (1, "Team 1")]


def test_missing_name_parts(spark):
    rows = _snapshots(spark, [standing(1, 5, 1, 5), standing(2, 5, 1, 5)], [entry(1, first=...), entry(2, first=None, last=None)]).collect()
    assert {r.league_entry: r.player_name for r in rows} == {1: " Last", 2: " "}


def test_best_flag_ties_zeros_and_nulls(spark):
    tied = _snapshots(spark, [standing(1, 7, 1, 7), standing(2, 7, 1, 7), standing(3, 2, 3, 2)], [])
    assert sorted(one(tied, "best_gw")) == ["", "best", "best"]
    zeros = _snapshots(spark, [standing(1, 0, 1, 0), standing(2, 0, 1, 0)], [])
    assert one(zeros, "best_gw") == ["best", "best"]
    with_null = _snapshots(spark, [standing(1, None, 1, 0), standing(2, 3, 1, 3)], [])
    assert {r.league_entry: r.best_gw for r in with_null.collect()} == {1: "", 2: "best"}


def test_payload_validation(spark):
    rows = [
        (1, utc(2026, 2, 1), utc(2026, 2, 1), payload([], [entry(1)])),
        (2, utc(2026, 2, 1), utc(2026, 2, 1), '{"detail": "Not found."}'),
        (3, utc(2026, 2, 1), utc(2026, 2, 1), '{"league_entries": [{"id": 1}], "standings": [{"event_'),
        (4, utc(2026, 2, 1), utc(2026, 2, 1), "<html><body>502 Bad Gateway</body></html>"),
        (5, utc(2026, 2, 1), utc(2026, 2, 1), ""),
        (6, utc(2026, 2, 1), utc(2026, 2, 1), '{"standings": null}'),
        (7, utc(2026, 2, 1), utc(2026, 2, 1), '{"standings": "soon"}'),
        (8, utc(2026, 2, 1), utc(2026, 2, 1), "[1, 2]"),
        (9, utc(2026, 2, 1), utc(2026, 2, 1), payload([standing(1, 1, 1, 1)], [])),
    ]
    df = feeds(spark, rows)
    reasons = {r.league_id: r.reason for r in payloads.validate_payloads(df).collect()}
    assert reasons == {2: "no_standings", 3: "malformed", 4: "malformed", 5: "malformed", 6: "no_standings", 7: "no_standings", 8: "malformed"}
    assert one(build_snapshots(df), "league_id") == [9]
    assert sorted(one(payloads.read_entries(df), "league_id")) == [1]


def test_unicode_escapes_decode_like_raw_text(spark):
    raw = '{"league_entries": [{"id": 1, "entry_name": "Ölfabrik", "player_first_name": "Zoë"}], "standings": []}'
    escaped = '{"league_entries": [{"id": 1, "entry_name": "\\u00d6lfabrik", "player_first_name": "Zo\\u00eb"}], "standings": []}'
    df = feeds(spark, [(1, utc(2026, 2, 1), utc(2026, 2, 1), raw), (2, utc(2026, 2, 1), utc(2026, 2, 1), escaped)])
    rows = payloads.read_entries(df).collect()
    assert {(r.entry_name, r.player_name) for r in rows} == {("Ölfabrik", "Zoë ")}


@pytest.fixture(scope="module")
def calendar(spark):
    return Calendar.latest(calendar_feeds(spark, [(utc(2025, 7, 1), THREE_ROUNDS)])).require_valid()


def test_period_boundaries(spark, calendar):
    times = {
        "before season": utc(2025, 8, 15, 17, 29, 59),
        "on deadline": utc(2025, 8, 22, 17, 30, 0),
        "second before": utc(2025, 8, 22, 17, 29, 59),
        "half second before": utc(2025, 8, 22, 17, 29, 59, 500000),
        "long after": utc(2026, 5, 1),
    }
    log = log_rows(spark, [log_row(1, i, t) for i, t in enumerate(times.values(), start=1)])
    got = {r.league_entry: r.gw for r in gameweeks.gameweek_lookup(log, calendar).collect()}
    assert got == {1: None, 2: "GW2", 3: "GW1", 4: "GW1", 5: "GW3"}


def test_only_newest_snapshot_per_period_is_labelled(spark, calendar):
    rows = [
        log_row(1, 1, utc(2025, 8, 23), points=1),
        log_row(1, 1, utc(2025, 8, 24), points=2),
        log_row(1, 1, utc(2025, 8, 25), points=3),
        log_row(1, 1, utc(2025, 8, 25), points=3),
        log_row(1, None, utc(2025, 8, 25), points=9),
        log_row(1, 1, utc(2025, 8, 1), points=0),
    ]
    labelled = gameweeks.assign_gameweeks(log_rows(spark, rows), calendar).collect()
    assert sorted((r.event_total, r.gameweek) for r in labelled) == [
        (0, ""), (1, ""), (2, ""), (3, "GW2"), (3, "GW2"), (9, ""),
    ]
    table = gameweeks.gameweek_table(log_rows(spark, rows), calendar).collect()
    assert [(r.event_total, r.gameweek) for r in table] == [(3, "GW2")]


def test_equal_capture_times_pick_greatest_total(spark, calendar):
    rows = [
        log_row(1, 1, utc(2025, 8, 25), points=4, total=40),
        log_row(1, 1, utc(2025, 8, 25), points=9, total=45),
        log_row(1, 1, utc(2025, 8, 25), points=5, total=45),
    ]
    table = gameweeks.gameweek_table(log_rows(spark, rows), calendar).collect()
    assert [(r.total, r.event_total) for r in table] == [(45, 9)]


def test_renamed_team_is_one_row_with_latest_name(spark, calendar):
    rows = [
        log_row(1, 1, utc(2025, 8, 20), name="Old Name", progress="green"),
        log_row(1, 1, utc(2025, 8, 25), name="New Name", progress="red"),
        log_row(1, 1, utc(2025, 8, 31), name=None),
    ]
    table = gameweeks.gameweek_table(log_rows(spark, rows), calendar)
    summary = reports.team_summary(table).collect()
    assert [(r.entry_name, r.total_green, r.total_red, r.progress_points) for r in summary] == [("New Name", 1, 1, 1)]


def test_empty_gameweek_table_gives_empty_reports(spark):
    from leaguelens import schemas

    empty = spark.createDataFrame([], schemas.GAMEWEEK)
    assert reports.last_standings(empty).count() == 0
    assert reports.team_summary(empty).count() == 0
    assert reports.latest_gameweek(empty).count() == 0


def test_invalid_calendar_is_refused(spark):
    versions = [
        (utc(2025, 7, 1), [(1, "2025-08-15T17:30:00+00:00"), (2, None), (3, "2025-08-30T10:00:00Z")]),
        (utc(2025, 7, 2), [(1, "2025-08-15T17:30:00Z"), (2, "2025-08-10T17:30:00Z")]),
        (utc(2025, 7, 3), [(1, "2025-08-15T17:30:00Z"), (2, "2025-08-22T17:30:00Z")]),
    ]
    cal = calendar_feeds(spark, versions)
    checks = {r.fetched_at.day: (r.events, r.missing, r.disorder, r.valid) for r in validate_calendar(cal).collect()}
    assert checks == {1: (3, 1, 0, False), 2: (2, 0, 1, False), 3: (2, 0, 0, True)}
    with pytest.raises(InvalidCalendar):
        Calendar.of(cal.where(F.dayofmonth("fetched_at") == 1)).require_valid()
    changes = {(r.fetched_at.day, r.id) for r in calendar_changes(cal).collect()}
    assert changes == {(2, 2), (2, 3), (3, 2)}


def test_calendar_impact_with_an_unscheduled_round_in_the_previous_version(spark):
    from leaguelens.operators.audits import calendar_impact

    versions = [
        (utc(2025, 7, 1), [(1, "2025-08-15T17:30:00Z"), (2, None), (3, "2025-08-30T10:00:00Z")]),
        (utc(2025, 7, 2), THREE_ROUNDS),
    ]
    cal = calendar_feeds(spark, versions)
    latest, previous = Calendar.latest(cal), Calendar.previous(cal)
    log = log_rows(
        spark,
        [
            log_row(1, 1, utc(2025, 8, 1)),  # before the season under both
            log_row(1, 1, utc(2025, 8, 20)),  # round 1 under both
            log_row(1, 1, utc(2025, 8, 25)),  # round 2 now; round 1 (left open) before
            log_row(1, 1, utc(2025, 9, 5)),  # round 3 now; still round 1 before
            log_row(2, 1, utc(2025, 8, 20)),
        ],
    )
    got = {r.league_id: r.rows_moved for r in calendar_impact(log, latest, previous).collect()}
    assert got == {1: 2, 2: 0}


def test_current_entries_take_the_earliest_landing_of_the_newest_poll(spark):
    newest = utc(2026, 2, 10, 8)
    rows = [
        (1, utc(2026, 2, 9, 8), utc(2026, 2, 9, 8), payload([], [entry(1, name="Older Poll")])),
        (1, newest, utc(2026, 2, 10, 9), payload([], [entry(1, name="First Landing")])),
        (1, newest, utc(2026, 2, 12, 9), payload([], [entry(1, name="Late Copy")])),
        (1, utc(2026, 2, 11, 8), utc(2026, 2, 11, 8), '{"detail": "Not found."}'),
    ]
    got = [(r.fetched_at, r.entry_name) for r in payloads.current_entries(feeds(spark, rows)).collect()]
    assert got == [(newest.replace(tzinfo=None), "First Landing")]


def test_late_feeds_include_a_capture_at_the_mark(spark):
    from leaguelens.operators.audits import late_feeds

    mark = utc(2026, 1, 31, 12)
    log = log_rows(spark, [log_row(1, 1, mark)])
    rows = [
        (1, mark.replace(microsecond=700000), utc(2026, 2, 1), "{}"),  # truncates to the mark
        (1, utc(2026, 1, 31, 12, 0, 1), utc(2026, 2, 1), "{}"),  # one second after
        (2, utc(2026, 1, 1), utc(2026, 2, 1), "{}"),  # league without log rows
    ]
    got = [(r.league_id, r.fetched_at.microsecond) for r in late_feeds(feeds(spark, rows), log).collect()]
    assert got == [(1, 700000)]


def test_feed_latency_counts_only_delays_over_an_hour(spark):
    from leaguelens.operators.audits import feed_latency

    fetched = utc(2026, 2, 1, 8)
    rows = [
        (1, fetched, utc(2026, 2, 1, 9), "{}"),  # exactly one hour
        (1, fetched, utc(2026, 2, 1, 9, 0, 0, 1), "{}"),  # one microsecond over
        (1, fetched, utc(2026, 2, 3, 8, 0, 5, 900000), "{}"),
    ]
    row = feed_latency(feeds(spark, rows)).first()
    assert (row.feeds, row.late, row.max_delay_seconds) == (3, 2, 2 * 86400 + 5)


def test_poll_gaps(spark):
    from leaguelens.operators.audits import poll_gaps

    days = [1, 2, 5, 9, 10]  # missing 3, 4 and 6, 7, 8
    log = log_rows(spark, [log_row(1, 1, utc(2025, 9, d, 23, 59, 59)) for d in days] + [log_row(2, 1, utc(2025, 9, 1))])
    got = {r.league_id: (r.missing_days, r.longest_gap) for r in poll_gaps(log).collect()}
    assert got == {1: (5, 3), 2: (0, 0)}


def test_as_of_standings_picks_the_last_capture_and_breaks_ties(spark):
    from datetime import datetime, timezone

    from leaguelens.operators.audits import as_of_standings

    instant = datetime(2026, 1, 15, 12, tzinfo=timezone.utc)
    rows = [
        log_row(1, 1, utc(2026, 1, 14), total=10),
        log_row(1, 1, instant, points=3, total=20),
        log_row(1, 1, instant, points=5, total=20),  # same total, more points: kept
        log_row(1, 2, instant, total=7, name=None),
        log_row(1, 2, instant, total=7, name="Named"),  # NULL names sort last
        log_row(1, None, instant, total=99),
        log_row(1, 1, utc(2026, 1, 15, 12, 0, 1), total=50),  # after the instant
    ]
    got = {r.league_entry: (r.total, r.event_total, r.entry_name) for r in as_of_standings(log_rows(spark, rows), instant).collect()}
    assert got == {1: (20, 5, "Team 1"), 2: (7, 10, "Named")}


def test_team_name_history_compares_names_exactly(spark):
    from leaguelens.operators.audits import team_name_history

    rows = [
        log_row(1, 1, utc(2025, 9, 1), name="Red Lions"),
        log_row(1, 1, utc(2025, 9, 2), name="red lions"),
        log_row(1, 1, utc(2025, 9, 3), name="Red Lions "),
        log_row(1, 1, utc(2025, 9, 4), name="Red Lions"),
        log_row(1, 1, utc(2025, 9, 5), name=None),
    ]
    got = sorted((r.entry_name, r.rows, r.first_seen.day, r.last_seen.day) for r in team_name_history(log_rows(spark, rows)).collect())
    assert got == [("Red Lions", 2, 1, 4), ("Red Lions ", 1, 3, 3), ("red lions", 1, 2, 2)]


def test_coverage_lists_missing_rounds_and_rows_are_accounted_for(spark, calendar):
    rows = [
        log_row(1, 1, utc(2025, 8, 1)),  # before the season
        log_row(1, None, utc(2025, 8, 16)),  # no team key
        log_row(1, 1, utc(2025, 8, 16)),  # superseded within GW1
        log_row(1, 1, utc(2025, 8, 17)),
        log_row(1, 2, utc(2025, 8, 17)),
        log_row(1, 1, utc(2025, 9, 2)),  # GW3; GW2 has no snapshot
    ]
    log = log_rows(spark, rows)
    table = gameweeks.gameweek_table(log, calendar)
    coverage = reports.gameweek_coverage(table, calendar.periods)
    got = sorted((r.round, r.gameweek, r.teams, r.covered) for r in coverage.collect())
    assert got == [(1, "GW1", 2, True), (2, "GW2", 0, False), (3, "GW3", 1, True)]
    counts = reports.unassigned_snapshots(gameweeks.label_periods(log, calendar), calendar.first_deadline).first()
    assert (counts.rows, counts.pre_season_rows, counts.null_team_rows, counts.kept_rows, counts.superseded_rows) == (
        6, 1, 1, 3, 1,
    )


def test_top_scorers_across_leagues_and_flag_counts(spark, calendar):
    rows = [
        log_row(league, team, utc(2025, 8, 16), points=points, progress=progress, best=best)
        for league, team, points, progress, best in [
            (2, 1, 30, "green", "best"),
            (1, 5, 30, "red", "best"),
            (1, 4, 12, "", ""),
        ]
    ] + [log_row(3, t, utc(2025, 8, 16), points=t) for t in range(1, 12)]
    table = gameweeks.gameweek_table(log_rows(spark, rows), calendar)
    top = reports.weekly_top_scorers(table).orderBy("position").collect()
    assert [(r.league_id, r.league_entry) for r in top[:4]] == [(1, 5), (2, 1), (1, 4), (3, 11)]
    assert len(top) == 10
    flags = {r.league_id: (r.teams, r.greens, r.reds, r.bests, r.top_points) for r in reports.gameweek_flag_counts(table).collect()}
    assert flags[1] == (2, 0, 1, 1, 30) and flags[2] == (1, 1, 0, 1, 30)


def test_trajectory_orders_rounds_numerically_and_movement_skips_gaps(spark):
    rounds = [(i, f"2025-08-{1 + 2 * i:02d}T10:00:00Z") for i in range(1, 13)]
    twelve = Calendar.latest(calendar_feeds(spark, [(utc(2025, 7, 1), rounds)])).require_valid()
    rows = [
        log_row(1, 1, utc(2025, 8, 5, 12), rank=4),  # GW2
        log_row(1, 1, utc(2025, 8, 19, 12), rank=2),  # GW9
        log_row(1, 1, utc(2025, 8, 21, 12), rank=3),  # GW10
    ]
    table = gameweeks.gameweek_table(log_rows(spark, rows), twelve)
    trajectory = reports.rank_trajectory(table).first()
    assert (trajectory.rounds, trajectory.gameweeks, trajectory.ranks) == (3, ["GW2", "GW9", "GW10"], [4, 2, 3])
    moves = sorted((r.round, r.previous_rank, r.places) for r in reports.rank_movement(table).collect())
    assert moves == [(2, None, None), (9, 4, 2), (10, 2, -1)]


def test_redeliveries_and_health_counts(spark):
    from leaguelens.operators.audits import duplicate_deliveries, league_health_report

    poll = utc(2026, 2, 1, 8)
    landed = feeds(
        spark,
        [
            (1, poll, utc(2026, 2, 1, 9), '{"standings": []}'),
            (1, poll, utc(2026, 2, 3, 9), '{"standings": []}'),
            (1, poll, utc(2026, 2, 4, 9), '{"standings": [] }'),  # same poll, different bytes
            (1, utc(2026, 2, 2, 8), utc(2026, 2, 2, 8), "<html>502</html>"),
            (2, poll, utc(2026, 2, 1, 9), "{}"),
        ],
    )
    dup = duplicate_deliveries(landed).collect()
    assert [(r.league_id, r.copies, r.payloads, r.first_landed.day, r.last_landed.day) for r in dup] == [(1, 3, 2, 1, 4)]
    log = log_rows(
        spark,
        [log_row(1, 1, utc(2025, 9, 1)), log_row(1, 1, utc(2025, 9, 1)), log_row(1, 2, utc(2025, 9, 2), name=None)],
    )
    health = {r.league_id: r for r in league_health_report(log, landed, payloads.validate_payloads(landed)).collect()}
    one, two = health[1], health[2]
    assert (one.log_rows, one.snapshots, one.replayed_rows, one.unnamed_rows, one.feed_rows, one.bad_feeds) == (3, 2, 1, 1, 4, 1)
    assert (two.log_rows, two.snapshots, two.first_update, two.feed_rows, two.bad_feeds) == (0, 0, None, 1, 1)

"""Named queries: each takes a session and the folder holding the input tables.

Inputs are ``<base_dir>/<table>.parquet`` for ``standings_log``,
``league_feeds``, ``history_standings`` and ``calendar_feeds``, and for
``spring_log``, the log of the season's last part, and ``head_to_head_feeds``, the
payloads of head-to-head leagues, where a query covers them.  Queries that
must store something (the gameweek table, quarantined payloads) write below
the session's shared checkpoint folder, in a fresh folder per call, and
return what they stored as read back from there.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from leaguelens.operators import audits, gameweeks, managers, outages, outlooks, reports, snapshots, versions
from leaguelens.plans import jobs
from leaguelens.session import configure, new_workspace
from leaguelens.sources import calendar as cal
from leaguelens.sources import payloads, tables

# Instant at which ``as_of_standings`` looks at the log.
AS_OF_INSTANT = datetime(2026, 1, 15, 12, 0, 0, tzinfo=timezone.utc)


class Inputs:
    """Lazy readers of the four input tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = configure(spark)
        self.base_dir = base_dir
        self._calendar: cal.Calendar | None = None

    def table(self, name: str) -> DataFrame:
        return tables.read_input(self.spark, self.base_dir, name)

    @property
    def log(self) -> DataFrame:
        return self.table("standings_log")

    def whole_log(self) -> DataFrame:
        """Both parts of the season's log."""
        return self.log.unionByName(self.table("spring_log"))

    @property
    def feeds(self) -> DataFrame:
        return self.table("league_feeds")

    @property
    def history(self) -> DataFrame:
        return self.table("history_standings")

    @property
    def calendar_feeds(self) -> DataFrame:
        return self.table("calendar_feeds")

    def calendar(self) -> cal.Calendar:
        """The latest calendar version, checked once per query."""
        if self._calendar is None:
            self._calendar = cal.Calendar.latest(self.calendar_feeds).require_valid()
        return self._calendar

    def gameweek_table(self) -> DataFrame:
        """The gameweek table a full rebuild would store, as a lazy plan."""
        return gameweeks.gameweek_table(self.log, self.calendar())

    def rounds(self) -> list[int]:
        """The numbers of the latest calendar's rounds."""
        return [r["id"] for r in self.calendar().rounds if r["id"] is not None]

    def labelled_log(self) -> DataFrame:
        """Every log row with its gameweek."""
        return gameweeks.label_periods(self.log, self.calendar())


# ------------------------------------------------------------------ calendar


def read_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return cal.read_calendar(Inputs(spark, base_dir).calendar_feeds)


def next_deadline(spark: SparkSession, base_dir: str) -> DataFrame:
    return cal.next_deadline(Inputs(spark, base_dir).calendar_feeds)


def validate_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return cal.validate_calendar(Inputs(spark, base_dir).calendar_feeds)


def calendar_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cal.calendar_changes(Inputs(spark, base_dir).calendar_feeds)


def calendar_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    latest = cal.Calendar.latest(inputs.calendar_feeds)
    previous = cal.Calendar.previous(inputs.calendar_feeds)
    return audits.calendar_impact(inputs.log, latest, previous)


# ------------------------------------------------------------------ payloads


def validate_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected payloads, written to a quarantine folder and listed from there."""
    inputs = Inputs(spark, base_dir)
    quarantine = new_workspace(inputs.spark, "quarantine")
    parsed = payloads.parse_feeds(inputs.feeds)
    tables.quarantine_rows(inputs.spark, payloads.rejected_payloads(parsed), quarantine, "validate")
    return tables.read_quarantine(inputs.spark, quarantine).select(
        "league_id", "fetched_at", "landed_at", "reason"
    )


def head_to_head_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.head_to_head_table(Inputs(spark, base_dir).table("head_to_head_feeds"))


def read_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.read_standings(Inputs(spark, base_dir).feeds)


def read_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.read_entries(Inputs(spark, base_dir).feeds)


def current_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.current_entries(Inputs(spark, base_dir).feeds)


def build_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched snapshots of every landed payload, stored and read back.

    Each payload is parsed once: the parse feeds both the quarantine of
    rejected payloads and the stored snapshot rows.
    """
    inputs = Inputs(spark, base_dir)
    root = new_workspace(inputs.spark, "snapshots")
    jobs.append_snapshots(inputs.spark, inputs.feeds, f"{root}/log", f"{root}/quarantine")
    return tables.read_log(inputs.spark, f"{root}/log")


def backfill_history(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return snapshots.backfill_history(inputs.history, inputs.feeds)


def feed_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.feed_latency(Inputs(spark, base_dir).feeds)


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.duplicate_deliveries(Inputs(spark, base_dir).feeds)


def late_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return audits.late_feeds(inputs.feeds, inputs.log)


# ----------------------------------------------------------------------- log


def last_update(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.last_update(Inputs(spark, base_dir).log)


def history_present(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return reports.history_present(inputs.log, inputs.history, jobs.BACKFILL_CUTOFF)


def poll_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.poll_gaps(Inputs(spark, base_dir).log)


def snapshot_replays(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.snapshot_replays(Inputs(spark, base_dir).log)


def team_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.team_name_history(Inputs(spark, base_dir).log)


def manager_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of manager over the whole season: both parts of the log."""
    inputs = Inputs(spark, base_dir)
    return audits.manager_changes(inputs.whole_log())


def approx_teams_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.approx_teams_per_day(Inputs(spark, base_dir).log)


def as_of_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.as_of_standings(Inputs(spark, base_dir).log, AS_OF_INSTANT)


def league_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    rejected = payloads.validate_payloads(inputs.feeds)
    return audits.league_health_report(inputs.log, inputs.feeds, rejected)


# ------------------------------------------------------------------ gameweeks


def gameweek_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return gameweeks.gameweek_lookup(inputs.log, inputs.calendar())


def assign_gameweeks(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return gameweeks.assign_gameweeks(inputs.log, inputs.calendar())


def rebuild_gameweeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild and store the gameweek table, then read it back."""
    inputs = Inputs(spark, base_dir)
    table_path = new_workspace(inputs.spark, "gameweeks")
    jobs.rebuild_gameweeks(inputs.log, inputs.calendar(), table_path)
    return tables.read_gameweek_table(inputs.spark, table_path)


def high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.high_water_mark(Inputs(spark, base_dir).labelled_log())


def latest_gameweek(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_gameweek(Inputs(spark, base_dir).labelled_log().where("league_entry IS NOT NULL"))


def unassigned_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return reports.unassigned_snapshots(inputs.labelled_log(), inputs.calendar().first_deadline)


def gameweek_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    teams = inputs.labelled_log().where("league_entry IS NOT NULL")
    return reports.gameweek_coverage(teams, inputs.calendar().periods)


def gameweek_flag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.gameweek_flag_counts(Inputs(spark, base_dir).gameweek_table())


def gameweek_points_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.gameweek_points_percentiles(Inputs(spark, base_dir).gameweek_table())


def weekly_top_scorers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.weekly_top_scorers(Inputs(spark, base_dir).gameweek_table())


def rank_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rank_trajectory(Inputs(spark, base_dir).gameweek_table())


def rank_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rank_movement(Inputs(spark, base_dir).gameweek_table())


def missed_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.missed_points(Inputs(spark, base_dir).gameweek_table())


def overall_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.overall_rank(Inputs(spark, base_dir).gameweek_table())


def rebuild_after_calendar_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the latest calendar changes in the gameweek table, against the version before it."""
    inputs = Inputs(spark, base_dir)
    before = gameweeks.gameweek_table(inputs.log, cal.Calendar.previous(inputs.calendar_feeds))
    return reports.table_changes(before, inputs.gameweek_table())


def gameweek_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the gameweek table said at any moment, over the log and all landed payloads."""
    inputs = Inputs(spark, base_dir)
    return versions.gameweek_versions(versions.known_rows(inputs.log, inputs.feeds), inputs.calendar())


def restore_gameweeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gameweek table with the rounds that were never captured."""
    inputs = Inputs(spark, base_dir)
    return outlooks.restore_gameweeks(inputs.gameweek_table(), inputs.rounds())


def title_chances(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return outlooks.title_chances(inputs.gameweek_table(), inputs.rounds())


def fixture_luck(spark: SparkSession, base_dir: str) -> DataFrame:
    """Luck with fixtures, over the log with history back-filled and all landed payloads."""
    inputs = Inputs(spark, base_dir)
    needing = jobs.leagues_needing_backfill(inputs.log, inputs.history, jobs.BACKFILL_CUTOFF)
    backfill = snapshots.backfill_history(inputs.history.join(needing, "league_id", "left_semi"), inputs.feeds)
    log = inputs.log.unionByName(backfill).unionByName(snapshots.build_snapshots(inputs.feeds))
    matches = payloads.head_to_head_table(inputs.table("head_to_head_feeds"))
    return outlooks.fixture_luck(matches, gameweeks.gameweek_table(log, inputs.calendar()))


def poller_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return outages.poller_outages(Inputs(spark, base_dir).log)


def shared_managers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Managers who seem to play in several leagues, over both parts of the log."""
    return managers.shared_managers(Inputs(spark, base_dir).whole_log())


def manager_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Managers of all leagues compared, over both parts of the log."""
    inputs = Inputs(spark, base_dir)
    return managers.manager_strength(gameweeks.gameweek_table(inputs.whole_log(), inputs.calendar()))


def team_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return reports.team_summary(inputs.gameweek_table())


def last_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return reports.last_standings(inputs.gameweek_table())


def standings_history(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    return reports.standings_history(inputs.gameweek_table())


def dashboard_render(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four dashboard sections from one stored rebuild of the gameweek table."""
    inputs = Inputs(spark, base_dir)
    table_path = new_workspace(inputs.spark, "dashboard-gameweeks")
    return jobs.render_dashboard(inputs.spark, inputs.log, inputs.calendar_feeds, table_path)

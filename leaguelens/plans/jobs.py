"""Batch jobs over the stored snapshot log and gameweek table.

Correctness is defined by the full rebuild; the incremental refresh must
produce the same table.  It finds the gameweeks that new rows touch, computes
them again for all leagues and replaces only those partitions.  A stored
gameweek holds each team's newest row of the log parts that the table covers,
so it is computed from these rows and the parts not covered yet: the cost
follows what was appended, not the log.  Without a record that the table holds
covered parts whole, it is computed from the log's date folders.  Parquet has no atomic commit of several
partitions, but old files stay until all new ones are written, and an
interrupted commit leaves partitions missing, which every refresh computes
from the log.

The periods a table was computed under are stored with it.  When the calendar
changes, the next refresh also computes the gameweeks whose period moved.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens import schemas
from leaguelens.functions.expressions import INSTANT_FORMAT
from leaguelens.operators.gameweeks import gameweek_table, label_periods, newest_per_team_period
from leaguelens.operators.reports import (
    STANDINGS_HEADERS,
    SUMMARY_HEADERS,
    history_present,
    last_standings,
    last_update,
    standings_history,
    team_summary,
    with_headers,
)
from leaguelens.operators.snapshots import enrich_history, snapshots_from_parsed
from leaguelens.operators.versions import telling_captures
from leaguelens.sources.calendar import Calendar
from leaguelens.sources.log_parts import log_parts, merges, read_parts, replace_parts, uncovered_parts
from leaguelens.sources.payloads import entries_from_parsed, parse_feeds, rejected_payloads
from leaguelens.sources.tables import (
    append_to_log,
    covered_parts,
    ensure_log,
    new_ingest_id,
    overwrite_gameweek_table,
    overwrite_gameweeks,
    days_within,
    log_days,
    put_log_batch,
    quarantine_rows,
    read_gameweek_table,
    read_log,
    read_log_days,
    store_covered_parts,
    store_periods,
    stored_gameweeks,
    stored_periods,
)

# Leagues without any log row up to this instant get their history back-filled.
BACKFILL_CUTOFF = datetime(2025, 8, 31, tzinfo=timezone.utc)


# --------------------------------------------------------------------- rebuild


def rebuild_gameweeks(log: DataFrame, calendar: Calendar, table_path: str) -> None:
    """Recompute the gameweek table from the whole log and replace it as a whole.

    The calendar is validated before anything is written, so a bad calendar
    leaves the stored table as it was; an empty result still replaces it.
    """
    calendar.require_valid()
    overwrite_gameweek_table(gameweek_table(log, calendar), table_path)
    store_periods(calendar.periods, table_path)


def rebuild_from_log(spark: SparkSession, log_path: str, calendar: Calendar, table_path: str) -> None:
    """Rebuild the gameweek table from the stored log and record which of its parts the table covers."""
    _, keys = uncovered_parts(spark, log_path, set())
    rebuild_gameweeks(read_log(spark, log_path), calendar, table_path)
    store_covered_parts(spark, keys, table_path, whole=True)


# --------------------------------------------------------------------- refresh


@dataclass
class RefreshResult:
    touched_gameweeks: list[str]


def moved_gameweeks(spark: SparkSession, table_path: str, calendar: Calendar) -> set[str]:
    """Labels whose period differs from the one the stored table was computed under."""
    bounds = [F.unix_micros(c).alias(c) for c in ("deadline_time", "next_deadline_time")]
    # One row per calendar round on either side.
    stored, current = (
        {tuple(r) for r in periods.select("gameweek", *bounds).collect()}
        for periods in (stored_periods(spark, table_path), calendar.periods)
    )
    return {gameweek for gameweek, *_ in stored ^ current}


def refresh_gameweeks(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    calendar: Calendar,
    new_rows: DataFrame | None = None,
    replacing: Callable[[list[str]], AbstractContextManager] = nullcontext,
) -> RefreshResult:
    """Bring the stored gameweek table up to date with log rows it has not seen.

    The new rows are those in parts of the log that the table does not cover
    yet, whatever their capture time, also those of an earlier append that no
    refresh followed; no other part is opened to find them.  Each forces the
    recomputation of its gameweek.
    A table that was not built from the stored log has no full record of this.
    Then the new rows are ``new_rows``, log rows already appended by the caller
    (an ingest run or a stream batch), or else those newer than the table's
    per-league marks.  Gameweeks whose period the calendar has moved are computed
    again too, with or without new rows.

    ``replacing`` is entered with the labels of the gameweeks computed again
    while their partitions are replaced.
    """
    calendar.require_valid()
    parts = None
    covered, whole = covered_parts(spark, table_path)
    if whole or new_rows is None:
        new_parts, parts = uncovered_parts(spark, log_path, covered or set())
        new_rows = None if covered is None else read_parts(spark, new_parts)
    if new_rows is None:
        marks = read_gameweek_table(spark, table_path).groupBy("league_id").agg(F.max("update").alias("mark"))
        log = read_log(spark, log_path).join(marks, "league_id", "left")
        new_rows = log.where(F.col("mark").isNull() | (F.col("update") > F.col("mark")))
    # At most one label per calendar round comes back to the driver.
    labelled = label_periods(new_rows.select(*schemas.SNAPSHOT_COLUMNS), calendar)
    touched = sorted(
        r.gameweek
        for r in labelled.where(F.col("gameweek").isNotNull() & F.col("league_entry").isNotNull())
        .select("gameweek")
        .distinct()
        .collect()
    )
    stored = stored_gameweeks(spark, table_path)
    moved = moved_gameweeks(spark, table_path, calendar)
    labels = set(touched) | moved | {r["gameweek"] for r in calendar.rounds if r["gameweek"] not in stored}
    # Gameweeks whose stored rows stand for all covered parts of the log.
    extended = (set(touched) & stored) - moved if whole else set()
    sources = []
    if extended:
        kept = read_gameweek_table(spark, table_path)
        sources += [rows.where(F.col("gameweek").isin(*extended)) for rows in (kept, labelled)]
    if days := days_within(log_days(spark, log_path), calendar.spans_of(list(labels - extended))):
        rows = label_periods(read_log_days(spark, log_path, days), calendar)
        sources.append(rows.where(F.col("gameweek").isin(*labels - extended)))
    if sources:
        with replacing(sorted(labels)):
            overwrite_gameweeks(newest_per_team_period(reduce(DataFrame.unionByName, sources)), table_path)
    if moved:
        # A moved period without any row replaces no partition, so its old rows are still there.
        kept = read_gameweek_table(spark, table_path).where(F.col("gameweek").isin(*moved))
        if not calendar.match(kept).where(~F.col("gameweek").eqNullSafe(F.col("_label"))).isEmpty():
            rebuild_from_log(spark, log_path, calendar, table_path)
            return RefreshResult(touched)
        store_periods(calendar.periods, table_path)
    if parts is not None:
        # Without any stored gameweek, all were computed from the log.
        store_covered_parts(spark, parts, table_path, whole or not stored)
    return RefreshResult(touched)


# ---------------------------------------------------------------------- ingest


@dataclass
class AppendResult:
    ingest_id: str
    log_path: str


class ParsedDelivery:
    """One delivery of landed payloads, parsed once and kept for every write that needs it."""

    def __init__(self, feeds: DataFrame):
        parsed = parse_feeds(feeds)
        # Only rejected payloads are stored as text again; the others' text would fill the cache.
        text = F.when(F.col("reason").isNotNull(), F.col("payload"))
        self.parsed = parsed.withColumn("payload", text).persist(StorageLevel.MEMORY_AND_DISK)
        self.snapshots = snapshots_from_parsed(self.parsed)
        self.rejected = rejected_payloads(self.parsed)

    def release(self) -> None:
        self.parsed.unpersist()

    def __enter__(self) -> "ParsedDelivery":
        return self

    def __exit__(self, *exc) -> None:
        self.release()


def write_delivery(
    spark: SparkSession,
    delivery: ParsedDelivery,
    log_path: str,
    quarantine_path: str | None,
    ingest_id: str,
    exactly_once: bool,
) -> None:
    if quarantine_path is not None and not delivery.rejected.isEmpty():
        quarantine_rows(spark, delivery.rejected, quarantine_path, ingest_id)
    if exactly_once:
        put_log_batch(spark, delivery.snapshots, log_path, ingest_id)
    else:
        append_to_log(spark, delivery.snapshots, log_path, ingest_id)


def append_snapshots(
    spark: SparkSession,
    feeds: DataFrame,
    log_path: str,
    quarantine_path: str | None = None,
    ingest_id: str | None = None,
    exactly_once: bool = False,
) -> AppendResult:
    """Append the snapshots of every ingestible payload in ``feeds`` to the log.

    Rejected payloads go to ``quarantine_path`` with their text and reason.
    With ``exactly_once`` the batch replaces its own ingest partition instead
    of adding files, so writing the same batch again (a replayed stream
    batch) leaves one copy.
    """
    ingest_id = ingest_id or new_ingest_id()
    with ParsedDelivery(feeds) as delivery:
        write_delivery(spark, delivery, log_path, quarantine_path, ingest_id, exactly_once)
    return AppendResult(ingest_id, log_path)


def leagues_needing_backfill(log: DataFrame, history: DataFrame, cutoff: datetime) -> DataFrame:
    """History leagues whose log holds no row at or before ``cutoff``."""
    present = history_present(log, history, cutoff)
    return present.where(~F.col("present")).select("league_id")


def run_ingest(
    spark: SparkSession,
    feeds: DataFrame,
    history: DataFrame,
    calendar_feeds: DataFrame,
    log_path: str,
    table_path: str,
    quarantine_path: str,
    cutoff: datetime = BACKFILL_CUTOFF,
) -> None:
    """One scheduled run: backfill, append all landed snapshots, rebuild the gameweek table."""
    calendar = Calendar.latest(calendar_feeds).require_valid()
    ensure_log(spark, log_path)
    log = read_log(spark, log_path)
    needing = leagues_needing_backfill(log, history, cutoff)
    with ParsedDelivery(feeds) as delivery:
        entries = entries_from_parsed(delivery.parsed)
        backfill = enrich_history(history.join(needing, "league_id", "left_semi"), entries)
        append_to_log(spark, backfill, log_path, new_ingest_id("backfill"))
        write_delivery(spark, delivery, log_path, quarantine_path, new_ingest_id(), exactly_once=False)
    rebuild_from_log(spark, log_path, calendar, table_path)


def daily_run(
    spark: SparkSession,
    feeds: DataFrame,
    calendar: Calendar,
    log_path: str,
    table_path: str,
    quarantine_path: str,
    ingest_id: str | None = None,
    exactly_once: bool = False,
) -> RefreshResult:
    """Append one delivery of payloads and refresh the gameweeks its rows touch."""
    calendar.require_valid()
    ingest_id = ingest_id or new_ingest_id()
    with ParsedDelivery(feeds) as delivery:
        write_delivery(spark, delivery, log_path, quarantine_path, ingest_id, exactly_once)
        return refresh_gameweeks(spark, log_path, table_path, calendar, delivery.snapshots)


def thin_log(spark: SparkSession, log_path: str, calendar: Calendar) -> None:
    """Keep only the log's captures that say something new; the gameweek table stays the same.

    The thinned rows are written in full before they replace the log's.
    """
    calendar.require_valid()
    parts = log_parts(spark, log_path, merges(spark, log_path))
    if parts:
        replace_parts(spark, log_path, parts, telling_captures(read_parts(spark, parts), calendar))


# ------------------------------------------------------------------- dashboard

DASHBOARD_SECTIONS = ("last_update", "team_summary", "last_standings", "standings_history")

# Times in the dashboard's rows read like 2025-08-22T00:00:00+00:00.
JSON_OPTIONS = {"timestampFormat": INSTANT_FORMAT}


def dashboard(log: DataFrame, table: DataFrame) -> DataFrame:
    """The four dashboard sections as one frame: section, league, position, team, row as JSON.

    Each row's JSON uses the dashboard's column headers.
    """

    def section(name: str, df: DataFrame, position: str | None, team: str | None, gameweek: str | None):
        return df.select(
            F.lit(name).alias("section"),
            F.col("league_id"),
            (F.col(position) if position else F.lit(None)).cast("int").alias("position"),
            (F.col(team) if team else F.lit(None)).cast("long").alias("league_entry"),
            (F.col(gameweek) if gameweek else F.lit(None)).cast("string").alias("gameweek"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("detail"),
        )

    summary = with_headers(team_summary(table), SUMMARY_HEADERS)
    latest = with_headers(last_standings(table), STANDINGS_HEADERS)
    history = with_headers(standings_history(table), STANDINGS_HEADERS)
    parts = [
        section("last_update", last_update(log), None, None, None),
        section("team_summary", summary, "position", "league_entry", None),
        section("last_standings", latest, "position", "league_entry", "gameweek"),
        section("standings_history", history, "show_order", "league_entry", "gameweek"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def render_dashboard(
    spark: SparkSession, log: DataFrame, calendar_feeds: DataFrame, table_path: str
) -> DataFrame:
    """Rebuild the gameweek table once, then read all four sections from the stored table."""
    rebuild_gameweeks(log, Calendar.latest(calendar_feeds), table_path)
    return dashboard(log, read_gameweek_table(spark, table_path))

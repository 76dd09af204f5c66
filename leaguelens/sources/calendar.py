"""Season calendar documents: rounds, periods, validation and period lookup.

A period runs from a round's deadline (inclusive) to the next array
element's deadline (exclusive); the last one never closes.  The lookup of a
capture time's period is an equi-join on a UTC day bucket plus the interval
test, against a small table of (day, period) pairs, so every log row is
compared with the one or two periods that touch its day instead of the whole
calendar, and no row of the log is shuffled when that table is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguelens import schemas
from leaguelens.functions import gameweek_label, parse_instant, period_end, utc_day

# The bucket table holds about one row per calendar day of the season plus
# one per round.  It is broadcast only while it stays below this many rows.
MAX_BROADCAST_BUCKETS = 200_000

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

PERIODS = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("deadline_time", T.TimestampType()),
        T.StructField("next_deadline_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("gameweek", T.StringType()),
    ]
)


class InvalidCalendar(ValueError):
    """The calendar cannot assign periods unambiguously."""


def _events(payload: Column) -> Column:
    return F.from_json(payload, schemas.CALENDAR_PAYLOAD)["events"]


def period_array(payload: Column) -> Column:
    """The events array as periods: position, id, name, deadline and next deadline.

    The next deadline is the parsed deadline of the next array element, read
    by index inside the array, so no window (and no single-task sort) is
    needed.
    """
    events = _events(payload)
    return F.transform(
        events,
        lambda e, i: F.struct(
            i.alias("pos"),
            e["id"].alias("id"),
            e["name"].alias("name"),
            parse_instant(e["deadline_time"]).alias("deadline_time"),
            parse_instant(F.get(events, i + 1)["deadline_time"]).alias("next_deadline_time"),
        ),
    )


def latest_version(calendar_feeds: DataFrame) -> DataFrame:
    """The calendar document with the greatest ``fetched_at``, as a one-row frame."""
    return calendar_feeds.agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("payload", "fetched_at").alias("payload"),
    ).where(F.col("fetched_at").isNotNull())


def previous_version(calendar_feeds: DataFrame) -> DataFrame:
    """The calendar document with the second-greatest ``fetched_at``."""
    newest = calendar_feeds.select(F.max("fetched_at")).scalar()
    return latest_version(calendar_feeds.where(F.col("fetched_at") < newest))


def periods(version: DataFrame) -> DataFrame:
    """One row per round of a one-version frame, with its period bounds and label."""
    rounds = version.select(F.inline(period_array(F.col("payload"))))
    return rounds.select(
        F.col("pos").cast("int").alias("pos"),
        "id",
        "name",
        "deadline_time",
        "next_deadline_time",
        period_end(F.col("next_deadline_time")).alias("end_time"),
        gameweek_label(F.col("id")).alias("gameweek"),
    )


def read_calendar(calendar_feeds: DataFrame) -> DataFrame:
    """The latest calendar, one typed row per round, array position kept."""
    return periods(latest_version(calendar_feeds)).select("pos", "id", "name", "deadline_time")


def next_deadline(calendar_feeds: DataFrame) -> DataFrame:
    """Each round's deadline, the next array element's deadline and the period's last second."""
    return periods(latest_version(calendar_feeds)).select(
        "id", "gameweek", "deadline_time", "next_deadline_time", "end_time"
    )


def _validation_columns(period_list: Column) -> list[Column]:
    events = F.coalesce(F.size(period_list), F.lit(0))
    missing = F.size(F.filter(period_list, lambda p: p["deadline_time"].isNull()))
    disorder = F.size(
        F.filter(
            period_list,
            lambda p: p["deadline_time"].isNotNull()
            & p["next_deadline_time"].isNotNull()
            & (p["next_deadline_time"] <= p["deadline_time"]),
        )
    )
    return [
        events.cast("int").alias("events"),
        F.coalesce(missing, F.lit(0)).cast("int").alias("missing"),
        F.coalesce(disorder, F.lit(0)).cast("int").alias("disorder"),
    ]


def validate_calendar(calendar_feeds: DataFrame) -> DataFrame:
    """Per calendar version: events, unparseable deadlines, out-of-order neighbours, valid."""
    checked = calendar_feeds.select(
        "fetched_at", *_validation_columns(F.coalesce(period_array(F.col("payload")), F.array()))
    )
    return checked.withColumn(
        "valid", (F.col("missing") == 0) & (F.col("disorder") == 0) & (F.col("events") > 0)
    )


def calendar_changes(calendar_feeds: DataFrame) -> DataFrame:
    """Rounds whose deadline differs between consecutive fetched versions.

    Versions are numbered by ``fetched_at``.  The calendar feed holds a
    handful of documents per season and does not grow with the leagues, so
    the numbering window runs in one task by design.
    """
    versions = calendar_feeds.select(
        "fetched_at",
        "payload",
        F.row_number().over(Window.orderBy("fetched_at")).alias("version"),
    )
    rounds = versions.select("version", "fetched_at", F.inline(period_array(F.col("payload")))).select(
        "version", "id", "deadline_time"
    )
    newer = rounds.select("version", "id", F.col("deadline_time").alias("new_deadline"), F.lit(True).alias("_new"))
    older = rounds.select(
        (F.col("version") + 1).alias("version"),
        "id",
        F.col("deadline_time").alias("old_deadline"),
        F.lit(True).alias("_old"),
    )
    pairs = newer.join(older, ["version", "id"], "full_outer")
    stamps = versions.select("version", "fetched_at")
    changed = pairs.join(stamps, "version", "inner").where(
        (F.col("version") > 1)
        & (
            F.col("_new").isNull()
            | F.col("_old").isNull()
            | ~F.col("old_deadline").eqNullSafe(F.col("new_deadline"))
        )
    )
    return changed.select(
        "fetched_at", F.col("id").cast("int").alias("id"), "old_deadline", "new_deadline"
    )


@dataclass
class Calendar:
    """One calendar version, checked, ready to assign periods to capture times."""

    periods: DataFrame
    rounds: list
    events: int
    missing: int
    disorder: int
    first_deadline: datetime | None
    first_day: date | None
    last_day: date | None
    bucket_rows: int
    _buckets: DataFrame | None = field(default=None, repr=False)

    @property
    def valid(self) -> bool:
        return self.events > 0 and self.missing == 0 and self.disorder == 0

    @classmethod
    def of(cls, version: DataFrame) -> "Calendar":
        """Read and check one version.

        A calendar is one document in one row, so its rounds are brought to
        the driver once and kept as a local relation: later plans neither
        re-read nor re-parse the document, and the period table they broadcast
        is built from it.  Times travel as microseconds since the epoch, since
        a local time without zone is ambiguous in the hour when clocks go back.
        """
        times = ("deadline_time", "next_deadline_time", "end_time")
        rows = periods(version).withColumns({c: F.unix_micros(c) for c in times}).collect()
        head = [
            r.asDict() | {c: r[c] if r[c] is None else EPOCH + timedelta(microseconds=r[c]) for c in times}
            for r in rows
        ]
        local = version.sparkSession.createDataFrame([tuple(r[c] for c in PERIODS.names) for r in head], PERIODS)
        parsed = [r for r in head if r["deadline_time"] is not None]
        disorder = sum(
            1
            for r in head
            if r["deadline_time"] is not None
            and r["next_deadline_time"] is not None
            and r["next_deadline_time"] <= r["deadline_time"]
        )
        first_day = min((r["deadline_time"].date() for r in parsed), default=None)
        last_day = max((r["deadline_time"].date() for r in parsed), default=None)
        span = (last_day - first_day).days + 1 if parsed else 0
        return cls(
            periods=local,
            rounds=head,
            events=len(head),
            missing=len(head) - len(parsed),
            disorder=disorder,
            first_deadline=min((r["deadline_time"] for r in parsed), default=None),
            first_day=first_day,
            last_day=last_day,
            bucket_rows=span + len(head),
        )

    @classmethod
    def latest(cls, calendar_feeds: DataFrame) -> "Calendar":
        return cls.of(latest_version(calendar_feeds))

    @classmethod
    def latest_valid(cls, calendar_feeds: DataFrame) -> "Calendar":
        """The newest version that can assign periods; a broken newer one is passed over."""
        usable = validate_calendar(calendar_feeds).where("valid").select("fetched_at")
        return cls.latest(calendar_feeds.join(usable, "fetched_at", "left_semi"))

    @classmethod
    def previous(cls, calendar_feeds: DataFrame) -> "Calendar":
        return cls.of(previous_version(calendar_feeds))

    def require_valid(self) -> "Calendar":
        """Refuse a calendar that would make period lookup ambiguous or incomplete."""
        if not self.valid:
            raise InvalidCalendar(
                f"calendar has {self.events} rounds, {self.missing} without a usable deadline "
                f"and {self.disorder} out of order"
            )
        return self

    def spans_of(self, labels: list[str]) -> list[tuple[datetime, datetime | None]]:
        """[start, stop) of each period with one of these labels; stop is None when open-ended."""
        return [
            (r["deadline_time"], r["next_deadline_time"])
            for r in self.rounds
            if r["gameweek"] in set(labels) and r["deadline_time"] is not None
        ]

    def buckets(self) -> DataFrame:
        """(day, period) pairs: every UTC day a period touches, for the equi-join."""
        if self._buckets is None:
            self._buckets = self._build_buckets()
        return self._buckets

    def _separate_periods(self) -> DataFrame:
        """Periods without overlaps: where several cover a time, only the first in array order keeps it."""
        spans = [r for r in self.rounds if r["deadline_time"] is not None]
        edges = sorted({r[c] for r in spans for c in ("deadline_time", "next_deadline_time")} - {None})
        pieces = []
        for start, stop in zip(edges, [*edges[1:], None], strict=True):
            covering = (r for r in spans if r["deadline_time"] <= start and (r["next_deadline_time"] is None or r["next_deadline_time"] > start))
            if first := next(covering, None):
                pieces.append(first | {"deadline_time": start, "next_deadline_time": stop})
        return self.periods.sparkSession.createDataFrame([tuple(r[c] for c in PERIODS.names) for r in pieces], PERIODS)

    def _build_buckets(self) -> DataFrame:
        last_day = F.lit(self.last_day)
        periods = self.periods if self.valid else self._separate_periods()
        usable = periods.where(
            F.col("deadline_time").isNotNull()
            & (F.col("next_deadline_time").isNull() | (F.col("next_deadline_time") > F.col("deadline_time")))
        )
        end_day = F.coalesce(utc_day(F.col("next_deadline_time")), last_day)
        first_day = utc_day(F.col("deadline_time"))
        return usable.select(
            F.explode(F.sequence(first_day, F.greatest(end_day, first_day))).alias("_day"),
            F.col("pos").alias("_pos"),
            F.col("id").alias("_period_id"),
            F.col("gameweek").alias("_label"),
            F.col("deadline_time").alias("_start"),
            F.col("next_deadline_time").alias("_stop"),
        )

    def _bucket_of(self, ts: Column) -> Column:
        return F.least(F.greatest(utc_day(ts), F.lit(self.first_day)), F.lit(self.last_day))

    def match(self, df: DataFrame, ts_col: str = "update") -> DataFrame:
        """Left join of ``df`` to the periods containing ``ts_col``.

        Adds ``_pos``, ``_period_id`` and ``_label`` (NULL when no period
        contains the time).  On a valid calendar a time matches at most one
        period.  On an invalid one periods can overlap; a time in several of
        them belongs to the first in array order.  So no row is multiplied.
        """
        if self.first_day is None:
            return (
                df.withColumn("_pos", F.lit(None).cast("int"))
                .withColumn("_period_id", F.lit(None).cast("int"))
                .withColumn("_label", F.lit(None).cast("string"))
            )
        buckets = self.buckets()
        if self.bucket_rows <= MAX_BROADCAST_BUCKETS:
            buckets = F.broadcast(buckets)
        keyed = df.withColumn("_day", self._bucket_of(F.col(ts_col)))
        ts = keyed[ts_col]
        cond = (
            (keyed["_day"] == buckets["_day"])
            & (ts >= buckets["_start"])
            & (buckets["_stop"].isNull() | (ts < buckets["_stop"]))
        )
        joined = keyed.join(buckets, cond, "left")
        return joined.drop(keyed["_day"]).drop(buckets["_day"]).drop("_start", "_stop")

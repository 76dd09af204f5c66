"""Scalar rules of the standings model, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Progress words stored in the log and the symbols the standings report shows.
PROGRESS_UP = "green"
PROGRESS_DOWN = "red"
SYMBOL_UP = "🟢⬆️"
SYMBOL_DOWN = "🔴⬇️"
SYMBOL_SAME = "➖"
BEST = "best"
LABEL_PREFIX = "GW"


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; a missing part counts as ''.  No trimming."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def rank_progress(rank: Column, last_rank: Column) -> Column:
    """'green' when the rank improved, 'red' when it worsened, '' otherwise or when unknown."""
    return (
        F.when(rank < last_rank, F.lit(PROGRESS_UP))
        .when(rank > last_rank, F.lit(PROGRESS_DOWN))
        .otherwise(F.lit(""))
    )


def best_flag(points: Column, top_points: Column) -> Column:
    """'best' on every row that has the snapshot's top score (ties included), else ''."""
    return F.when(points == top_points, F.lit(BEST)).otherwise(F.lit(""))


def gameweek_label(event_id: Column) -> Column:
    """'GW' followed by the unpadded event id."""
    return F.concat(F.lit(LABEL_PREFIX), event_id.cast("string"))


def gameweek_number(label: Column) -> Column:
    """The number after the 'GW' prefix, NULL for a blank or foreign label."""
    return F.substring(label, 3, 1 << 20).try_cast("int")


# Date, time and 'Z' or an offset; anything less does not name an instant.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})$"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with 'Z' or a numeric offset to an instant; NULL for anything else."""
    with_seconds = F.regexp_replace(text, r"T(\d{2}:\d{2})(Z|[+-])", "T$1:00$2")
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(with_seconds))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


# Text form of an instant, such as 2025-08-22T00:00:00+00:00.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxx"


def format_instant(ts: Column) -> Column:
    """Instant to text such as 2025-08-22T00:00:00+00:00."""
    return F.date_format(ts, INSTANT_FORMAT)


def period_end(next_deadline: Column) -> Column:
    """Last second of a period: the next deadline minus one second; NULL stays NULL."""
    return next_deadline - F.expr("INTERVAL 1 SECOND")


def progress_symbol(progress: Column) -> Column:
    """Symbol for a progress word; NULL for anything that is not a known word."""
    return (
        F.when(progress == PROGRESS_UP, F.lit(SYMBOL_UP))
        .when(progress == PROGRESS_DOWN, F.lit(SYMBOL_DOWN))
        .when(progress == "", F.lit(SYMBOL_SAME))
    )

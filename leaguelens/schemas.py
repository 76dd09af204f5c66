"""Declared schemas of the inputs, the payload documents and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# One team's line in a league payload's ``standings`` array.
STANDING = T.StructType(
    [
        T.StructField("event_total", T.LongType()),
        T.StructField("last_rank", T.IntegerType()),
        T.StructField("league_entry", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("rank_sort", T.IntegerType()),
        T.StructField("total", T.LongType()),
    ]
)

# The same line in a head-to-head league, where teams meet in matches.
HEAD_TO_HEAD_STANDING = T.StructType(
    [
        T.StructField("league_entry", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("matches_won", T.LongType()),
        T.StructField("matches_drawn", T.LongType()),
        T.StructField("matches_lost", T.LongType()),
        T.StructField("points_for", T.LongType()),
    ]
)

# One team in a league payload's ``league_entries`` array.
ENTRY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("entry_name", T.StringType()),
        T.StructField("player_first_name", T.StringType()),
        T.StructField("player_last_name", T.StringType()),
    ]
)

# Only the two arrays are declared; every other payload field is skipped by
# the parser.
def league_payload(standing: T.StructType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("standings", T.ArrayType(standing)),
            T.StructField("league_entries", T.ArrayType(ENTRY)),
        ]
    )


# The same arrays with elements as JSON text, for documents in which an
# element of another kind keeps an array from being read as declared.
LOOSE_PAYLOAD = T.StructType(
    [
        T.StructField("standings", T.ArrayType(T.StringType())),
        T.StructField("league_entries", T.ArrayType(T.StringType())),
    ]
)

CALENDAR_EVENT = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("deadline_time", T.StringType()),
    ]
)

CALENDAR_PAYLOAD = T.StructType([T.StructField("events", T.ArrayType(CALENDAR_EVENT))])

LEAGUE_FEEDS = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

CALENDAR_FEEDS = T.StructType(
    [T.StructField("fetched_at", T.TimestampType()), T.StructField("payload", T.StringType())]
)

HISTORY = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("update", T.TimestampType()),
        T.StructField("event_total", T.LongType()),
        T.StructField("last_rank", T.IntegerType()),
        T.StructField("league_entry", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("rank_sort", T.IntegerType()),
        T.StructField("total", T.LongType()),
    ]
)

# The snapshot log, in stored column order.
SNAPSHOT = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("event_total", T.LongType()),
        T.StructField("last_rank", T.IntegerType()),
        T.StructField("league_entry", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("rank_sort", T.IntegerType()),
        T.StructField("total", T.LongType()),
        T.StructField("entry_name", T.StringType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("update", T.TimestampType()),
        T.StructField("best_gw", T.StringType()),
        T.StructField("progress", T.StringType()),
    ]
)
SNAPSHOT_COLUMNS = SNAPSHOT.fieldNames()

# The gameweek table: the snapshot log's columns plus the period label.
GAMEWEEK = T.StructType(SNAPSHOT.fields + [T.StructField("gameweek", T.StringType())])
GAMEWEEK_COLUMNS = GAMEWEEK.fieldNames()

# Storage-only partition columns.  The log is partitioned by the append that
# wrote the rows (so a replayed stream batch can be rewritten idempotently)
# and by UTC capture date (so readers of recent periods prune old days).
LOG_STORAGE = T.StructType(
    SNAPSHOT.fields
    + [T.StructField("ingest", T.StringType()), T.StructField("update_date", T.DateType())]
)
QUARANTINE = T.StructType(
    LEAGUE_FEEDS.fields
    + [T.StructField("reason", T.StringType()), T.StructField("ingest", T.StringType())]
)

"""League payload documents: validation, standings, entries.

A payload is parsed once with the declared document schema.  Text is read as
the first element of a JSON array whose second and last element is a checksum
of the text.  Trailing text, several documents in a row and text that closes
the array itself all leave something else in that place.  Only where
an array is missing from the result is the document parsed again, element by
element, to tell a missing array from one with an odd element.  All of it is
per-row work: nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguelens import schemas
from leaguelens.functions import full_name

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

#: Field of the element that ends the array in which a payload is parsed.
_CLOSING = "_closing"

MALFORMED = "malformed"
NO_STANDINGS = "no_standings"


def _documents(schema: T.StructType) -> Column:
    """The payload and a closing element read as a JSON array of objects; NULL if it is anything else."""
    closing = F.concat(F.lit(f',{{"{_CLOSING}":'), F.xxhash64("payload").cast("string"), F.lit("}]"))
    text = F.concat(F.lit("["), F.col("payload"), closing)
    return F.from_json(text, T.ArrayType(T.StructType([*schema.fields, T.StructField(_CLOSING, T.LongType())])), _PARSE_OPTIONS)


def _elements(texts: Column, schema: T.StructType) -> Column:
    """Array elements from JSON text; one that is no object has NULL in every field."""
    return F.transform(texts, lambda text: F.from_json(F.coalesce(text, F.lit("{}")), schema, _PARSE_OPTIONS))


def parse_feeds(feeds: DataFrame, standing: T.StructType = schemas.STANDING) -> DataFrame:
    """Add ``doc`` (the typed document, NULL unless it is a JSON object) and ``reason``.

    ``reason`` is NULL for ingestible payloads, else 'malformed' or
    'no_standings'.  ``standing`` names the fields read from each standings
    element.  The two result columns come out of a generator, which
    keeps later filters on them from being pushed below the parse (a pushed
    filter would inline and repeat the JSON parse once per reference).
    """
    documents = F.struct(_documents(schemas.league_payload(standing)).alias("_documents"))
    parsed = feeds.select(*feeds.columns, F.inline(F.array(documents)))
    alone = (F.size("_documents") == 2) & (F.get("_documents", F.lit(1))[_CLOSING] == F.xxhash64("payload"))
    typed = F.when(alone, F.col("_documents")[0])
    partial = typed.isNotNull() & (typed["standings"].isNull() | typed["league_entries"].isNull())
    parsed = parsed.withColumn("_loose", F.when(partial, _documents(schemas.LOOSE_PAYLOAD)[0]))
    standings = F.coalesce(typed["standings"], _elements(F.col("_loose.standings"), standing))
    entries = F.coalesce(typed["league_entries"], _elements(F.col("_loose.league_entries"), schemas.ENTRY))
    doc = F.when(typed.isNotNull(), F.struct(standings.alias("standings"), entries.alias("league_entries")))
    reason = F.when(typed.isNull(), F.lit(MALFORMED)).when(standings.isNull(), F.lit(NO_STANDINGS))
    return parsed.select(
        *feeds.columns, F.inline(F.array(F.struct(doc.alias("doc"), reason.alias("reason"))))
    )


def validate_payloads(feeds: DataFrame) -> DataFrame:
    """Every payload that cannot be ingested, with the reason, for quarantine."""
    return (
        parse_feeds(feeds)
        .where(F.col("reason").isNotNull())
        .select("league_id", "fetched_at", "landed_at", "reason")
    )


def rejected_payloads(parsed: DataFrame) -> DataFrame:
    """Rejected rows of an already parsed feed, payload text kept."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "league_id", "fetched_at", "landed_at", "payload", "reason"
    )


def read_standings(feeds: DataFrame) -> DataFrame:
    """One typed row per standings element of every ingestible payload."""
    valid = parse_feeds(feeds).where(F.col("reason").isNull())
    exploded = valid.select(
        "league_id",
        "fetched_at",
        "landed_at",
        F.posexplode("doc.standings").alias("pos", "s"),
    )
    return exploded.select(
        "league_id",
        "fetched_at",
        "landed_at",
        F.col("pos").cast("int").alias("pos"),
        *[F.col(f"s.{f.name}").alias(f.name) for f in schemas.STANDING.fields],
    )


def _entries_counting(parsed: DataFrame) -> Column:
    return F.col("doc").isNotNull() & F.col("doc.league_entries").isNotNull()


def read_entries(feeds: DataFrame) -> DataFrame:
    """One row per team entry of every payload that holds an entries array."""
    parsed = parse_feeds(feeds)
    exploded = parsed.where(_entries_counting(parsed)).select(
        "league_id", "fetched_at", F.explode("doc.league_entries").alias("e")
    )
    return exploded.select(
        "league_id",
        "fetched_at",
        F.col("e.id").alias("id"),
        F.col("e.entry_name").alias("entry_name"),
        F.col("e.player_first_name").alias("player_first_name"),
        F.col("e.player_last_name").alias("player_last_name"),
        full_name(F.col("e.player_first_name"), F.col("e.player_last_name")).alias("player_name"),
    )


def latest_per_league(parsed: DataFrame, *columns: Column) -> DataFrame:
    """Per league, ``latest``: ``columns`` of its latest payload.

    Latest = greatest ``fetched_at``, then least ``landed_at``.  The choice is
    a ``max_by`` aggregate per league, so each map task keeps one candidate
    per league before the shuffle, however many polls a league has.
    """
    order_key = F.struct(F.col("fetched_at"), (-F.unix_micros("landed_at")).alias("early_landing"))
    return parsed.groupBy("league_id").agg(F.max_by(F.struct(*columns), order_key).alias("latest"))


def current_entries(feeds: DataFrame) -> DataFrame:
    """Each league's team dimension as listed by its latest payload holding entries."""
    return entries_from_parsed(parse_feeds(feeds))


def entries_from_parsed(parsed: DataFrame) -> DataFrame:
    """``current_entries`` of an already parsed feed."""
    latest = latest_per_league(
        parsed.where(_entries_counting(parsed)), F.col("fetched_at"), F.col("doc.league_entries").alias("entries")
    )
    exploded = latest.select(
        "league_id",
        F.col("latest.fetched_at").alias("fetched_at"),
        F.explode("latest.entries").alias("e"),
    )
    return exploded.select(
        "league_id",
        "fetched_at",
        F.col("e.id").alias("id"),
        F.col("e.entry_name").alias("entry_name"),
        full_name(F.col("e.player_first_name"), F.col("e.player_last_name")).alias("player_name"),
    )


def head_to_head_table(feeds: DataFrame) -> DataFrame:
    """Current table of every head-to-head league: matches won, drawn and lost, and points for.

    Each league is read from its latest payload that declares head-to-head
    scoring and holds standings.  A team listed twice counts by its first
    element, and so does an entry; a team without an entry has NULL names.
    """
    parsed = parse_feeds(feeds, schemas.HEAD_TO_HEAD_STANDING)
    usable = parsed.where(F.col("reason").isNull() & (F.get_json_object("payload", "$.league.scoring") == "h"))
    latest = latest_per_league(usable, F.col("fetched_at"), F.col("doc"))
    listed = latest.select(
        "league_id", "latest.fetched_at", "latest.doc.league_entries", F.posexplode("latest.doc.standings").alias("pos", "s")
    )
    entry = F.get(F.filter("league_entries", lambda e: e["id"] == F.col("s.league_entry")), F.lit(0))
    teams = listed.where("s.league_entry IS NOT NULL").select("*", entry.alias("e"), F.col("s.league_entry"))
    first = teams.groupBy("league_id", "league_entry").agg(F.min_by(F.struct("fetched_at", "s", "e"), "pos").alias("t"))
    name = full_name(F.col("t.e.player_first_name"), F.col("t.e.player_last_name"))
    return first.select(
        "league_id",
        "league_entry",
        "t.fetched_at",
        "t.e.entry_name",
        F.when(F.col("t.e").isNotNull(), name).alias("player_name"),
        *[f"t.s.{f}" for f in schemas.HEAD_TO_HEAD_STANDING.fieldNames() if f != "league_entry"],
    )

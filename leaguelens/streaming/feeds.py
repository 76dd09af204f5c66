"""Continuous ingest of landed league payloads.

The landing folder is read with the Parquet file source; its checkpoint
records which files each micro-batch took, so a restarted query resumes
after the last committed batch.  Batches are handled in ``foreachBatch``:

* every batch writes its snapshot rows as the whole content of the log's
  ``ingest`` partition named after the batch, so a batch replayed after a
  failure replaces its own rows instead of adding a second copy;
* rejected payloads go to quarantine the same way;
* when a gameweek table is maintained, the batch then refreshes exactly the
  gameweeks its rows fall in.  Those gameweeks are recomputed from the
  whole log, so late rows and redeliveries end up as a full rebuild would
  have them, and the stored table is the only state.  The calendar may be a
  function, called for every batch, so a running stream follows its changes.
  Given the folder where calendars land, a new one starts a batch of its own.

Freshness is the one true streaming aggregate: a ``max`` per league kept in
the state store, written out in full after each batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leaguelens import schemas
from leaguelens.operators.reports import last_update
from leaguelens.operators.snapshots import build_snapshots
from leaguelens.plans.jobs import append_snapshots, daily_run
from leaguelens.session import path_exists
from leaguelens.sources.calendar import Calendar


def feed_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed payload files as a stream, with the declared feed schema."""
    reader = spark.readStream.schema(schemas.LEAGUE_FEEDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


#: Marks rows that only tell of a new calendar.
_CALENDAR = "_calendar_landed"


def with_calendar_arrivals(feeds: DataFrame, calendar_path: str) -> DataFrame:
    """The stream with a row for each calendar version that lands, so that it starts a batch without any payload."""
    versions = feeds.sparkSession.readStream.schema(schemas.CALENDAR_FEEDS).parquet(calendar_path)
    arrivals = versions.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.LEAGUE_FEEDS), F.lit(True).alias(_CALENDAR))
    return feeds.withColumn(_CALENDAR, F.lit(False)).unionByName(arrivals)


@dataclass
class FeedBatchWriter:
    """``foreachBatch`` handler: exactly-once log append, quarantine, optional refresh."""

    spark: SparkSession
    name: str
    log_path: str
    quarantine_path: str
    table_path: str | None = None
    calendar: Calendar | Callable[[], Calendar] | None = None

    def ingest_id(self, batch_id: int) -> str:
        """Partition of one batch: unique to the stream's checkpoint, and the same when a batch is replayed."""
        query = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "manual"
        return f"{self.name}-{query}-batch-{batch_id:010d}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ingest_id = self.ingest_id(batch_id)
        if _CALENDAR in batch.columns:
            batch = batch.where(~F.col(_CALENDAR)).drop(_CALENDAR)
        if self.table_path is None:
            append_snapshots(
                self.spark, batch, self.log_path, self.quarantine_path, ingest_id, exactly_once=True
            )
        else:
            daily_run(
                self.spark,
                batch,
                self.calendar() if callable(self.calendar) else self.calendar,
                self.log_path,
                self.table_path,
                self.quarantine_path,
                ingest_id,
                exactly_once=True,
            )


def trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_feed_ingest(
    spark: SparkSession,
    landing_path: str,
    checkpoint_path: str,
    log_path: str,
    quarantine_path: str,
    table_path: str | None = None,
    calendar: Calendar | Callable[[], Calendar] | None = None,
    name: str = "feeds",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    calendar_path: str | None = None,
) -> StreamingQuery:
    """Start ingesting the landing folder into the log (and the gameweek table, if given).

    With ``calendar_path``, the folder where calendar versions land, a new
    version also updates the table when no payload arrives.  A stream keeps
    this choice for as long as it keeps its checkpoint.
    """
    if table_path is not None:
        if calendar is None:
            raise ValueError("a calendar is needed to maintain the gameweek table")
        (calendar() if callable(calendar) else calendar).require_valid()
    handler = FeedBatchWriter(spark, name, log_path, quarantine_path, table_path, calendar)
    stream = feed_stream(spark, landing_path, max_files_per_trigger)
    if calendar_path is not None:
        stream = with_calendar_arrivals(stream, calendar_path)
    writer = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_path)
    )
    return trigger(writer, available_now, interval).start()


def start_freshness(
    spark: SparkSession,
    landing_path: str,
    checkpoint_path: str,
    freshness_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the newest capture time per league of the streamed payloads.

    The per-league maximum lives in the state store; after each batch the
    complete result replaces the stored freshness table.  The state holds
    one row per league, so ``state_partitions`` may size it below the
    session's shuffle partitions; a stateful stream records this number in
    its checkpoint when it first starts and keeps it across restarts.
    """
    snapshots = build_snapshots(feed_stream(spark, landing_path, max_files_per_trigger))
    freshest = last_update(snapshots)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(freshness_path)

    writer = (
        freshest.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
    )
    if state_partitions is None:
        return trigger(writer, available_now, interval).start()
    # The stream copies the session's settings when it starts.
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return trigger(writer, available_now, interval).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


FRESHNESS = "league_id BIGINT, last_update TIMESTAMP"


def read_freshness(spark: SparkSession, freshness_path: str) -> DataFrame:
    """The stored freshness table; empty until the first batch has run."""
    if not path_exists(spark, freshness_path):
        return spark.createDataFrame([], FRESHNESS)
    return spark.read.schema(FRESHNESS).parquet(freshness_path)


def combined_freshness(log: DataFrame, streamed: DataFrame) -> DataFrame:
    """Freshness over the stored log and the streamed snapshots together."""
    both = last_update(log).unionByName(streamed.select("league_id", "last_update"))
    return both.groupBy("league_id").agg(F.max("last_update").alias("last_update"))

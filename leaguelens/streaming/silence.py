"""Alerts about leagues that have gone silent, kept while payloads stream in.

A league is heard from when a usable payload of it lands.  After every
micro-batch each league's last such moment is compared with the newest landing
of any payload, so an alert does not wait for the silent league itself.

A batch writes its state, one row per league, and the silences that ended in
it as partitions named after the batch.  It reads the state of the batch
before, so a batch repeated after a failure writes the same rows again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leaguelens.operators.reports import last_update
from leaguelens.session import path_exists
from leaguelens.sources.payloads import parse_feeds
from leaguelens.streaming.feeds import feed_stream, trigger

#: Two missed daily runs.
SILENT_AFTER = "INTERVAL 48 HOURS"
_STATE = "league_id LONG, heard_at TIMESTAMP, now TIMESTAMP, batch LONG"
_ENDED = "league_id LONG, silent_since TIMESTAMP, heard_again TIMESTAMP, batch LONG"


def heard_from(feeds: DataFrame) -> DataFrame:
    """``league_id, heard_at`` of every payload with standings, and ``now``: when it landed, usable or not."""
    parsed = parse_feeds(feeds)
    usable = F.col("reason").isNull() & (F.size("doc.standings") > 0)
    return parsed.select("league_id", F.when(usable, F.col("landed_at")).alias("heard_at"), F.col("landed_at").alias("now"))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _write(rows: DataFrame, path: str, batch: int) -> None:
    writer = rows.withColumn("batch", F.lit(batch)).hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch").parquet(path)


@dataclass
class SilenceWatch:
    """``foreachBatch`` handler that follows each league from one batch to the next."""

    spark: SparkSession
    path: str

    def start_from(self, log: DataFrame) -> None:
        """Watch the leagues of the stored log from their newest capture on."""
        known = last_update(log).select("league_id", F.col("last_update").alias("heard_at"), F.lit(None).cast("timestamp").alias("now"))
        _write(known, f"{self.path}/state", -1)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = _read(self.spark, f"{self.path}/state", _STATE).where(F.col("batch") == batch_id - 1).drop("batch")
        moments = before.unionByName(heard_from(batch)).persist()
        in_time = Window.partitionBy("league_id").orderBy("heard_at")
        now = moments.select(F.max("now")).scalar()
        heard = moments.where("heard_at IS NOT NULL").select("league_id", "heard_at").distinct().withColumn("now", now)
        # The stored log may know of captures later than the payloads that have landed so far.
        past, ahead = heard.where("heard_at <= now"), heard.where("heard_at > now")
        gaps = past.select("league_id", F.col("heard_at").alias("silent_since"), F.lead("heard_at").over(in_time).alias("heard_again"))
        _write(gaps.where(f"heard_again > silent_since + {SILENT_AFTER}"), f"{self.path}/ended", batch_id)
        latest = past.groupBy("league_id").agg(F.max("heard_at").alias("heard_at"), F.max("now").alias("now"))
        _write(latest.unionByName(ahead), f"{self.path}/state", batch_id)
        moments.unpersist()


def silent_leagues(spark: SparkSession, path: str) -> DataFrame:
    """All alerts so far: ``heard_again`` is NULL while a league is still silent."""
    state = _read(spark, f"{path}/state", _STATE)
    newest = state.select(F.max("batch")).scalar()
    silent = state.where((F.col("batch") == newest) & F.expr(f"now > heard_at + {SILENT_AFTER}"))
    still = silent.select("league_id", F.col("heard_at").alias("silent_since"), F.lit(None).cast("timestamp").alias("heard_again"))
    alerts = _read(spark, f"{path}/ended", _ENDED).drop("batch").unionByName(still)
    return alerts.select("league_id", "silent_since", F.expr(f"silent_since + {SILENT_AFTER}").alias("alert_at"), "heard_again")


def start_silence_watch(
    spark: SparkSession, landing_path: str, checkpoint_path: str, path: str, log: DataFrame | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Watch a landing folder for silent leagues; ``log`` adds the leagues of the stored log when the watch first starts."""
    watch = SilenceWatch(spark, path)
    if log is not None and not path_exists(spark, f"{path}/state"):
        watch.start_from(log)
    stream = feed_stream(spark, landing_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint_path)
    return trigger(writer, available_now, interval).start()

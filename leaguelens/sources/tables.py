"""Input tables and the two stored tables (snapshot log, gameweek table).

Stored tables are Parquet folders read with a declared schema, so an empty
or partition-less folder still reads back with the right columns.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens import schemas
from leaguelens.functions import utc_day
from leaguelens.session import path_exists
from leaguelens.sources.log_parts import log_parts, merged_days, merges, read_parts

INPUT_SCHEMAS = {
    "league_feeds": schemas.LEAGUE_FEEDS,
    "head_to_head_feeds": schemas.LEAGUE_FEEDS,
    "calendar_feeds": schemas.CALENDAR_FEEDS,
    "history_standings": schemas.HISTORY,
    "standings_log": schemas.SNAPSHOT,
    "spring_log": schemas.SNAPSHOT,
}


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed input table ``<base_dir>/<name>.parquet``, columns selected by name."""
    if name == "history_standings":
        return read_history(spark, f"{base_dir.rstrip('/')}/{name}.parquet")
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    schema = INPUT_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Hand-entered past standings (a Parquet table), with the declared columns."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.HISTORY.fields])


# ---------------------------------------------------------------- snapshot log

# Storage layout of the log: UTC capture date first, so a reader of a time
# range opens only those date folders; then the append that wrote the rows.
LOG_PARTITIONS = ("update_date", "ingest")


def new_ingest_id(prefix: str = "run") -> str:
    """Identifier of one append; each append writes its own ``ingest`` partition."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def ensure_log(spark: SparkSession, log_path: str) -> None:
    """Create the snapshot log, empty and with its schema, if it does not exist."""
    if not path_exists(spark, log_path):
        (
            spark.createDataFrame([], schemas.LOG_STORAGE)
            .write.mode("ignore")
            .partitionBy(*LOG_PARTITIONS)
            .parquet(log_path)
        )


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The snapshot log with its twelve columns; storage partitions are hidden.

    A log that does not exist yet reads as empty.
    """
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], schemas.SNAPSHOT)
    if done := merges(spark, log_path):
        return read_parts(spark, log_parts(spark, log_path, done))
    return spark.read.schema(schemas.LOG_STORAGE).parquet(log_path).select(*schemas.SNAPSHOT_COLUMNS)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a table's first partition column, from one listing of its top level."""
    if not path_exists(spark, path):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(root) if s.isDirectory()]
    return [n.split("=", 1)[1] for n in names if n.startswith(f"{column}=")]


def log_days(spark: SparkSession, log_path: str) -> list[date]:
    """The UTC days on which the log holds captures."""
    values = partition_values(spark, log_path, "update_date")
    return [date.fromisoformat(d) for d in values if d[:1].isdigit()]


def days_within(days: list[date], spans: list[tuple[datetime, datetime | None]]) -> list[date]:
    """Those days that any of the spans [start, stop) touches; stop None leaves a span open."""
    bounds = [(_utc_day(start), _utc_day(stop) if stop is not None else date.max) for start, stop in spans]
    return [d for d in days if any(first <= d <= last for first, last in bounds)]


def _utc_day(instant: datetime) -> date:
    return instant.astimezone(timezone.utc).date()


def read_log_days(spark: SparkSession, log_path: str, days: list[date]) -> DataFrame:
    """Log rows captured on the given UTC days; no other date folder is listed or opened."""
    if not days:
        return spark.createDataFrame([], schemas.SNAPSHOT)
    if done := merges(spark, log_path):
        return read_parts(spark, log_parts(spark, log_path, done, {d.isoformat() for d in days}))
    folders = [f"{log_path}/update_date={d.isoformat()}" for d in days]
    files = spark.read.schema(schemas.LOG_STORAGE).option("basePath", log_path).parquet(*folders)
    return files.select(*schemas.SNAPSHOT_COLUMNS)


def _log_rows(snapshots: DataFrame, ingest_id: str) -> DataFrame:
    """Rows in storage layout.  The rebalance hint lets adaptive execution give
    each date partition a few well-sized files: busy days are split across
    tasks, quiet ones merged."""
    return snapshots.select(
        *[F.col(c) for c in schemas.SNAPSHOT_COLUMNS],
        F.lit(ingest_id).alias("ingest"),
        utc_day(F.col("update")).alias("update_date"),
    ).hint("rebalance", "update_date")


def append_to_log(
    spark: SparkSession, snapshots: DataFrame, log_path: str, ingest_id: str | None = None
) -> str:
    """Append snapshot rows to the log in append mode, columns matched by name.

    Existing files are never touched; the rows land in a new ``ingest``
    partition, so a given ``ingest_id`` must be a new one.  Returns the ingest id.
    """
    ensure_log(spark, log_path)
    ingest_id = ingest_id or new_ingest_id()
    if merged_days(spark, log_path, ingest_id):
        # Partitions of this id have been merged and are no longer read.
        ingest_id = new_ingest_id(ingest_id)
    (
        _log_rows(snapshots, ingest_id)
        .write.mode("append")
        .partitionBy(*LOG_PARTITIONS)
        .parquet(log_path)
    )
    return ingest_id


def put_log_batch(spark: SparkSession, snapshots: DataFrame, log_path: str, ingest_id: str) -> None:
    """Write one batch as the whole content of its ``ingest`` partition.

    Rewriting the same batch replaces its partitions instead of adding rows,
    so a replayed stream batch lands exactly once.  Dates for which the batch
    has been merged with others hold its rows already and are left out.
    """
    ensure_log(spark, log_path)
    if days := merged_days(spark, log_path, ingest_id):
        snapshots = snapshots.where(~utc_day(F.col("update")).isin(days))
    (
        _log_rows(snapshots, ingest_id)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*LOG_PARTITIONS)
        .parquet(log_path)
    )


# ------------------------------------------------------------- gameweek table


def read_gameweek_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored gameweek table; a missing table reads as empty."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schemas.GAMEWEEK)
    return spark.read.schema(schemas.GAMEWEEK).parquet(table_path).select(*schemas.GAMEWEEK_COLUMNS)


def stored_gameweeks(spark: SparkSession, table_path: str) -> set[str]:
    """Labels of the gameweeks that the stored table has a partition for."""
    return set(partition_values(spark, table_path, "gameweek"))


# Periods under which the stored table was computed, kept beside its partitions (readers skip the name).
PERIODS_FOLDER = "_periods"
STORED_PERIODS = "gameweek STRING, deadline_time TIMESTAMP, next_deadline_time TIMESTAMP"


def stored_periods(spark: SparkSession, table_path: str) -> DataFrame:
    """The periods that the stored gameweek table follows; empty if none were recorded."""
    path = f"{table_path}/{PERIODS_FOLDER}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED_PERIODS)
    return spark.read.schema(STORED_PERIODS).parquet(path)


def store_periods(periods: DataFrame, table_path: str) -> None:
    """Record the periods of the gameweek table, once its rows follow them."""
    columns = periods.select("gameweek", "deadline_time", "next_deadline_time")
    columns.coalesce(1).write.mode("overwrite").parquet(f"{table_path}/{PERIODS_FOLDER}")


# Parts of the log whose rows the table takes into account, kept like its periods.
COVERED_FOLDER = "_covered"
COVERED = "part STRING, whole BOOLEAN"


def covered_parts(spark: SparkSession, table_path: str) -> tuple[set[str] | None, bool]:
    """Keys of the log parts that the stored table covers, None if they were never recorded.

    Also whether it takes each of their rows into account.  A refresh by capture
    times alone may have passed over some.
    """
    path = f"{table_path}/{COVERED_FOLDER}"
    if not path_exists(spark, path):
        return None, False
    rows = spark.read.schema(COVERED).parquet(path).collect()
    return {r.part for r in rows}, bool(rows) and all(r.whole for r in rows)


def store_covered_parts(spark: SparkSession, keys: set[str], table_path: str, whole: bool) -> None:
    """Record the covered parts, once the table's rows take them into account."""
    parts = spark.createDataFrame([(key, whole) for key in sorted(keys)], COVERED)
    parts.coalesce(1).write.mode("overwrite").parquet(f"{table_path}/{COVERED_FOLDER}")


def overwrite_gameweek_table(table: DataFrame, table_path: str) -> None:
    """Replace the whole gameweek table, also when ``table`` has no rows."""
    (
        table.select(*schemas.GAMEWEEK_COLUMNS)
        .hint("rebalance", "gameweek")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("gameweek")
        .parquet(table_path)
    )


def overwrite_gameweeks(rows: DataFrame, table_path: str) -> None:
    """Replace only the gameweek partitions present in ``rows``."""
    (
        rows.select(*schemas.GAMEWEEK_COLUMNS)
        .hint("rebalance", "gameweek")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("gameweek")
        .parquet(table_path)
    )


# ------------------------------------------------------------------ quarantine


def quarantine_rows(spark: SparkSession, rejected: DataFrame, path: str, ingest_id: str) -> None:
    """Keep rejected payloads with their text and reason, one partition per append."""
    (
        rejected.select(
            "league_id", "fetched_at", "landed_at", "payload", "reason", F.lit(ingest_id).alias("ingest")
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest")
        .parquet(path)
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.QUARANTINE)
    return spark.read.schema(schemas.QUARANTINE).parquet(path)

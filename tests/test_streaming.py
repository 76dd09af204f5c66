"""The feed stream lands every batch once, survives a restart and keeps the table current."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from leaguelens.operators import gameweeks
from leaguelens.operators.snapshots import build_snapshots
from leaguelens.queries import Inputs
from leaguelens.session import new_workspace
from leaguelens.sources import payloads
from leaguelens.sources import tables
from leaguelens.plans import jobs
from leaguelens.streaming import feeds as streams
from tests.compare import spark_rows


def multiset(df):
    return Counter(spark_rows(df))


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return Inputs(spark, str(data_dir / "sf0.001"))


def land(inputs, landing, early: bool, split):
    part = inputs.feeds.where((F.col("landed_at") < split) if early else (F.col("landed_at") >= split))
    part.coalesce(1).write.mode("append").parquet(landing)


def run_to_end(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_with_restart_equals_batch(spark, inputs):
    calendar = inputs.calendar()
    root = new_workspace(spark, "test-stream")
    log, table, quarantine = f"{root}/log", f"{root}/table", f"{root}/quarantine"
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    tables.append_to_log(spark, inputs.log, log, "seed")
    jobs.rebuild_gameweeks(inputs.log, calendar, table)
    split = inputs.feeds.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    for early in (True, False):
        land(inputs, landing, early, split)
        run_to_end(
            streams.start_feed_ingest(
                spark, landing, checkpoint, log, quarantine, table, calendar, name="t", max_files_per_trigger=1
            )
        )
    expected_log = inputs.log.unionByName(build_snapshots(inputs.feeds))
    assert multiset(tables.read_log(spark, log)) == multiset(expected_log)
    assert multiset(tables.read_gameweek_table(spark, table)) == multiset(
        gameweeks.gameweek_table(expected_log, calendar)
    )
    rejected = tables.read_quarantine(spark, quarantine).select("league_id", "fetched_at", "landed_at", "reason")
    assert multiset(rejected) == multiset(payloads.validate_payloads(inputs.feeds))


def test_replayed_batch_lands_once(spark, inputs):
    root = new_workspace(spark, "test-replay")
    log, quarantine = f"{root}/log", f"{root}/quarantine"
    writer = streams.FeedBatchWriter(spark, "t", log, quarantine)
    writer(inputs.feeds, 7)
    writer(inputs.feeds, 7)
    assert multiset(tables.read_log(spark, log)) == multiset(build_snapshots(inputs.feeds))


def test_replayed_batch_leaves_the_table_as_a_rebuild(spark, inputs):
    calendar = inputs.calendar()
    root = new_workspace(spark, "test-replay-table")
    log, table, quarantine = f"{root}/log", f"{root}/table", f"{root}/quarantine"
    writer = streams.FeedBatchWriter(spark, "t", log, quarantine, table, calendar)
    for _ in range(2):
        writer(inputs.feeds, 3)
    assert multiset(tables.read_gameweek_table(spark, table)) == multiset(
        gameweeks.gameweek_table(build_snapshots(inputs.feeds), calendar)
    )


def test_freshness_stream(spark, inputs):
    root = new_workspace(spark, "test-fresh")
    landing, checkpoint, fresh = f"{root}/landing", f"{root}/checkpoint", f"{root}/fresh"
    split = inputs.feeds.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    for early in (True, False):
        land(inputs, landing, early, split)
        run_to_end(streams.start_freshness(spark, landing, checkpoint, fresh, max_files_per_trigger=1))
    got = streams.combined_freshness(inputs.log, streams.read_freshness(spark, fresh))
    both = inputs.log.select("league_id", "update").unionByName(
        build_snapshots(inputs.feeds).select("league_id", "update")
    )
    expected = both.groupBy("league_id").agg(F.max("update").alias("last_update"))
    assert multiset(got) == multiset(expected)

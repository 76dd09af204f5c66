"""Properties of the gameweek table: incremental equals rebuild, replays change nothing,
results ignore input partitioning, leagues are independent."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leaguelens.operators import gameweeks
from leaguelens.plans import jobs
from leaguelens.queries import Inputs
from leaguelens.session import new_workspace
from leaguelens.sources import tables
from tests.compare import spark_rows


def multiset(df):
    return Counter(spark_rows(df))


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return Inputs(spark, str(data_dir / "odd"))


@pytest.mark.parametrize(
    "split",
    [
        datetime(2025, 12, 1, tzinfo=timezone.utc),
        # Inside a gameweek, at an instant that is not a deadline.
        datetime(2026, 1, 20, 13, 17, 5, tzinfo=timezone.utc),
    ],
)
def test_incremental_refresh_equals_rebuild(spark, inputs, split):
    calendar = inputs.calendar()
    root = new_workspace(spark, "prop-refresh")
    log_path, table_path = f"{root}/log", f"{root}/table"
    tables.append_to_log(spark, inputs.log, log_path, "seed")
    jobs.rebuild_gameweeks(inputs.log.where(F.col("update") < F.lit(split)), calendar, table_path)
    result = jobs.refresh_gameweeks(spark, log_path, table_path, calendar)
    assert result.touched_gameweeks
    refreshed = tables.read_gameweek_table(spark, table_path)
    assert multiset(refreshed) == multiset(gameweeks.gameweek_table(inputs.log, calendar))


def test_refresh_leaves_untouched_gameweeks_alone(spark, inputs):
    calendar = inputs.calendar()
    root = new_workspace(spark, "prop-untouched")
    log_path, table_path = f"{root}/log", f"{root}/table"
    split = datetime(2026, 1, 20, tzinfo=timezone.utc)
    tables.append_to_log(spark, inputs.log, log_path, "seed")
    jobs.rebuild_gameweeks(inputs.log.where(F.col("update") < F.lit(split)), calendar, table_path)
    folder = Path(table_path.removeprefix("file:"))
    stamp = {p.name: sorted(f.name for f in p.iterdir()) for p in folder.glob("gameweek=*")}
    result = jobs.refresh_gameweeks(spark, log_path, table_path, calendar)
    after = {p.name: sorted(f.name for f in p.iterdir()) for p in folder.glob("gameweek=*")}
    untouched = set(stamp) - {f"gameweek={g}" for g in result.touched_gameweeks}
    assert untouched
    for name in untouched:
        assert after[name] == stamp[name], name


def test_replaying_a_snapshot_changes_nothing(spark, inputs):
    calendar = inputs.calendar()
    last = inputs.log.agg(F.max("update")).first()[0]
    replayed = inputs.log.unionByName(inputs.log.where(F.col("update") == F.lit(last)))
    assert multiset(gameweeks.gameweek_table(replayed, calendar)) == multiset(
        gameweeks.gameweek_table(inputs.log, calendar)
    )


def test_results_ignore_input_partitioning(spark, inputs):
    calendar = inputs.calendar()
    baseline = multiset(gameweeks.gameweek_table(inputs.log, calendar))
    for n in (1, 7):
        shuffled = inputs.log.repartition(n, F.rand(seed=n))
        assert multiset(gameweeks.gameweek_table(shuffled, calendar)) == baseline


def test_one_league_never_affects_another(spark, inputs):
    calendar = inputs.calendar()
    full = gameweeks.gameweek_table(inputs.log, calendar)
    league = inputs.log.select("league_id").first()[0]
    alone = gameweeks.gameweek_table(inputs.log.where(F.col("league_id") == league), calendar)
    assert multiset(alone) == multiset(full.where(F.col("league_id") == league))

"""Shared managers, manager strength and poller outages against plain versions on small invented leagues."""

from __future__ import annotations

import random
import re
from datetime import timedelta
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from leaguelens.operators.managers import manager_strength, shared_managers
from leaguelens.operators.outages import poller_outages
from tests.builders import log_row, log_rows, utc


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def misspelt(rng: random.Random, name: str, times: int) -> str:
    for _ in range(times):
        at = rng.randrange(len(name))
        name = name[:at] + rng.choice(["", "x", "é", name[at] + "o", name[at].upper(), name[at] + " "]) + name[at + 1 :]
    return name


@pytest.mark.parametrize("seed", [1, 2])
def test_shared_managers_equal_all_pairs(spark, seed):
    # Made-up names of every length at which the number of allowed edits changes.
    rng = random.Random(seed)
    base = ["".join(rng.choice("abcdé ñ😀") for _ in range(size)).strip() + "z" for size in (3, 8, 9, 10, 11, 18, 19, 20, 21, 28, 29, 30, 31, 39, 40, 61, 130)]
    names = [misspelt(rng, name, rng.randint(0, len(name) // 10 + 1)) for name in base for _ in range(6)] + base + ["", "  ", None]
    played = [(name, rng.randint(1, 4)) for name in names for _ in range(rng.randint(1, 2))]
    rows = [log_row(league, 1, utc(2025, 8, 20)) | {"player_name": name} for name, league in played]

    leagues: dict[str, set[int]] = {}
    for name, league in played:
        if name and name.strip(" "):
            leagues.setdefault(name, set()).add(league)
    expected = set()
    for a, b in combinations_with_replacement(sorted(leagues), 2):
        form_a, form_b = (re.sub(" +", " ", x.lower()).strip(" ") for x in (a, b))
        distance, both = edits(form_a, form_b), len(leagues[a] | leagues[b])
        if distance <= max(len(form_a), len(form_b)) // 10 and both > 1:
            expected.add((a, b, distance, both))
    got = [tuple(r) for r in shared_managers(log_rows(spark, rows)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert {d for *_, d, _ in expected} >= {0, 1, 2, 3}


def test_manager_strength_solves_the_least_squares(spark):
    rng = random.Random(4)
    rows = []
    for league in range(1, 5):
        managers = [f"M{rng.randint(1, 25)}" for _ in range(9)]
        for number in range(1, 8):
            rows += [
                log_row(league, team, utc(2025, 8, 20), points=rng.randint(10, 90)) | {"player_name": name, "gameweek": f"GW{number}"}
                for team, name in enumerate(managers) if rng.random() < 0.9
            ]
    rows += [log_row(9, 1, utc(2025, 8, 20)) | {"player_name": name, "gameweek": "GW1"} for name in (None, " ", "Alone")]
    kept = [r for r in rows if (r["player_name"] or "").strip()]
    names = sorted({r["player_name"] for r in kept})
    levels = sorted({(r["league_id"], r["gameweek"]) for r in kept})
    design = np.zeros((len(kept) + len(names), len(levels) + len(names)))
    for k, r in enumerate(kept):
        design[k, levels.index((r["league_id"], r["gameweek"]))] = design[k, len(levels) + names.index(r["player_name"])] = 1
    design[len(kept) :, len(levels) :] = np.sqrt(10) * np.eye(len(names))
    points = np.array([r["event_total"] for r in kept] + [0] * len(names), float)
    strengths = np.linalg.lstsq(design, points, rcond=None)[0][len(levels) :] + points[: len(kept)].mean()

    schema = log_rows(spark, []).schema.add("gameweek", "string")
    table = spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)
    got = {r.player_name: r for r in manager_strength(table).collect()}
    assert sorted(got) == names
    for name, strength in zip(names, strengths, strict=True):
        own = [r for r in kept if r["player_name"] == name]
        assert got[name].typical_points == pytest.approx(strength, abs=1e-7)
        assert (got[name].rounds, got[name].leagues) == (len(own), len({r["league_id"] for r in own}))
    assert manager_strength(table.limit(0)).collect() == []


def test_manager_strength_sends_no_table_through_the_driver(spark, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def planned(self, *args, **options):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", planned)
    rows = [log_row(league, 1, utc(2025, 8, 20), points=league * 10) | {"player_name": name, "gameweek": "GW1"} for league in (1, 2) for name in ("A", f"B{league}")]
    schema = log_rows(spark, []).schema.add("gameweek", "string")
    manager_strength(spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema))
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_outages_count_leagues_at_one_instant(spark):
    day = utc(2025, 8, 10)
    # Two leagues go silent at different times of the tenth; the first returns exactly at midnight of the thirteenth.
    hours = {1: [0, 72, 96], 2: [10, 80, 100], 3: [0, 24, 48, 72, 96, 120]}
    rows = [log_row(league, 1, day + timedelta(hours=h)) for league, times in hours.items() for h in times * 2]
    got = [(r.day.day, r.known_leagues, r.overdue_leagues, r.peak_from and (r.peak_from.day, r.peak_from.hour)) for r in poller_outages(log_rows(spark, rows)).orderBy("day").collect()]
    assert got == [(10, 3, 0, None), (11, 3, 2, (11, 22)), (12, 3, 2, (12, 0)), (13, 3, 1, (13, 0)), (14, 3, 0, None), (15, 3, 0, None)]
    assert poller_outages(log_rows(spark, [])).collect() == []

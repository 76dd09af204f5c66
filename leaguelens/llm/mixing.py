"""Mixing sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.storage import prepare, stored

WORDS = r"[^\x20\x09-\x0D]+"
#: Documents rounded together in one group, and leftovers joined at each further level.
GROUP_ROWS = 1024
FAN_IN = 1024
#: Classes of document size; rounding moves copies between documents of about equal size.
SIZE_CLASSES = 128
DRAWN = "doc_id long, source string, size long, copies long, chance double, slot long"


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], most: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, NULL last, get the weights in turn, repeated
    as needed.  They share the total size by weight; a source stops at
    ``most`` times its own size and its excess is shared by the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    free, left = set(order), float(sum(sizes.values()))
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] >= most * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return targets


def pivotal(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> int | None:
    """Round ``chances`` in place, neighbour by neighbour; return the place of the one left over.

    Two fractional chances at a time exchange mass at random, one up and the
    other down by as many words, until one of them is 0 or 1.  This keeps
    every expected value, and the expected words of both together exactly.
    """
    held = None
    for k, draw in enumerate(rng.random(len(chances))):
        if not 0 < chances[k] < 1:
            continue
        if held is None:
            held = k
            continue
        words = sizes[k] / sizes[held]
        up = min(1 - chances[held], chances[k] * words)
        down = min(chances[held], (1 - chances[k]) * words)
        moved = up if draw * (up + down) < down else -down
        for place, change in ((held, moved), (k, -moved / words)):
            chance = chances[place] + change
            chances[place] = round(chance) if abs(chance - round(chance)) < 1e-9 else chance
        held = next((place for place in (held, k) if 0 < chances[place] < 1), None)
    return held


def settle(chances: np.ndarray, sizes: np.ndarray) -> None:
    """Round the last few ``chances`` in place, large documents first, each against the words still owed."""
    owed = 0.0
    for k in np.argsort(-sizes, kind="stable"):
        owed += chances[k] * sizes[k]
        chances[k] = float(owed > sizes[k] / 2)
        owed -= chances[k] * sizes[k]


def _rounder(seed: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda rows: _round_group(rows, seed, last)


def _round_group(rows: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Decide all rows of a group but one; at the top of the tree, all."""
    rows = rows.sort_values(["size", "doc_id"], ignore_index=True)
    source = rows["source"].iloc[0]
    key = zlib.crc32(repr((source, int(rows["slot"].iloc[0]), len(rows))).encode())
    rng = np.random.default_rng([seed, key])
    chances, sizes = rows["chance"].to_numpy(copy=True), rows["size"].to_numpy(np.float64)
    left = None
    if last:
        settle(chances, sizes)
    else:
        wordless = sizes == 0
        chances[wordless] = rng.random(wordless.sum()) < chances[wordless]
        left = pivotal(chances, sizes, rng)
    open_ = np.zeros(len(rows), bool)
    if left is not None:
        open_[left] = True
    rows["copies"] += np.where(open_, 0, np.rint(chances)).astype("int64")
    rows["chance"] = np.where(open_, chances, np.nan)
    return rows


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 11) -> DataFrame:
    """Return ``doc_id, source, size, copies, source_size, target, taken`` for every row of ``docs``.

    ``size`` counts the words of ``text`` (0 if NULL).  Each document of a
    source is wanted target / source size times, at most ``most`` times; the
    whole part is certain, and pivotal rounding turns the fractions into
    copies.  Groups of documents of similar size round in parallel, and the
    one fraction each leaves over goes up a tree of groups.  At its top the
    fractions left are settled from large to small documents, so a source's
    words miss its target by about a small document.  The draw depends on the
    rows and ``seed`` alone.

    Repeated rows are separate documents.  NULL sources form a source of their
    own.  Documents without words are drawn like others and take no words.
    The driver holds one row per source.  Other columns are ignored.
    """
    spark = prepare(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    rows = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size")), "mix-sizes")
    totals = {r.source: r for r in rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()}
    targets = source_targets({s: r.words for s, r in totals.items()}, weights, most)
    groups = {s: math.ceil(r.docs / GROUP_ROWS) for s, r in totals.items()}
    plan = spark.createDataFrame(
        [(s, r.words, targets[s], min(most, targets[s] / r.words) if r.words else 0.0, groups[s]) for s, r in totals.items()],
        "of string, source_size long, target double, rate double, groups long",
    )
    planned = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")))
    size_class = F.least(F.floor(F.log2(F.col("size") + 1) * 4), F.lit(SIZE_CLASSES - 1))
    place = F.pmod(F.xxhash64("doc_id", "size"), F.col("groups"))
    whole = F.floor("rate")
    open_ = planned.select(
        "doc_id", "source", "size", whole.alias("copies"), (F.col("rate") - whole).alias("chance"),
        (size_class * F.col("groups") + place).alias("slot"),
    )
    decided, slots = [], SIZE_CLASSES * max(groups.values(), default=1)
    while True:
        last = slots == 1
        level = stored(open_.groupBy("source", "slot").applyInPandas(_rounder(seed, last), DRAWN), "mix-level")
        decided.append(level.where("chance IS NULL OR isnan(chance)"))
        if last:
            break
        slots = math.ceil(slots / FAN_IN)
        open_ = level.where("chance IS NOT NULL AND NOT isnan(chance)").withColumn("slot", F.floor(F.col("slot") / FAN_IN))
    drawn = decided[0]
    for more in decided[1:]:
        drawn = drawn.unionByName(more)
    return drawn.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "copies", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 11) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``copies``, the times each is to be repeated.

    Rows that share a ``doc_id`` get the smallest number drawn for one of them.
    Rows without ``doc_id`` cannot be told apart and are left out.  A column
    of ``docs`` named ``copies`` is replaced.
    """
    drawn = mix_sources(docs, weights, most, seed).groupBy(F.col("doc_id").alias("_taken_id")).agg(F.min("copies").alias("_copies"))
    taken = drawn.where("_copies > 0")
    return docs.drop("copies").join(taken, F.col("doc_id") == F.col("_taken_id")).drop("_taken_id").withColumnRenamed("_copies", "copies")

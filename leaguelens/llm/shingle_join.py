"""Near-duplicate documents: a Jaccard join on word shingles with rare-first prefixes.

A document is its set of distinct shingles.  Two documents are linked if their
Jaccard similarity reaches a threshold t.  Order all shingles from rare to
frequent; then two linked documents share one of the first n - ceil(t n) + 1
shingles of each, their prefixes, and a join on prefix shingles finds every
link.

How often a shingle occurs is counted over the whole corpus.  Tasks send
shingles to counting groups in packed arrays, and the groups send back only
those that occur in several documents.  The others can be in no intersection,
so the rest of the work needs neither them nor the texts.

All occurrences of a shingle meet in one group, except those of frequent ones,
such as a notice on every page.  These are found and counted beforehand, in
bounded space, and their occurrences are spread over groups of their own.

Copies have equal sets and take part once.  Groups of near copies would still
give a pair for every two members, so the join runs twice: first each document
is compared with one central document for each prefix shingle; then only
documents in different components are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.components import components
from leaguelens.llm.storage import prepare, stored
from leaguelens.llm.tokens import mixed, shingle_sets

#: Shingles that one counting group, and one task before it sends, hold at most on average.
GROUP_SHINGLES = 4_000_000
#: Frequent shingles number no more than this, at any size of the corpus.
MOST_FREQUENT = 1_000_000
#: Shingles that a task holds before it adds them to its counters.
COUNTED_SHINGLES = 1_000_000
#: Bits of a shingle's hash that are sent; the number of its group adds the others.
SENT_BITS = 40
#: Parts of the hash range in which common shingles are counted to bound an intersection.
PARTS = 8


def pack(values: np.ndarray) -> bytes:
    """Unsigned values in as few bytes each as the largest needs; the first byte says how many."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The values that :func:`pack` stored."""
    raw = np.frombuffer(data, np.uint8, offset=1).reshape(-1, data[0])
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, : data[0]] = raw
    return wide.view("<u8").ravel()


def set_summaries(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, low, high`` of every document; equal sets have equal ``low`` and ``high``."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((3, len(batch)), np.int64)
            for row, shingles in shingle_sets(batch.column(1), width):
                sums = [shingles.sum(dtype=np.uint64), mixed(shingles + np.uint64(1)).sum(dtype=np.uint64)]
                found[:, row] = [len(shingles), *np.array(sums, np.uint64).view(np.int64)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], ["doc_id", "n_shingles", "low", "high"])

    return docs.select("doc_id", "text").mapInArrow(summarise, "doc_id long, n_shingles long, low long, high long")


MESSAGE = "place long, side long, base long, docs binary, counts binary, shingles binary, seen binary"


def _message(place: int, side: int, docs: np.ndarray, shingles: np.ndarray, seen: np.ndarray | None = None) -> tuple:
    """One packed row; ``docs`` must be sorted, and is sent once for each document with a count."""
    heads = np.flatnonzero(np.diff(docs, prepend=docs[0] - 1))
    base = docs[0]
    counts = np.diff(np.append(heads, len(docs)))
    return place, side, int(base), pack((docs[heads] - base).astype(np.uint64)), pack(counts), pack(shingles), pack(seen) if seen is not None else None


def _messages(place: np.ndarray, side: int | None, docs: np.ndarray, shingles: np.ndarray, seen: np.ndarray | None = None) -> Iterator[tuple]:
    """A message for every place, from rows in any order."""
    order = np.lexsort((docs, place))
    place, docs, shingles = place[order], docs[order], shingles[order]
    seen = seen[order] if seen is not None else None
    cuts = np.flatnonzero(np.diff(place)) + 1
    for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(place)], strict=True):
        if end > begin:
            part = slice(begin, end)
            yield _message(int(place[begin]), side or 0, docs[part], shingles[part], seen[part] if seen is not None else None)


def _documents(row: NamedTuple) -> np.ndarray:
    """The document of each shingle in a message."""
    return np.repeat(unpack(row.docs).astype(np.int64) + row.base, unpack(row.counts).astype(np.int64))


class Frequent(NamedTuple):
    """Frequent shingles in ascending order, and about how many documents hold each."""

    shingles: np.ndarray
    seen: np.ndarray

    @property
    def codes(self) -> np.ndarray:
        """What is sent for each: its position, with the top bits spread over all parts of the hash range."""
        position = np.arange(len(self.shingles), dtype=np.uint64)
        return position | position % np.uint64(PARTS) << np.uint64(SENT_BITS - 3)


def frequent_shingles(docs: DataFrame, width: int, total: int, least: int) -> Frequent:
    """All shingles that ``least`` documents or more hold, and none that fewer than half as many do.

    Each task keeps a fixed number of counters.  When more shingles want one,
    all counters fall by as much as frees enough of them.  Over all tasks this
    loses at most ``total`` occurrences divided by that number, half of
    ``least``.  At most ``2 * total / least`` shingles are returned.
    """
    counters = max(1, -(-2 * total // least))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        held: list[np.ndarray] = []
        size = 0

        def count() -> None:
            nonlocal kept, counts, size
            found = np.sort(np.concatenate(held))
            heads = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            values = np.concatenate([kept, found[heads]])
            counts = np.concatenate([counts, np.diff(np.append(heads, len(found)))])
            order = np.argsort(values, kind="stable")
            values, counts = values[order], counts[order]
            heads = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
            kept, counts = values[heads], np.add.reduceat(counts, heads)
            if len(kept) > counters:
                counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
                kept, counts = kept[counts > 0], counts[counts > 0]
            held.clear()
            size = 0

        for batch in batches:
            for _, shingles in shingle_sets(batch.column(0), width):
                held.append(shingles)
                size += len(shingles)
                if size >= max(COUNTED_SHINGLES, counters):
                    count()
        if size:
            count()
        yield pa.RecordBatch.from_arrays([pa.array(kept.view(np.int64)), pa.array(counts)], ["shingle", "seen"])

    tallies = docs.select("text").mapInArrow(tally, "shingle long, seen long")
    rows = tallies.groupBy("shingle").agg(F.sum("seen").alias("seen")).where(F.col("seen") * 2 >= least).toPandas()
    shingles = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return Frequent(shingles[order], rows["seen"].to_numpy(np.int64)[order])


def sent_shingles(docs: DataFrame, width: int, groups: int, frequent: Frequent, group_shingles: int) -> DataFrame:
    """Every document's shingles in packed messages to counting groups.

    Groups from number ``groups`` on get the frequent shingles, all those of a
    document in one of them.
    """
    spread = np.uint64(max(1, -(-2 * int(frequent.seen.sum()) // group_shingles)))
    codes = frequent.codes

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            shingles = np.concatenate([x for _, x in held])
            owner = np.repeat(np.array([d for d, _ in held], np.int64), [len(x) for _, x in held])
            place = ((shingles >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
            values = shingles & np.uint64((1 << SENT_BITS) - 1)
            if len(codes):
                at = np.minimum(np.searchsorted(frequent.shingles, shingles), len(codes) - 1)
                often = frequent.shingles[at] == shingles
                values = np.where(often, codes[at], values)
                place = np.where(often, groups + (mixed(owner.astype(np.uint64)) % spread).astype(np.int64), place)
            return _batch(list(_messages(place, None, owner, values)))

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for row, shingles in shingle_sets(batch.column(1), width):
                if len(shingles):
                    held.append((ids[row], shingles))
                    size += len(shingles)
                if size >= group_shingles:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(send, MESSAGE)


def common_shingles(docs: DataFrame, width: int, groups: int, frequent: Frequent, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """``doc_id, shingles`` with the packed shingles that a document shares with any other, rare ones first."""
    columns = [f.split()[0] for f in MESSAGE.split(", ")]

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        side = int(rows["place"].iloc[0])
        owner = np.concatenate([_documents(r) for r in rows.itertuples()])
        shingles = np.concatenate([unpack(x) for x in rows["shingles"]])
        if side >= groups:
            side = groups
            seen = frequent.seen[(shingles & np.uint64((1 << SENT_BITS - 3) - 1)).astype(np.int64)]
        else:
            order = np.argsort(shingles, kind="stable")
            shingles, owner = shingles[order], owner[order]
            heads = np.flatnonzero(np.diff(shingles, prepend=shingles[0] + np.uint64(1)))
            counts = np.diff(np.append(heads, len(shingles)))
            seen = np.repeat(counts, counts)
        common = seen > 1
        owner, shingles, seen = owner[common], shingles[common], seen[common]
        if not len(owner):
            return pd.DataFrame(columns=columns)
        place = (mixed(owner.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)
        return pd.DataFrame(list(_messages(place, side, owner, shingles, seen.astype(np.uint64))), columns=columns)

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        owner = np.concatenate([_documents(r) for r in rows.itertuples()])
        shingles = np.concatenate([unpack(r.shingles) | np.uint64(r.side) << np.uint64(SENT_BITS) for r in rows.itertuples()])
        seen = np.concatenate([unpack(x) for x in rows["seen"]])
        order = np.lexsort((shingles, seen, owner))
        owner, shingles = owner[order], shingles[order]
        heads = np.flatnonzero(np.diff(owner, prepend=owner[0] - 1))
        parts = np.split(shingles, heads[1:])
        return pd.DataFrame({"doc_id": owner[heads], "shingles": [x.tobytes() for x in parts]})

    sent = sent_shingles(docs, width, groups, frequent, group_shingles)
    counted = sent.groupBy("place").applyInPandas(count, MESSAGE)
    return counted.groupBy("place").applyInPandas(gather, "doc_id long, shingles binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in MESSAGE.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kinds[kind]) for values, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)],
        [name for name, _ in fields],
    )


def prefix_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """One row for each common shingle in a document's prefix.

    ``left`` counts the common shingles from this one on: if it is the first
    that two documents share, no more than ``left`` of either can be shared.
    ``parts`` counts the document's common shingles in each part of the hash
    range.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for doc_id, size, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shingles = np.frombuffer(data, np.uint64)
                prefix = size - math.ceil(threshold * size) + 1 - (size - len(shingles))
                if prefix <= 0:
                    continue
                parts = np.bincount((shingles >> np.uint64(SENT_BITS - 3) & np.uint64(PARTS - 1)).astype(np.int64), minlength=PARTS).tolist()
                chosen = shingles[:prefix].view(np.int64)
                out[0].append(chosen)
                out[1].append(np.full(len(chosen), doc_id))
                out[2].append(np.full(len(chosen), size))
                out[3].append(len(shingles) - np.arange(len(chosen)))
                out[4] += [parts] * len(chosen)
            if out[0]:
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.concatenate(x).astype(np.int64)) for x in out[:4]), pa.array(out[4], pa.list_(pa.int32()))],
                    ["shingle", "doc_id", "size", "left", "parts"],
                )

    return sets.select("doc_id", "n_shingles", "shingles").mapInArrow(
        explode, "shingle long, doc_id long, size long, left long, parts array<int>"
    )


def _may_link(threshold: Fraction) -> Column:
    """Length, positional and suffix filter for entries ``a`` and ``b`` of one shingle.

    Sets of sizes n and m with similarity t share at least t (n + m) / (1 + t)
    shingles.  What they can share is bounded by the smaller set, by what
    follows the shingle in either, and part by part by the common shingles
    there.
    """
    t, u = threshold.numerator, threshold.denominator
    needed = (F.col("a.size") + F.col("b.size")) * t
    parts = [F.least(F.col("a.parts")[k], F.col("b.parts")[k]) for k in range(PARTS)]
    return (
        (F.least("a.size", "b.size") * (t + u) >= needed)
        & (F.least("a.left", "b.left") * (t + u) >= needed)
        & (sum(parts[1:], parts[0]) * (t + u) >= needed)
    )


def verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Those of the distinct pairs ``a, b`` whose sets reach the threshold."""

    @F.arrow_udf("long")
    def shared(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([
            len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
            for x, y in zip(left.to_pylist(), right.to_pylist(), strict=True)
        ], pa.int64())

    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("shingles").alias(f"set_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("shared", shared("set_a", "set_b"))
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return both.where(F.col("shared") * threshold.denominator >= union * threshold.numerator).select("a", "b")


def link_documents(
    docs: DataFrame, width: int = 5, threshold: Fraction = Fraction(3, 4), group_shingles: int = GROUP_SHINGLES
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every document.

    Words are what stands between white space, A-Z as a-z.  A set holds the
    distinct shingles of ``width`` words, or the whole sequence of a text with
    fewer words.  Documents whose sets have a Jaccard similarity of at least
    ``threshold`` are linked, and ``component_id`` is the smallest ``doc_id``
    reachable by links, itself included.

    NULL, empty and blank texts have no shingles and are linked with nothing.
    Of rows that share a ``doc_id`` the smallest text counts, once.  Rows
    without ``doc_id`` count as one document that is linked with nothing.
    Other columns are ignored.

    ``group_shingles`` bounds what one group of the count holds on average; it
    does not change the result.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    summaries = stored(set_summaries(docs, width), "shingle-summaries")
    if not summaries.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = stored(docs.groupBy("doc_id").agg(F.min("text").alias("text")), "distinct-documents")
        summaries = stored(set_summaries(docs, width), "shingle-summaries")

    linked = summaries.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = stored(linked.groupBy("low", "high", "n_shingles").agg(F.min("doc_id").alias("first")), "shingle-classes")
    total = linked.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    docs = docs.where("doc_id IS NOT NULL")
    frequent = frequent_shingles(docs, width, total, max(4, group_shingles // 4, -(-2 * total // MOST_FREQUENT)))
    common = common_shingles(docs, width, max(1, -(-total // group_shingles)), frequent, group_shingles)
    firsts = classes.select(F.col("first").alias("doc_id"), "n_shingles")
    sets = stored(common.join(firsts, "doc_id"), "shingle-sets")
    links = stored(_links(sets, threshold), "shingle-links")

    found = components(links)
    of_class = classes.join(found, F.col("first") == F.col("node"), "left").select(
        "low", "high", F.col("n_shingles").alias("size"), F.coalesce("component", "first").alias("component_id")
    )
    same = (summaries["low"] == of_class["low"]) & (summaries["high"] == of_class["high"]) & (summaries["n_shingles"] == of_class["size"])
    return summaries.join(of_class, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def _links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Enough links ``a, b`` between different sets to give the components of all links."""
    entries = stored(prefix_entries(sets, threshold), "prefix-entries")
    may_link = _may_link(threshold)
    central = F.min(F.struct((-F.col("left") / F.col("size")).alias("share"), "doc_id", "size", "left", "parts"))
    hubs = stored(
        entries.groupBy("shingle").agg(central.alias("hub"), F.count("*").alias("docs")).where("docs > 1")
        .select("shingle", "hub.doc_id", "hub.size", "hub.left", "hub.parts"), "prefix-hubs",
    )
    near_hubs = entries.alias("a").join(hubs.alias("b"), F.col("a.shingle") == F.col("b.shingle")).where(
        (F.col("a.doc_id") != F.col("b.doc_id")) & may_link
    )
    first = stored(verified(_pairs(near_hubs), sets, threshold), "hub-links")

    groups = components(first)
    placed = stored(_with_group(entries, groups), "placed-entries")
    hub_groups = _with_group(hubs.select("shingle", "doc_id"), groups).select("shingle", F.col("group").alias("hub_group"))
    outside = placed.join(hub_groups, "shingle").where("group <> hub_group").drop("hub_group")
    apart = outside.alias("a").join(placed.alias("b"), F.col("a.shingle") == F.col("b.shingle")).where(
        (F.col("a.group") != F.col("b.group")) & may_link
    )
    tried = near_hubs.select(F.greatest("a.doc_id", "b.doc_id").alias("a"), F.least("a.doc_id", "b.doc_id").alias("b"))
    return first.unionByName(verified(_pairs(apart).join(tried, ["a", "b"], "left_anti"), sets, threshold))


def _pairs(joined: DataFrame) -> DataFrame:
    """The distinct pairs of documents in a join of entries."""
    return joined.select(F.greatest("a.doc_id", "b.doc_id").alias("a"), F.least("a.doc_id", "b.doc_id").alias("b")).distinct()


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the component of each row's document, its own id if it has no link."""
    joined = rows.join(groups, F.col("doc_id") == F.col("node"), "left")
    return joined.withColumn("group", F.coalesce("component", "doc_id")).drop("node", "component")


def keep_one_of_each(docs: DataFrame, width: int = 5, threshold: Fraction = Fraction(3, 4)) -> DataFrame:
    """The rows of ``docs`` that lead their group of near duplicates, with all their columns.

    The document with the smallest id of each component stays.  Documents
    without words are linked with nothing and stay, as do rows without id.
    """
    linked = link_documents(docs, width, threshold)
    dropped = linked.where("component_id <> doc_id").select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped_id"), "left_anti")

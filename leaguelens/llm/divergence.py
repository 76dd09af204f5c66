"""How far the sources of a language differ in the words they use.

Word counts become integer shares per source.  The shares of one source over
the vocabulary are a column; ordering the vocabulary by its shares puts equal
ones next to each other, so a column is a few runs.  The distance of two
sources is summed over the runs of both instead of over every word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.llm.storage import prepare, stored

MIN_DOCUMENTS = 30
TOP_TERMS = 50
#: Added to every count, so that no word has a share of nothing.
SMOOTHING = 5
SHARE_UNIT = 1_000_000_000

#: Runs of ASCII letters and of bytes that belong to other characters, in lower-cased UTF-8.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_NO_TERM = re.compile(rb"[^a-z\x80-\xff]")
_PIECE_BYTES = 1 << 20
#: A task passes its counts on when it holds this many.
_HELD_TERMS = 400_000
#: Shares that a task compares at once.
_HELD_SHARES = 4_000_000

_COUNTS = "lang string, source string, term string, n long, docs long"
_DISTANCES = "lang string, a int, b int, value long"


def _pieces(data: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, about a megabyte of it at a time."""
    start = 0
    while start < len(data):
        cut = _NO_TERM.search(data, start + _PIECE_BYTES)
        end = cut.start() if cut else len(data)
        yield _TERM.findall(data, start, end)
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (found, docs) in held.items():
            terms = pa.array(list(found), pa.binary()).cast(pa.string())
            columns = [pa.array([value] * len(terms), pa.string()) for value in (lang, source)]
            counts = [pa.array(list(found.values()), pa.int64()), pa.array([docs[t] for t in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, terms, *counts], names=["lang", "source", "term", "n", "docs"])
        held.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
            found, docs = held.setdefault((lang, source), (Counter(), Counter()))
            seen: set[bytes] = set()
            for terms in _pieces(text.as_py().lower()):
                found.update(terms)
                seen.update(terms)
            docs.update(seen)
        if sum(len(found) for found, _ in held.values()) > _HELD_TERMS:
            yield from flush()
    yield from flush()


def _runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length code of a column: where each run starts, and its value."""
    starts = np.append(0, np.flatnonzero(column[1:] != column[:-1]) + 1)
    return starts, column[starts]


def _compare(lang: str, shares: np.ndarray) -> pa.RecordBatch:
    """Distance of every pair of columns, from their runs."""
    coded = [_runs(column) for column in shares.T]
    pairs, values = list(combinations(range(len(coded)), 2)), []
    for a, b in pairs:
        (starts_a, values_a), (starts_b, values_b) = coded[a], coded[b]
        cuts = np.union1d(starts_a, starts_b)
        gap = values_a[np.searchsorted(starts_a, cuts, "right") - 1] - values_b[np.searchsorted(starts_b, cuts, "right") - 1]
        values.append(int(np.abs(gap) @ np.diff(np.append(cuts, len(shares)))))
    first, second = np.array(pairs, np.int32).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(pairs), pa.string()), pa.array(first), pa.array(second), pa.array(values, pa.int64())],
        names=["lang", "a", "b", "value"],
    )


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances over this task's part of the ordered vocabulary, a block of one language at a time."""
    held: list[np.ndarray] = []
    current = None
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        column = batch.column("shares")
        starts = np.append(0, np.flatnonzero(langs[1:] != langs[:-1]) + 1) if len(langs) else []
        for start, end in zip(starts, np.append(starts[1:], len(langs)).astype(int), strict=True):
            part = column.slice(start, end - start)
            if held and (langs[start] != current or sum(h.size for h in held) > _HELD_SHARES):
                yield _compare(current, np.concatenate(held))
                held = []
            current = langs[start]
            held.append(part.flatten().to_numpy(zero_copy_only=False).reshape(end - start, -1))
    if held:
        yield _compare(current, np.concatenate(held))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(unit * (count + smoothing) / (total + smoothing * terms))`` in whole numbers."""
    exact = [F.lit(SHARE_UNIT).cast("decimal(10,0)") * (count + SMOOTHING), total + SMOOTHING * terms]
    return F.call_function("div", *exact) + 1


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the vocabularies of all sources of each language.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` lists
    every other source of the language by its distance, the farthest first;
    part ``term`` lists up to ``top_terms`` words that the source uses more
    than its language does.  Words are runs of letters and non-ASCII
    characters, A-Z as a-z, and count where at least ``min_documents``
    documents of the language hold them.

    NULL texts, languages and sources count as empty ones.  A source without
    words still has its distances; they are 0 in a language without words that
    count.  Each row is a document, also a repeated one.  Other columns are
    not read.  Every pair of sources has a row in the result, so the list of a
    language's sources is taken to fit in a row.
    """
    spark = prepare(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = texts.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term")
    by_source = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("docs").alias("docs"))
    kept = stored(by_term.where(F.col("docs") >= min_documents).drop("docs"), "vocabulary")

    sizes = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").na.fill(0, ["size"])
    listed = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "size"))).alias("groups"), F.sum("size").alias("lang_size"))
    langs = stored(listed.join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").na.fill(0, ["terms"]), "sources")

    counted = kept.join(langs, "lang").withColumn("counts", F.map_from_entries("counts"))
    size_of = lambda group: F.coalesce(F.col("counts")[group["source"]], F.lit(0))
    total = F.aggregate(F.map_values("counts"), F.lit(0).cast("long"), lambda x, y: x + y)
    shares = F.transform("groups", lambda g: _share(size_of(g), g["size"], F.col("terms")))
    table = stored(
        counted.select("lang", "term", shares.alias("shares"), _share(total, F.col("lang_size"), F.col("terms")).alias("usual"),
                       F.transform("groups", lambda g: size_of(g) > 0).alias("used"), F.col("groups.source").alias("sources")),
        "shares",
    )

    ordered = table.select("lang", "shares").repartitionByRange("lang", "shares").sortWithinPartitions("lang", "shares")
    distances = ordered.mapInArrow(_distances, _DISTANCES).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    first = langs.select("lang", F.col("groups.source").alias("sources"), F.posexplode("groups.source").alias("i", "source"))
    pairs = first.select("lang", "source", "i", F.posexplode("sources").alias("j", "item")).where("i <> j")
    pairs = pairs.withColumns({"a": F.least("i", "j"), "b": F.greatest("i", "j")}).join(distances, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    each = table.select("lang", "term", "usual", F.inline(F.arrays_zip("sources", "shares", "used")))
    more = each.where(F.col("used") & (F.col("shares") > F.col("usual")))
    terms = more.select("lang", F.col("sources").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("shares") - F.col("usual")).alias("value"))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))

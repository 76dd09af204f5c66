"""Nearest vectors by collision counting over sorted one-dimensional projections."""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leaguelens.llm.storage import prepare, stored
from leaguelens.session import new_workspace

FOUND = "query_id long, vec_id long, score double"
RANKED = "query_id long, rank int, vec_id long, score double"
#: Vectors that a task indexes at once, about.
SEGMENT = 10_000
#: Queries that the driver and every task hold at once, about.
QUERY_BLOCK = 4096


class Projections:
    """A sorted array for each random projection of one segment of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        values = vectors @ lines
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(values.T, self.order, axis=1)

    def nearest(self, query: np.ndarray, at: np.ndarray, own: int, k: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found, nearest first, ties to the smaller id.

        Windows around the query's place in each array widen until at least
        ``k`` vectors lie in ``share`` of them; these are compared in full.
        They then widen to the ``k``-th distance: a nearer vector lies in
        each window with a chance of at least :func:`reach`'s, whatever the data.
        The search ends when the windows reach that far or cover everything.
        """
        lines, size = self.values.shape
        least, scale = share * lines, reach(lines, share) / np.sqrt(len(query))
        width = max(float((self.values[:, -1] - self.values[:, 0]).max()), 1e-12) * min(1.0, 4.0 * k / size)
        while True:
            hits = np.zeros(size, np.int32)
            begins = [np.searchsorted(v, a - width, "left") for v, a in zip(self.values, at, strict=True)]
            ends = [np.searchsorted(v, a + width, "right") for v, a in zip(self.values, at, strict=True)]
            for order, begin, end in zip(self.order, begins, ends, strict=True):
                hits[order[begin:end]] += 1
            found = np.flatnonzero(hits >= least)
            found = found[self.ids[found] != own]
            distances = np.sqrt(((self.vectors[found] - query) ** 2).sum(axis=1))
            order = np.lexsort((self.ids[found], distances))
            best = order[np.sort(np.unique(self.ids[found][order], return_index=True)[1])[:k]]
            needed = distances[best[-1]] * scale if len(best) == k else width * 1.5
            if width >= needed or all(b == 0 and e == size for b, e in zip(begins, ends, strict=True)):
                return self.ids[found][best], distances[best]
            width = needed


def reach(lines: int, share: float) -> float:
    """Half-width of windows, in standard deviations, that finds a vector at the searched distance.

    With ``lines`` windows of this width the vector lies in at least ``share``
    of them with a chance of about 0.95; nearer ones have a greater chance.
    """
    chance = min(share + 1.65 * np.sqrt(share * (1 - share) / lines), 0.999)
    return NormalDist().inv_cdf((1 + chance) / 2)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` in double precision, without NULL, zero and non-finite vectors."""
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)
    )


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, lines: int = 48, share: float = 0.6, seed: int = 5
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: the ``k`` nearest of ``vectors`` found for each of ``queries``.

    Both have ``vec_id`` and ``embedding``.  ``score`` is the Euclidean
    distance in double precision; a query's own id is no candidate.  Every
    task indexes segments of the vectors it reads by ``lines`` random
    projections, so all rows are indexed and memory stays bounded.  Queries are
    searched in blocks; the result of each is stored before the next is read.

    Vectors that are NULL, zero or hold NULL or non-finite components take no
    part, nor do those of another length than the query.  Repeated ids are
    compared as separate vectors and returned once.  With fewer candidates
    than ``k``, all are returned.  Other columns are ignored.
    """
    spark = prepare(vectors.sparkSession)
    asked = stored(usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    blocks = -(-asked.count() // QUERY_BLOCK)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    folder = new_workspace(spark, "neighbours")
    spark.createDataFrame([], RANKED).write.parquet(folder)
    for number in range(blocks):
        rows = asked.where(block == number).collect()
        near = usable(vectors).mapInArrow(_searcher(rows, k, lines, share, seed), FOUND)
        near = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", rank)
        near.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(folder)
    return spark.read.schema(RANKED).parquet(folder)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task in batches of up to ``SEGMENT`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= SEGMENT:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _searcher(rows: list, k: int, lines: int, share: float, seed: int):
    """A task that searches each segment it reads for every query of a block."""
    queries = {r.vec_id: np.array(r.vector) for r in rows}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _segments(batches):
            ids = batch.column(0).to_numpy()
            lengths = batch.column(1).value_lengths().to_numpy()
            flat = batch.column(1).flatten().to_numpy()
            begins = np.cumsum(lengths) - lengths
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                line = np.random.default_rng([seed, length]).normal(size=(length, lines)) / np.sqrt(length)
                index = Projections(ids[rows], flat[begins[rows, None] + np.arange(length)], line)
                for query_id, query in queries.items():
                    if len(query) == length:
                        near, distances = index.nearest(query, query @ line, query_id, k, share)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(near), query_id)), pa.array(near), pa.array(distances)], ["query_id", "vec_id", "score"]
                        )

    return search

"""Quality of texts: random-indexing word vectors pooled per document, in a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.labelled import held_out, labelled_texts
from leaguelens.llm.storage import prepare
from leaguelens.llm.tokens import SPACE, run_hashes, text_chunks

#: Words share this many vectors by hash, so the table of vectors has a fixed size.
WORDS, DIMENSIONS = 1 << 14, 32
#: The table travels in slices; partial tables are added in groups of this many.
SLICES, FAN_IN = 32, 256
CELLS = WORDS * DIMENSIONS // SLICES
LETTER, DIGIT, SIGN = 1, 2, 3
_CLASS = np.full(256, SIGN, np.uint8)
_CLASS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = LETTER
_CLASS[48:58] = DIGIT
_CLASS[SPACE] = 0
_BYTE = np.random.default_rng(5077).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[SPACE] = 0
_BYTE[48:58] = _BYTE[48]


class Quality(NamedTuple):
    """Word vectors, the scale of the pooled features, the network's layers, and its temperature."""

    words: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of letters (case counts), of digits (all alike) and of signs, with the row of each."""
    kind = _CLASS[data]
    first = kind > 0
    first[1:] &= kind[1:] != kind[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    first[heads] = kind[heads] > 0
    return run_hashes(data, bounds, first, _BYTE)


def add_contexts(table: np.ndarray, column: pa.Array) -> None:
    """Add to each word's vector the random index vectors of the words beside it."""
    for _, data, bounds in text_chunks(column):
        words, owner = tokens(data, bounds)
        if len(words) < 2:
            continue
        beside = owner[1:] == owner[:-1]
        left, right = words[:-1][beside], words[1:][beside]
        for word, near in ((left, right), (right, left)):
            begin = (word % np.uint64(WORDS)).astype(np.int64) * DIMENSIONS
            for bits in (20, 30):  # each index vector has two places, filled with 1 or -1
                place = (near >> np.uint64(bits)).astype(np.int64)
                sign = 1.0 - 2.0 * (place >> 5 & 1)
                table += np.bincount(begin + place % DIMENSIONS, sign, len(table)).astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors from every document, centred and of unit length.

    Each task adds up a table of fixed size; the partial tables are added in a
    tree, slice by slice, so no task ever reads more than ``FAN_IN`` of them.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(WORDS * DIMENSIONS, np.int64)
        for batch in batches:
            add_contexts(table, batch.column(0))
        if table.any():
            size = pa.int32() if np.abs(table).max() < 1 << 31 else pa.int64()
            parts = [x.astype(size.to_pandas_dtype()).astype("<i8").tobytes() for x in np.split(table, SLICES)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SLICES), pa.int32()), pa.array([TaskContext.get().partitionId()] * SLICES, pa.int64()), pa.array(parts, pa.binary())],
                ["slice", "part", "cells"],
            )

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CELLS, np.int64)
        for cells in group["cells"]:
            total += np.frombuffer(cells, "<i8")
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "part": group["part"].iloc[:1], "cells": [total.tobytes()]})

    shape = "slice int, part long, cells binary"
    tables = docs.select("text").mapInArrow(partial, shape)
    parts = docs.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // FAN_IN)
        tables = tables.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("slice", "part").applyInPandas(add, shape)
    table = np.zeros((SLICES, CELLS))
    for row in tables.toLocalIterator():
        table[row.slice] += np.frombuffer(row.cells, "<i8")
    vectors = table.reshape(WORDS, DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return vectors.astype(np.float32)


def pooled(column: pa.Array, words: np.ndarray) -> np.ndarray:
    """Per text the mean of its word vectors, its length, and the logarithm of its number of words."""
    sums, counts = np.zeros((len(column), DIMENSIONS)), np.zeros(len(column))
    for first, data, bounds in text_chunks(column):
        found, owner = tokens(data, bounds)
        if not len(found):
            continue
        heads = np.flatnonzero(np.diff(owner, prepend=-1))
        sums[first + owner[heads]] = np.add.reduceat(words[(found % np.uint64(WORDS)).astype(np.int64)], heads, axis=0)
        counts[first : first + len(bounds) - 1] = np.bincount(owner, minlength=len(bounds) - 1)
    means = sums / np.maximum(counts, 1)[:, None]
    return np.column_stack([means, np.linalg.norm(means, axis=1), np.log1p(counts)])


def logits(features: np.ndarray, layers: tuple[np.ndarray, ...]) -> np.ndarray:
    inner, inner_bias, outer, outer_bias = layers
    return np.maximum(features @ inner + inner_bias, 0) @ outer + outer_bias[0]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


def train_network(features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 3) -> tuple[np.ndarray, ...]:
    """Train two layers on the log loss by Adam in small batches."""
    rng = np.random.default_rng(seed)
    layers = [
        rng.normal(0, (2 / features.shape[1]) ** 0.5, (features.shape[1], hidden)), np.zeros(hidden),
        rng.normal(0, (1 / hidden) ** 0.5, hidden), np.zeros(1),
    ]
    first, second, step = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers], 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 128)):
            x, step = features[batch], step + 1
            raw = x @ layers[0] + layers[1]
            active = np.maximum(raw, 0)
            error = (sigmoid(active @ layers[2] + layers[3][0]) - labels[batch]) / len(batch)
            back = np.outer(error, layers[2]) * (raw > 0)
            slopes = [x.T @ back, back.sum(0), active.T @ error, np.array([error.sum()])]
            for k, slope in enumerate(slopes):
                slope = slope + 1e-4 * layers[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                layers[k] -= 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def best_temperature(values: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that gives unseen examples the smallest log loss."""
    def loss(temperature: float) -> float:
        chance = np.clip(sigmoid(values / temperature), 1e-9, 1 - 1e-9)
        return float(-np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance)))

    return min((float(t) for t in np.geomspace(0.25, 10, 60)), key=loss)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000) -> Quality:
    """Learn word vectors from all of ``docs`` and the network from at most ``max_rows`` labelled ones."""
    words = word_vectors(docs)
    sample = labelled_texts(docs, labels, "quality", max_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pooled(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("label"), pa.array(features.tolist(), pa.list_(pa.float64()))],
                ["doc_id", "label", "features"],
            )

    rows = sample.select("doc_id", "text", "label").mapInArrow(describe, "doc_id long, label int, features array<double>").toPandas()
    width = DIMENSIONS + 2
    rows = rows.sort_values("doc_id", ignore_index=True)
    marks = rows["label"].to_numpy(np.float64)
    if len(set(marks)) < 2:
        sure = 6.0 * (2 * marks[0] - 1) if len(marks) else 0.0
        flat = (np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array([sure]))
        return Quality(words, np.zeros(width), np.ones(width), flat, 1.0)
    features = np.stack(rows["features"].to_numpy())
    mean, spread = features.mean(0), features.std(0) + 1e-6
    features = (features - mean) / spread
    unseen = np.random.default_rng(1).random(len(marks)) < 0.2
    if len(set(marks[~unseen])) < 2 or not unseen.any():
        unseen = np.zeros(len(marks), bool)
    layers = train_network(features[~unseen], marks[~unseen])
    temperature = best_temperature(logits(features[unseen], layers), marks[unseen]) if unseen.any() else 1.0
    return Quality(words, mean, spread, layers, temperature)


def quality(text: Column, model: Quality) -> Column:
    """Probability that a text is of good quality."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            features = (pooled(batch, model.words) - model.mean) / model.spread
            yield pa.array(sigmoid(logits(features, model.layers) / model.temperature))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000) -> DataFrame:
    """Return ``doc_id, held_out, score`` for every row of ``docs``, from its whole text alone.

    ``labels`` gives ``quality`` (0 or 1) for some documents; those held out
    are not used for training.  NULL and empty texts are scored as texts
    without words.  Repeated rows get equal scores.  If the labels hold one
    class only, all scores agree with it; without labels they are one half.
    Other columns are ignored.
    """
    prepare(docs.sparkSession)
    model = fit_quality(docs, labels, max_rows)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), model).alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5, max_rows: int = 16_000) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    prepare(docs.sparkSession)
    model = fit_quality(docs, labels, max_rows)
    return docs.where(quality(F.col("text"), model) >= least)

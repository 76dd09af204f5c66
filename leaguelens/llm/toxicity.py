"""Toxicity of texts: character n-grams scaled by naive Bayes log-count ratios, in a linear classifier."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.labelled import held_out, labelled_texts
from leaguelens.llm.storage import prepare
from leaguelens.llm.tokens import SPACE, distinct, mixed, text_chunks

SIZES = (4, 5, 6)
BUCKETS = 1 << 20
_BYTE = np.random.default_rng(771).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[SPACE] = _BYTE[0x20]
_TURN = np.uint64(0x9E3779B97F4A7C15)


class Toxicity(NamedTuple):
    """A fitted classifier: the feature of each n-gram bucket (or -1), their weights, and the intercept."""

    feature: np.ndarray
    weights: np.ndarray
    intercept: float


def present(column: pa.Array, feature: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature of each distinct n-gram with a feature, over the whole texts, A-Z as a-z."""
    rows, features = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for first, data, bounds in text_chunks(column):
        values, owner = _BYTE[data], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        grams = values
        for size in range(2, max(SIZES) + 1):
            grams = grams[:-1] * _TURN + values[size - 1 :] if len(grams) else grams
            if size not in SIZES or not len(grams):
                continue
            found = feature[(mixed(grams) >> np.uint64(44)).astype(np.int64)]
            at = np.flatnonzero((found >= 0) & (owner[: len(grams)] == owner[size - 1 :]))
            both = distinct(owner[at] * count + found[at])
            rows.append(first + both // count)
            features.append(both % count)
    both = distinct(np.concatenate(rows) * count + np.concatenate(features))
    return both // count, both % count


def association(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio statistic between the label and the presence of each n-gram."""
    total, n = toxic + clean, n_toxic + n_clean
    score = np.zeros(len(toxic))
    for seen, of in ((toxic, n_toxic), (clean, n_clean)):
        for cell, share in ((seen, total / n), (of - seen, 1 - total / n)):
            expected = of * share
            score += 2 * cell * np.log(np.where(cell > 0, cell, 1) / np.where(cell > 0, expected, 1))
    return score


def fit_logistic(rows: np.ndarray, features: np.ndarray, scale: np.ndarray, labels: np.ndarray, penalty: float = 0.3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on binary features times ``scale``, by full-batch Adam; returns unscaled weights."""
    weights, first, second = (np.zeros(len(scale) + 1) for _ in range(3))
    weights[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    for step in range(1, steps + 1):
        score = np.bincount(rows, (weights[:-1] * scale)[features], len(labels)) + weights[-1]
        error = 1 / (1 + np.exp(-score)) - labels
        slope = np.append(np.bincount(features, error[rows], len(scale)) * scale + penalty * weights[:-1], error.sum()) / len(labels)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1] * scale, float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000, least_association: float = 20.0) -> Toxicity:
    """Fit the classifier on at most ``max_rows`` labelled documents.

    N-grams of the sample whose presence is tied to the label at least as
    strongly as ``least_association`` become features.
    """
    sample = labelled_texts(docs, labels, "toxic", max_rows)

    def count(group: pd.DataFrame) -> pd.DataFrame:
        seen = np.zeros((2, BUCKETS), np.uint16)
        every = np.arange(BUCKETS)
        for label in (0, 1):
            for text in np.array_split(np.sort(group["text"][group["label"] == label].unique()), max(1, len(group) // 64)):
                if len(text):
                    seen[label] += np.bincount(present(pa.array(text, pa.string()), every, BUCKETS)[1], minlength=BUCKETS).astype(np.uint16)
        distinct = [int(group["text"][group["label"] == label].nunique()) for label in (0, 1)]
        return pd.DataFrame({"clean": [distinct[0]], "toxic": [distinct[1]], "seen": [zlib.compress(seen.tobytes(), 1)]})

    parts = sample.groupBy("shard").applyInPandas(count, "clean long, toxic long, seen binary")
    seen, sizes = np.zeros((2, BUCKETS)), np.zeros(2, np.int64)
    for part in parts.toLocalIterator():
        seen += np.frombuffer(zlib.decompress(part.seen), np.uint16).reshape(2, BUCKETS)
        sizes += (part.clean, part.toxic)
    if not sizes.all():
        return Toxicity(np.full(BUCKETS, -1), np.zeros(1), 6.0 if sizes[1] else -6.0 if sizes[0] else 0.0)
    chosen = np.flatnonzero(association(seen[1], seen[0], int(sizes[1]), int(sizes[0])) >= least_association)
    feature = np.full(BUCKETS, -1)
    feature[chosen] = np.arange(len(chosen))
    ratios = np.log((seen[1] + 1) / (sizes[1] + 2)) - np.log((seen[0] + 1) / (sizes[0] + 2))

    def describe(group: pd.DataFrame) -> pd.DataFrame:
        rows, features = present(pa.array(group["text"], pa.string()), feature, max(len(chosen), 1))
        cuts = np.searchsorted(rows, np.arange(1, len(group)))
        return pd.DataFrame({"doc_id": group["doc_id"], "label": group["label"], "features": [x.astype(np.int32).tobytes() for x in np.split(features, cuts)]})

    described = sample.groupBy("shard").applyInPandas(describe, "doc_id long, label int, features binary").toPandas()
    described = described.sort_values("doc_id", ignore_index=True)
    rows = np.repeat(np.arange(len(described), dtype=np.int32), described["features"].map(len).to_numpy() // 4)
    features = np.frombuffer(b"".join(described["features"]), np.int32)
    weights, intercept = fit_logistic(rows, features, ratios[chosen], described["label"].to_numpy())
    return Toxicity(feature.astype(np.int32), np.append(weights, 0.0), intercept)


def toxicity(text: Column, model: Toxicity) -> Column:
    """Probability that a text is toxic."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows, features = present(batch, model.feature, len(model.weights))
            total = np.bincount(rows, model.weights[features], len(batch)) + model.intercept
            yield pa.array(1 / (1 + np.exp(-total)))

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000) -> DataFrame:
    """Return ``doc_id, held_out, score`` for every row of ``docs``, from its whole text alone.

    ``labels`` gives ``toxic`` (0 or 1) for some documents; those held out are
    not used for training.  NULL and empty texts get the score of a text
    without known n-grams.  Repeated rows get equal scores.  If the labels
    hold one class only, all scores agree with it; without labels they are one
    half.  Other columns are ignored.
    """
    prepare(docs.sparkSession)
    model = fit_toxicity(docs, labels, max_rows)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))

"""Text quality scored by a factorisation machine.

Features are hashed words, statistics of the text's structure and its length.
Each feature has a weight and a short vector; the products of all pairs of
vectors come out in linear time as (sum of squares identity)
``((sum v)**2 - sum v**2) / 2``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm.features import Rows, labelled_sample, word_features
from trialframe.llm.words import hash_words, split_words, text_bytes, window_hashes

WORDS = 1 << 15
BINS = 16
STATISTICS = 10
SIZE = WORDS + BINS * STATISTICS
FACTORS = 8
TRAINING_ROWS = 6000
THRESHOLD = 0.3

# What each byte counts as: 0 letter or part of one, 1 capital, 2 digit, 3 white space, 4 full stop or comma, 5 other sign.
_KINDS = np.array(
    [
        3 if b in b" \t\n\r\x0b\x0c" else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57
        else 0 if b >= 128 or 97 <= b <= 122 else 4 if b in b".,;:'?" else 5
        for b in range(256)
    ],
    np.uint8,
)


class FactorisationMachine(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def structure(text: bytes | None) -> list[float]:
    """Statistics between 0 and 1: length, word length, kinds of signs, repetition of words and lines."""
    text = text or b""
    words = split_words(text)
    if not words:
        return [0.0] * STATISTICS
    kinds = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=6)
    letters = max(kinds[0] + kinds[1], 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    hashes = hash_words(words)
    return [
        np.log2(len(text) + 1) / 24,
        min(len(text) / len(words) / 16, 1.0),
        kinds[1] / letters,
        kinds[2] / len(text),
        min(4 * kinds[4] / len(text), 1.0),
        min(4 * kinds[5] / len(text), 1.0),
        len(np.unique(hashes)) / len(words),
        len(np.unique(window_hashes(hashes, 2))) / max(len(words) - 1, 1),
        len(set(lines)) / len(lines),
        min(len(words) / len(lines) / 256, 1.0),
    ]


def features(text: bytes | None) -> np.ndarray:
    bins = (np.minimum(structure(text), 0.999) * BINS).astype(np.uint32)
    return np.concatenate([word_features(text, WORDS), WORDS + np.arange(STATISTICS, dtype=np.uint32) * BINS + bins])


def _scale(columns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Feature values: words share one unit of length, each statistic has a value of its own."""
    words = np.repeat(np.maximum(counts - STATISTICS, 1), counts)
    return np.where(columns < WORDS, 1 / np.sqrt(words), 0.5)


def margins(model: FactorisationMachine, starts: np.ndarray, columns: np.ndarray) -> np.ndarray:
    values = _scale(columns, np.diff(starts))
    products = model.vectors[columns] * values[:, None]
    sums = np.add.reduceat(products, starts[:-1])
    squares = np.add.reduceat(products**2, starts[:-1])
    linear = np.add.reduceat(model.weights[columns] * values, starts[:-1])
    return model.bias + linear + 0.5 * (sums**2 - squares).sum(axis=1)


def fit(rows: Rows, epochs: int = 8, batch: int = 128, rate: float = 0.1, penalty: float = 1e-4) -> FactorisationMachine:
    """Logistic loss by mini-batches with per-feature steps. Without rows of both labels the base rate is all there is."""
    labels = (rows.labels > 0).astype(float)
    rng = np.random.default_rng(7)
    weights, vectors = np.zeros(SIZE), rng.normal(0, 0.05, (SIZE, FACTORS))
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    if len(set(labels)) < 2:
        return FactorisationMachine(bias, weights, np.zeros_like(vectors))
    seen_w, seen_v = np.full(SIZE, 1e-3), np.full((SIZE, FACTORS), 1e-3)
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(labels)), -(-len(labels) // batch)):
            columns = np.concatenate([rows.columns[rows.starts[i] : rows.starts[i + 1]] for i in chosen])
            counts = np.diff(rows.starts)[chosen]
            starts = np.cumsum([0, *counts])
            scores = margins(FactorisationMachine(bias, weights, vectors), starts, columns)
            error = np.repeat(1 / (1 + np.exp(-scores)) - labels[chosen], counts) / len(chosen)
            values = _scale(columns, counts)
            sums = np.repeat(np.add.reduceat(vectors[columns] * values[:, None], starts[:-1]), counts, axis=0)
            used, place = np.unique(columns, return_inverse=True)
            step_w, step_v = np.zeros(len(used)), np.zeros((len(used), FACTORS))
            np.add.at(step_w, place, error * values)
            np.add.at(step_v, place, (error * values)[:, None] * (sums - vectors[columns] * values[:, None]))
            step_w += penalty * weights[used]
            step_v += penalty * vectors[used]
            seen_w[used] += step_w**2
            seen_v[used] += step_v**2
            weights[used] -= rate * step_w / np.sqrt(seen_w[used])
            vectors[used] -= rate * step_v / np.sqrt(seen_v[used])
            bias -= rate * float(error[starts[:-1]].sum())
    return FactorisationMachine(bias, weights, vectors)


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on about ``rows`` labelled documents; ``labels`` holds doc_id and a 0/1 column."""
    return fit(labelled_sample(docs, labels, label, rows, features))


def _score(docs: DataFrame, model: FactorisationMachine, name: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = F.pandas_udf(lambda texts: _scores(texts, shared.value), "double")
    return docs.withColumn(name, score(text_bytes()))


def _scores(texts: pd.Series, model: FactorisationMachine) -> pd.Series:
    result = np.empty(len(texts))
    for i, text in enumerate(texts):
        found = features(text)
        result[i] = margins(model, np.array([0, len(found)]), found)[0]
    return pd.Series(1 / (1 + np.exp(-result)))


def quality_scores(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """(doc_id, score): the probability that a text is of good quality; null and empty texts have one too."""
    return _score(docs.select("doc_id", "text"), model, "score").select("doc_id", "score")


def keep_good(docs: DataFrame, model: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The documents scored at ``threshold`` or higher, with all their columns."""
    return _score(docs, model, "_quality").where(F.col("_quality") >= threshold).drop("_quality")

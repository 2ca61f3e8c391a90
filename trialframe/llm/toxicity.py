"""Severity of toxic language by cumulative-link ordinal regression.

All grades share one weight per hashed word; ordered thresholds cut the
weighted sum into grades: P(grade > g) = sigmoid(w.x - threshold[g]). The
expected severity is the sum of these probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm.features import Rows, labelled_sample, word_features
from trialframe.llm.words import text_bytes

SIZE = 1 << 18
GRADES = 3
TRAINING_ROWS = 12_000
# Chi-square beyond which a word counts as tied to the label; chance reaches it once in about 10,000 words.
SIGNIFICANT = 15.0
# A text is reported as toxic when its chance of any grade above 0 reaches this.
FLAGGED = 0.2


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


# ASCII signs other than letters and digits separate words here, so "word" and "word." are one feature.
_SIGNS = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))
_SPACED = bytes.maketrans(_SIGNS, b" " * len(_SIGNS))


def features(text: bytes | None) -> np.ndarray:
    return word_features((text or b"").translate(_SPACED), SIZE)


def _association(rows: Rows, toxic: np.ndarray) -> np.ndarray:
    """Signed chi-square of each word's presence with the label: positive when toxic texts use it more."""
    owner, n, t = rows.owner(), len(toxic), toxic.sum()
    texts = np.bincount(rows.columns, minlength=SIZE).astype(float)
    inside = np.bincount(rows.columns[toxic[owner]], minlength=SIZE)
    expected = texts * t / max(n, 1)
    spread = expected * (1 - t / max(n, 1)) * (1 - texts / max(n, 1))
    return np.sign(inside - expected) * (inside - expected) ** 2 / np.maximum(spread, 1e-9)


def grade(rows: Rows) -> np.ndarray:
    """Grades 0 to GRADES from a 0/1 label: toxic texts are ranked by the toxic vocabulary they use.

    Labels that are grades already (any above 1) stay as they are, whatever the highest is.
    """
    labels = rows.labels.astype(int)
    toxic = labels > 0
    if labels.max(initial=0) > 1 or not toxic.any() or toxic.all():
        return labels
    marked = _association(rows, toxic) > SIGNIFICANT
    used = np.bincount(rows.owner(), marked[rows.columns], minlength=len(labels))
    cuts = np.quantile(used[toxic], np.arange(1, GRADES) / GRADES)
    return np.where(toxic, 1 + np.searchsorted(cuts, used, "left"), 0)


def fit(rows: Rows, steps: int = 300, rate: float = 0.1, penalty: float = 2e-5) -> OrdinalModel:
    """Maximum likelihood by full-batch Adam steps over the words that are tied to the label."""
    grades = grade(rows)
    levels = max(GRADES, grades.max(initial=0))
    owner = rows.owner()
    kept = (np.abs(_association(rows, grades > 0)) > SIGNIFICANT)[rows.columns]
    used, columns = np.unique(rows.columns[kept], return_inverse=True)
    owner = owner[kept]
    above = (grades[:, None] > np.arange(levels)).astype(float)
    share = (above.sum(axis=0) + 0.5) / (len(grades) + 1)
    free = np.concatenate([np.zeros(len(used)), np.log((1 - share) / share)])
    mean, square = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, steps + 1):
        sums = np.bincount(owner, free[columns], minlength=len(grades))
        error = 1 / (1 + np.exp(free[len(used) :] - sums[:, None])) - above
        slope = np.bincount(columns, error.sum(axis=1)[owner], minlength=len(used)) / max(len(grades), 1)
        slope = np.concatenate([slope + penalty * free[: len(used)], -error.mean(axis=0) if len(grades) else np.zeros(levels)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        free -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    weights = np.zeros(SIZE, np.float32)
    weights[used] = free[: len(used)]
    return OrdinalModel(weights, np.maximum.accumulate(free[len(used) :]))


def severity(text: bytes | None, model: OrdinalModel) -> np.ndarray:
    """P(grade > g) for every g."""
    return 1 / (1 + np.exp(model.thresholds - model.weights[features(text)].sum()))


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit on about ``rows`` labelled documents; ``labels`` holds doc_id and a 0/1 flag or a grade."""
    return fit(labelled_sample(docs, labels, label, rows, features))


def toxicity_scores(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """(doc_id, severity, grade, toxic) for every row: expected grade, grades that are likelier passed than not, flag.

    A null or empty text has no words and gets the model's base severity.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.DataFrame:
        chances = np.array([severity(text, shared.value) for text in texts]).reshape(-1, len(shared.value.thresholds))
        return pd.DataFrame({"severity": chances.sum(axis=1), "grade": (chances >= 0.5).sum(axis=1), "toxic": chances[:, 0] >= FLAGGED})

    scored = docs.select("doc_id", F.pandas_udf(score, "severity double, grade int, toxic boolean")(text_bytes()).alias("_found"))
    return scored.select("doc_id", "_found.severity", "_found.grade", "_found.toxic")

"""The language of a text, by a small convolutional network over its bytes.

Filters of several widths slide over windows of fixed length; the strongest answer of
each filter in a window feeds a softmax over the languages. A text is cut into such
windows from start to end, and their probabilities are averaged. The network is
trained in numpy on windows of a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm.words import document_id, given_id, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
SAMPLE_TEXTS = 4000
WINDOWS_PER_TEXT = 4
UNDETERMINED = "und"


class Network(NamedTuple):
    """``filters[w][offset, byte]`` are the weights of a width's filters; ``dense`` turns their answers into languages."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray


def windows(text: bytes) -> np.ndarray:
    """The whole lower-cased text as rows of WINDOW bytes, the last one filled up with spaces."""
    count = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.lower().ljust(count * WINDOW), np.uint8).reshape(count, WINDOW)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _pair_tables(filters: np.ndarray) -> list[np.ndarray]:
    """The answers of two neighbouring offsets for every pair of bytes, so that one look-up serves both."""
    tables = [(a[:, None] + b[None]).reshape(1 << 16, -1) for a, b in zip(filters[::2], filters[1::2])]
    return tables if len(filters) % 2 == 0 else [*tables, filters[-1]]


def probabilities(network: Network, rows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
    """Language probabilities of each window."""
    pairs = rows[:, :-1].astype(np.int32) << 8 | rows[:, 1:]
    answers = []
    for width, parts in zip(WIDTHS, tables):
        places = WINDOW - width + 1
        total = parts[0][pairs[:, :places]]
        for step, part in enumerate(parts[1:], 1):
            keys = pairs if len(part) > 256 else rows
            total += part[keys[:, 2 * step : 2 * step + places]]
        answers.append(total.max(axis=1))
    return _softmax(np.maximum(np.concatenate(answers, axis=1), 0) @ network.dense + network.bias)


def _sample(docs: DataFrame, label: str) -> tuple[np.ndarray, np.ndarray]:
    """Windows and labels of about SAMPLE_TEXTS texts, as many of each label where there are enough."""
    known = docs.select("doc_id", F.col(label).cast("string").alias("label"), text_bytes().alias("text"))
    known = known.where("doc_id is not null and label is not null and length(text) > 0")
    # The labels are the network's answers, so their counts are as few as those.
    counts = known.groupBy("label").count().collect()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000))
    shares = [F.lit(value) for name, count in counts for value in (name, 1_000_000 * SAMPLE_TEXTS / len(counts) / count)]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text, named in zip(batch["doc_id"].astype(str), batch["text"], batch["label"]):
                rows = windows(text)
                picked = np.unique(np.linspace(0, len(rows) - 1, WINDOWS_PER_TEXT).astype(int))
                found += [(key, named, rows[place].tobytes()) for place in picked]
            yield pd.DataFrame(found, columns=["key", "label", "bytes"])

    picked = known.where(draw < F.create_map(*shares)[F.col("label")]) if counts else known
    sample = picked.mapInPandas(cut, "key string, label string, bytes binary").toPandas().sort_values(["key", "bytes"])
    rows = np.frombuffer(b"".join(sample["bytes"]), np.uint8).reshape(-1, WINDOW)
    return rows, sample["label"].to_numpy()


def train_network(docs: DataFrame, label: str = "lang", rounds: int = 3, batch: int = 64, rate: float = 0.01) -> Network:
    """Fit the network to the labelled rows of ``docs``; rows without id, label or text are left out.

    Only windows of the sample reach the driver, at most SAMPLE_TEXTS * WINDOWS_PER_TEXT
    of WINDOW bytes for evenly filled labels. The same table gives the same network.
    """
    rows, labels = _sample(docs, label)
    languages, truth = np.unique(labels.astype(str), return_inverse=True)
    rng = np.random.default_rng(7)
    weights = [rng.normal(0, 0.1, (width, 256, FILTERS)) for width in WIDTHS]
    weights += [rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))), np.zeros(len(languages))]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(rounds if len(languages) else 0):
        for chosen in np.array_split(rng.permutation(len(rows)), -(-len(rows) // batch)):
            step += 1
            for weight, slope, mean, square in zip(weights, _slopes(weights, rows[chosen], truth[chosen]), first, second):
                # Adam: a step of about ``rate`` along the running mean of the slopes.
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    *filters, dense, bias = (weight.astype(np.float32) for weight in weights)
    return Network(languages.tolist(), filters, dense, bias)


def _slopes(weights: list[np.ndarray], rows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean log loss; only the place of a filter's strongest answer carries one back."""
    *filters, dense, bias = weights
    tops, answers = [], []
    for width, weight in zip(WIDTHS, filters):
        places = WINDOW - width + 1
        total = sum(weight[offset][rows[:, offset : offset + places]] for offset in range(width))
        tops.append(total.argmax(axis=1))
        answers.append(np.take_along_axis(total, tops[-1][:, None], axis=1)[:, 0])
    joined = np.concatenate(answers, axis=1)
    active = np.maximum(joined, 0)
    error = _softmax(active @ dense + bias)
    error[np.arange(len(truth)), truth] -= 1
    error /= len(truth)
    back = (error @ dense.T) * (joined > 0)
    slopes = []
    for number, (width, weight) in enumerate(zip(WIDTHS, filters)):
        slope, part = np.zeros_like(weight), back[:, number * FILTERS : (number + 1) * FILTERS]
        for offset in range(width):
            held = rows[np.arange(len(rows))[:, None], tops[number] + offset]
            np.add.at(slope[offset], (held, np.arange(FILTERS)[None]), part)
        slopes.append(slope)
    return [*slopes, active.T @ error, error.sum(axis=0)]


def predict_languages(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, lang_pred, score) for every row: the likeliest language of the whole text and its probability.

    A text that is null or has no letter is ``und`` with score 0, as is every text if
    the network has learnt no language. Repeated rows are answered one by one.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = [_pair_tables(weight) for weight in network.filters]
        for batch in batches:
            names, scores = [UNDETERMINED] * len(batch), np.zeros(len(batch))
            for row, (text, readable) in enumerate(zip(batch["text"], batch["readable"])):
                if readable and network.languages:
                    rows = windows(text)
                    parts = [probabilities(network, rows[at : at + 64], tables).sum(axis=0) for at in range(0, len(rows), 64)]
                    mean = np.sum(parts, axis=0) / len(rows)
                    names[row], scores[row] = network.languages[mean.argmax()], min(float(mean.max()), 1.0)
            yield pd.DataFrame({"id": batch["id"], "lang_pred": names, "score": scores})

    readable = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))
    texts = docs.select(document_id(), text_bytes().alias("text"), readable.alias("readable"))
    found = texts.mapInPandas(predict, "id long, lang_pred string, score double")
    return found.select(given_id(), "lang_pred", "score")

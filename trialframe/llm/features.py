"""Hashed word features of texts, and bounded labelled samples to fit models on."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm.words import document_id, hash_words, split_words, text_bytes


class Rows(NamedTuple):
    """Sparse binary rows: ``columns`` of row i lie between ``starts[i]`` and ``starts[i + 1]``; labels align."""

    starts: np.ndarray
    columns: np.ndarray
    labels: np.ndarray

    def owner(self) -> np.ndarray:
        """The row of every entry of ``columns``."""
        return np.repeat(np.arange(len(self.labels)), np.diff(self.starts))


def word_features(text: bytes | None, size: int) -> np.ndarray:
    """The distinct words of a lower-cased text as feature numbers below ``size``."""
    return np.unique(hash_words(split_words(text, lower=True)) % np.uint64(size)).astype(np.uint32)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, features: Callable[[bytes | None], np.ndarray]
) -> Rows:
    """Features and labels of about ``rows`` labelled documents (all, when there are fewer), picked by id hash.

    Only their features reach the driver, so ``rows`` bounds its memory. Null
    labels are left out; an id with several labels keeps the largest. The
    order is by id, so a fit on the same tables repeats exactly.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.max(F.col(label)).alias("label"))
    share = min(1.0, rows / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(text).astype(np.uint32).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "found": found})

    texts = docs.select(document_id(), text_bytes().alias("text")).join(F.broadcast(picked), "id")
    kind = picked.schema["label"].dataType.simpleString()
    sample = texts.mapInPandas(compute, f"id long, label {kind}, found binary").toPandas()
    sample = sample.sort_values(["id", "found"]).drop_duplicates("id")
    columns = [np.frombuffer(f, np.uint32) for f in sample["found"]]
    return Rows(
        np.cumsum([0, *map(len, columns)]),
        np.concatenate(columns or [np.empty(0, np.uint32)]),
        sample["label"].to_numpy(),
    )

"""Words and word-window hashes, computed for whole texts with numpy inside Spark tasks.

A word is a run of bytes other than ASCII white space, which is what
``bytes.split()`` returns for UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE = np.uint64(0x9E3779B97F4A7C15)
# About 20 MB for each Python worker; common words are soon back after it was emptied.
MAX_CACHED_WORDS = 1 << 17
NO_ID = -(2**63)
# Text that one group of documents or one block of their n-grams stands for.
TEXT_BYTES = 16 << 20


class WordHashes(dict):
    """Word -> 64-bit hash, computed once per distinct word; emptied when it grows too large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def split_words(text: bytes | None, lower: bool = False) -> list[bytes]:
    """The words of a text; ``lower`` maps A-Z to a-z and leaves other letters alone."""
    if text is None:
        return []
    return (text.lower() if lower else text).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of each run of ``width`` words: a polynomial in BASE modulo 2**64."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset in range(width):
        total = total * BASE + hashes[offset : offset + count]
    return mix(total)


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's lower-cased shingles; a shorter text is one shingle."""
    hashes = hash_words(split_words(text, lower=True))
    return np.unique(window_hashes(hashes, min(width, max(len(hashes), 1))))


def document_id() -> Column:
    """doc_id as a plain long for use inside tasks, where a null would turn the column into floats."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id")


def given_id(column: str = "id") -> Column:
    """The doc_id that :func:`document_id` stood for, null restored."""
    return F.nullif(F.col(column), F.lit(NO_ID)).alias("doc_id")


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column, so that tasks need not encode it again."""
    return F.col(column).cast("string").cast("binary")


def partitions(spark: SparkSession) -> int:
    """How many groups a shuffle by hash is cut into; grows with the session's setting for its data."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def text_pieces(docs: DataFrame, share: int | None = None) -> int:
    """How many blocks or groups the texts are cut into: each has ``share`` (``TEXT_BYTES``) of text at most on average."""
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    return max(partitions(docs.sparkSession), -(-size // (share or TEXT_BYTES)))


def grouped(docs: DataFrame, parts: int) -> DataFrame:
    """id, text bytes and the hash group of each document; rows that share an id share a group."""
    return docs.select(document_id(), text_bytes().alias("text")).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    )

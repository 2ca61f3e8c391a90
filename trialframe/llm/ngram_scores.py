"""Language-model scores from a log-frequency Bloom filter.

Counts of words and word pairs are quantised to levels, level 1 for an n-gram
seen once and about one more for each factor of GROWTH. A pair at level 3 is put
into the filter as (pair, 1), (pair, 2), (pair, 3); reading probes level after
level until one is absent. Every n-gram of the training texts is held, so the
filter grows with them. It is a table of blocks, each with the bits its own levels
need and more blocks for more text; n-grams are sent to their blocks to be read,
and no task ever holds the whole filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.llm.words import BASE, document_id, given_id, hash_words, mix, split_words, text_bytes, text_pieces
from trialframe.session import work_dir

PROBES = 4
# An n-gram that was never seen is taken for one seen once in about 0.2 % of cases.
BITS_PER_LEVEL = 16
GROWTH = 1.3
# Words per message of the counting pass.
CHUNK = 1_000_000
# The end of a text, counted as a word; no word holds a blank.
END = b" end "
PAIR_WEIGHT = 0.4


class LogFrequencyFilter(NamedTuple):
    """table: (block, bits), one row for each of up to ``blocks`` blocks; tokens and distinct words of the training text."""

    table: DataFrame
    blocks: int
    tokens: int
    words: int


def tokens(text: bytes | None) -> np.ndarray:
    """Hashes of the lower-cased words of a text and of its end."""
    return hash_words([*split_words(text, lower=True), END])


def ngrams(hashes: np.ndarray, order: int) -> np.ndarray:
    """Keys of the single words (order 1) or of the neighbouring pairs (order 2)."""
    return hashes if order == 1 else mix(hashes[:-1] * BASE + hashes[1:])


def _block(keys: np.ndarray, blocks: int) -> np.ndarray:
    """The block of a key, from its upper half; sorted keys have sorted blocks."""
    return (((keys >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).astype(np.int64)


def _names(keys: np.ndarray) -> np.ndarray:
    """The 32-bit names of keys in their blocks."""
    return keys.astype(np.uint32)


def _cuts(keys: np.ndarray, blocks: int) -> np.ndarray:
    """Where each block begins among sorted keys, and the end of the last."""
    return np.searchsorted(_block(keys, blocks), np.arange(blocks + 1))


def _joined(parts: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def _positions(names: np.ndarray, order: int, level: int, bits: int) -> np.ndarray:
    """The bits of (n-gram, level) in its block, one column per probe."""
    seed = np.uint64((level * 2 + order) << 32)
    start = mix(names.astype(np.uint64) | seed)
    step = (start >> np.uint64(32)) | np.uint64(1)
    return ((start[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(bits)).astype(np.int64)


def _levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(GROWTH) + 1e-9).astype(np.int64)


def _count(blocks: int):
    """Counts of the n-grams of about CHUNK words at a time, one row per block and order."""

    def counted(texts: list[np.ndarray]) -> pd.DataFrame:
        rows = []
        for order in (1, 2):
            keys, counts = np.unique(np.concatenate([ngrams(t, order) for t in texts]), return_counts=True)
            names, counts, cuts = _names(keys), counts.astype(np.uint32), _cuts(keys, blocks)
            for b in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[b], cuts[b + 1])
                rows.append((b, order, names[own].tobytes(), counts[own].tobytes()))
        return pd.DataFrame(rows, columns=["block", "ngram", "names", "counts"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(tokens(text))
                size += len(held[-1])
                if size >= CHUNK:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    return count


def _sum_counts(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    every = _joined(rows["names"], np.uint32)
    order = np.argsort(every, kind="stable")
    distinct, starts = np.unique(every[order], return_index=True)
    counts = _joined(rows["counts"], np.uint32)[order].astype(np.int64)
    return distinct, np.add.reduceat(counts, starts) if len(starts) else counts


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """One block of the filter, as large as the levels of its n-grams need."""
    counted = {order: _sum_counts(rows[rows["ngram"] == order]) for order in (1, 2)}
    levels = {order: _levels(counts) for order, (_, counts) in counted.items()}
    bits = -(-int(sum(own.sum() for own in levels.values())) * BITS_PER_LEVEL // 8) * 8
    block = np.zeros(bits, bool)
    for order, own in levels.items():
        names = counted[order][0]
        for level in range(1, own.max(initial=0) + 1):
            names, own = names[own >= level], own[own >= level]
            block[_positions(names, order, level, bits)] = True
    words, counts = counted[1]
    return pd.DataFrame(
        [(rows["block"].iat[0], np.packbits(block).tobytes(), counts.sum(), len(words))],
        columns=["block", "bits", "tokens", "words"],
    )


def train_filter(docs: DataFrame) -> LogFrequencyFilter:
    """Count the words and pairs of all ``docs`` and write the filter's blocks to the shared folder."""
    spark, blocks = docs.sparkSession, text_pieces(docs)
    folder = work_dir(spark, "ngrams")
    counts = docs.select(text_bytes().alias("text")).mapInPandas(_count(blocks), "block int, ngram int, names binary, counts binary")
    counts.groupBy("block").applyInPandas(_build, "block int, bits binary, tokens long, words long").write.parquet(folder)
    table = spark.read.parquet(folder)
    total, words = table.agg(F.sum("tokens"), F.sum("words")).first()
    return LogFrequencyFilter(table.select("block", "bits"), blocks, total or 0, words or 0)


def _read_levels(bits: bytes, names: np.ndarray, order: int) -> np.ndarray:
    """The levels of n-grams in their block, 0 for one it does not hold."""
    block, level, going = np.frombuffer(bits, np.uint8), np.zeros(len(names), np.uint8), np.arange(len(names))
    at_level = 0
    while len(going):
        at_level += 1
        at = _positions(names[going], order, at_level, len(block) * 8)
        there = (block.take(at >> 3) >> (7 - (at & 7)).astype(np.uint8)) & 1
        going = going[there.all(axis=1)]
        level[going] = at_level
    return level


def _middle(level: np.ndarray) -> np.ndarray:
    """The count a level stands for: the middle of the whole counts from its lower end to the next one's."""
    low = GROWTH ** (np.arange(256) - 1.0)
    least = np.ceil(low - 1e-6)
    middle = (least + np.maximum(np.ceil(low * GROWTH - 1e-6) - 1, least)) / 2
    middle[0] = 0
    return middle[level]


def read_counts(model: LogFrequencyFilter, keys: np.ndarray, order: int) -> np.ndarray:
    """Counts of a few n-grams as the filter holds them, read block by block; 0 for an n-gram it does not hold."""
    block, level = _block(keys, model.blocks), np.zeros(len(keys), np.uint8)
    for row in model.table.where(F.col("block").isin(np.unique(block).tolist())).toLocalIterator():
        own = block == row["block"]
        level[own] = _read_levels(row["bits"], _names(keys[own]), order)
    return _middle(level)


class Group(NamedTuple):
    """Several texts as one run of words: where each text starts, and which words follow another of their text."""

    starts: np.ndarray
    words: np.ndarray
    linked: np.ndarray

    @classmethod
    def of(cls, texts: pd.Series) -> Group:
        every = [tokens(text) for text in texts]
        starts = np.cumsum([0, *map(len, every)])[:-1]
        words = np.concatenate(every)
        linked = np.ones(len(words), bool)
        linked[starts] = False
        return cls(starts, words, linked)

    def pairs(self) -> np.ndarray:
        return ngrams(self.words, 2)[self.linked[1:]]


def _ask(blocks: int):
    """What a group of documents asks each block: its distinct words, with their counts in the training texts, and pairs."""

    def ask(docs: pd.DataFrame) -> pd.DataFrame:
        group = Group.of(docs["text"])
        words, place = np.unique(group.words, return_inverse=True)
        learnt = np.repeat(docs["learn"].to_numpy(bool), np.diff(np.append(group.starts, len(group.words))))
        counts = np.bincount(place[learnt], minlength=len(words))
        pairs = np.unique(group.pairs())
        names, w, p = _names(pairs), _cuts(words, blocks), _cuts(pairs, blocks)
        rows = [
            (b, docs["part"].iat[0], words[w[b] : w[b + 1]].tobytes(), counts[w[b] : w[b + 1]].tobytes(), names[p[b] : p[b + 1]].tobytes())
            for b in np.flatnonzero(np.diff(w) + np.diff(p))
        ]
        return pd.DataFrame(rows, columns=["block", "part", "words", "counts", "pairs"])

    return ask


def _answer(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """Answer every group, in the order it asked: exact counts of its words, and the filter's levels of words and pairs."""
    words = _joined(asked["words"], np.uint64)
    distinct, place = np.unique(words, return_inverse=True)
    counts = np.zeros(len(distinct), np.int64)
    np.add.at(counts, place, _joined(asked["counts"], np.int64))

    def levels(names: np.ndarray, order: int) -> np.ndarray:
        return _read_levels(held["bits"].iat[0], names, order) if len(held) else np.zeros(len(names), np.uint8)

    def dealt(values: np.ndarray, column: str, width: int) -> list[bytes]:
        ends = np.cumsum([len(own) // width for own in asked[column]])
        return [values[end - len(own) // width : end].tobytes() for own, end in zip(asked[column], ends)]

    return pd.DataFrame({
        "part": asked["part"],
        "block": asked["block"],
        "counts": dealt(counts[place], "words", 8),
        "seen": dealt(levels(_names(distinct), 1)[place], "words", 8),
        "paired": dealt(levels(_joined(asked["pairs"], np.uint32), 2), "pairs", 4),
    })


def log_probabilities(group: Group, seen: np.ndarray, paired: np.ndarray, whole: float) -> np.ndarray:
    """log10 probability of the tokens of each text, from the counts of its words and pairs.

    A text comes from one of two sources, equally likely beforehand: words
    drawn one by one, or words that follow their neighbour, whose chance mixes
    the share of the pair among its first word with that of the word alone.
    """
    alone = (seen + 0.1) / whole
    follows = np.minimum(paired / np.maximum(seen[:-1][group.linked[1:]], 1), 1.0)
    chained = alone.copy()
    chained[group.linked] = PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * alone[group.linked]
    singly, linked = (np.add.reduceat(np.log(p), group.starts) for p in (alone, chained))
    return (np.logaddexp(singly, linked) - np.log(2)) / np.log(10)


def _score(whole: float):
    """The model's score of each text of a group beside its known words and the exact base."""

    def score(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        group, answers = Group.of(docs["text"]), answers.sort_values("block")
        place = np.unique(group.words, return_inverse=True)[1]
        which = np.unique(group.pairs(), return_inverse=True)[1]
        counts = _joined(answers["counts"], np.int64)
        seen, paired = (_middle(_joined(answers[c], np.uint8)) for c in ("seen", "paired"))
        return pd.DataFrame({
            "id": docs["id"],
            "score": log_probabilities(group, seen[place], paired[which], whole),
            "n_tokens": np.diff(np.append(group.starts, len(group.words))),
            "n_known": np.add.reduceat((counts > 0).astype(np.int64)[place], group.starts),
            "base": np.add.reduceat(np.log10((counts + 0.1) / whole)[place], group.starts),
        })

    return score


def with_word_base(docs: DataFrame, learn: Column, model: LogFrequencyFilter) -> DataFrame:
    """Scores beside an exact word-by-word base, learnt from the rows where ``learn`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score.
    Documents ask in groups for the counts of their words and pairs, and each
    block of the model answers for its own; no list of n-grams is ever in one place.
    """
    parts = text_pieces(docs)
    texts = docs.select(
        document_id(), text_bytes().alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    ).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    asked = texts.groupBy("part").applyInPandas(_ask(model.blocks), "block int, part int, words binary, counts binary, pairs binary")
    answers = asked.groupBy("block").cogroup(model.table.groupBy("block")).applyInPandas(
        _answer, "part int, block int, counts binary, seen binary, paired binary"
    )
    scored = texts.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(
        _score(model.tokens + 0.1 * (model.words + 1)), "id long, score double, n_tokens long, n_known long, base double"
    )
    return scored.select(
        given_id(),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )


def score_texts(docs: DataFrame, model: LogFrequencyFilter) -> DataFrame:
    """doc_id and score, the log10 probability of each text; a null text is an end alone."""
    return with_word_base(docs, F.lit(False), model).select("doc_id", "score")

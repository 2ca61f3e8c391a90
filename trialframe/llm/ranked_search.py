"""The documents that match each search item best, term by term with a limited set of accumulators.

A document's score is a sum over the item's terms, rare terms counting most. Tasks
hold a batch of documents as postings (term -> documents) and take an item's terms
from the rarest on. Each document met gets an accumulator, until the terms left could
not lift a new one to the k-th best partial score: from then on the terms only
complete the scores of documents that have one. Nothing is lost, since partial scores
only grow, and most of the postings of common terms open no accumulator.

Documents are read twice for each block of items: once to count, once to score. No
postings are shuffled; each task hands on its k best per item.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialframe.llm.words import document_id, given_id, text_bytes

# A block of items is sent to every task; it holds about this much text.
BLOCK_BYTES = 4 << 20

# ASCII letters and digits and everything beyond ASCII make up terms; A-Z become a-z.
_TERM_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in bytes(range(256)).lower()
)


class Item(NamedTuple):
    """Term numbers of an item from the rarest on, and their weights."""

    terms: np.ndarray
    weights: np.ndarray


class Postings(NamedTuple):
    """Rows and gains of term t lie between ``starts[t]`` and ``starts[t + 1]``; ``best`` is its largest gain."""

    rows: np.ndarray
    gains: np.ndarray
    starts: np.ndarray
    best: np.ndarray


def terms_of(text: bytes | None) -> list[bytes]:
    return [] if text is None else text.translate(_TERM_BYTES).split()


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> np.ndarray:
    """Documents with each term, then the documents with any term and the number of all their terms."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(len(numbers) + 2, np.int64)
        for batch in batches:
            for text in batch["text"]:
                terms = terms_of(text)
                held = [numbers[term] for term in set(terms) if term in numbers]
                found[held] += 1
                found[-2:] += bool(terms), len(terms)
        yield pd.DataFrame({"term": np.arange(len(found)), "found": found})

    counts = docs.select(text_bytes().alias("text")).mapInPandas(count, "term int, found long")
    totals = np.zeros(len(numbers) + 2, np.int64)
    for term, found in counts.groupBy("term").agg(F.sum("found")).collect():
        totals[term] = found
    return totals


def _postings(texts: pd.Series, numbers: dict[bytes, int], holders: int, length: int) -> Postings:
    """Postings of a batch; a gain grows with a term's repeats and falls with the document's length."""
    rows, terms, repeats, damping = [], [], [], np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts):
        words = terms_of(text)
        damping[row] = 10 + 90 * len(words) * holders // max(length, 1)
        found = Counter(filter(numbers.__contains__, words))
        rows += [row] * len(found)
        terms += map(numbers.__getitem__, found)
        repeats += found.values()
    row, term, repeat = (np.array(values, np.int64) for values in (rows, terms, repeats))
    order = np.argsort(term, kind="stable")
    row, term, repeat = row[order], term[order], repeat[order]
    gain = 1_000_000_000 * repeat // (1000 * repeat + 8 * damping[row])
    best = np.zeros(len(numbers), np.int64)
    np.maximum.at(best, term, gain)
    return Postings(row, gain, np.searchsorted(term, np.arange(len(numbers) + 1)), best)


def score_item(item: Item, postings: Postings, size: int, k: int, floor_score: int) -> np.ndarray:
    """Exact scores of all rows that can be among the ``k`` best, others as 0; ``floor_score`` is k-th best so far."""
    scores, opened = np.zeros(size, np.int64), np.zeros(size, bool)
    reach = np.cumsum((item.weights * postings.best[item.terms])[::-1])[::-1]
    creating, count = True, 0
    for number, (term, weight) in enumerate(zip(item.terms, item.weights)):
        span = slice(postings.starts[term], postings.starts[term + 1])
        rows, gains = postings.rows[span], postings.gains[span] * weight
        if creating:
            if count >= k:
                floor_score = max(floor_score, np.partition(scores[opened], -k)[-k])
            creating = reach[number] >= floor_score
        if not creating:
            kept = opened[rows]
            rows, gains = rows[kept], gains[kept]
        elif len(rows):
            opened[rows] = True
            count = np.count_nonzero(opened)
        scores[rows] += gains
    return scores


def _search_block(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """(item_id, id, score): the ``k`` best documents of each task for each item of the block."""
    wanted: dict[object, set[bytes]] = {}
    for item_id, text in zip(items["item_id"].to_pylist(), items["text"].to_pylist()):
        wanted.setdefault(item_id, set()).update(terms_of(text))
    numbers = {term: number for number, term in enumerate(sorted(set().union(*wanted.values())))}
    *frequency, holders, length = map(int, _count_terms(docs, numbers))
    weight = [floor(1000 * log((2 * holders + 2) / (2 * df + 1))) for df in frequency]

    def ordered(terms: set[bytes]) -> Item:
        found = sorted((numbers[term] for term in terms), key=lambda number: (frequency[number], number))
        return Item(np.array(found, np.int64), np.array([weight[number] for number in found], np.int64))

    prepared, kind = [ordered(terms) for terms in wanted.values()], items.schema.field("item_id").type

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(prepared)
        for batch in batches:
            ids, postings = batch["id"].to_numpy(), _postings(batch["text"].to_pylist(), numbers, holders, length)
            for place, item in enumerate(prepared):
                known, reached = best[place]
                least = int(reached[-1]) if len(reached) == k else 1
                scores = score_item(item, postings, len(ids), k, least)
                good = np.flatnonzero(scores >= least)
                if len(good):
                    known, reached = np.concatenate([known, ids[good]]), np.concatenate([reached, scores[good]])
                    order = np.lexsort((known, -reached))[:k]
                    best[place] = known[order], reached[order]
        owners = [item_id for item_id, (ids, _) in zip(wanted, best) for _ in range(len(ids))]
        columns = [np.concatenate([none, *part]) for part in zip(*best)] if best else [none, none]
        yield pa.RecordBatch.from_arrays([pa.array(owners, kind), *map(pa.array, columns)], ["item_id", "id", "score"])

    schema = f"item_id {_sql_type(docs, items)}, id long, score long"
    return docs.select(document_id(), text_bytes().alias("text")).mapInArrow(search, schema)


def _sql_type(docs: DataFrame, items: pa.Table) -> str:
    return docs.sparkSession.createDataFrame(items.select(["item_id"]).slice(0, 0)).schema["item_id"].dataType.simpleString()


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest score above 0 for each item.

    Terms are runs of ASCII letters and digits and of any characters beyond ASCII.
    Equal scores stand by ascending doc_id, null first. Null and empty texts have no
    terms; documents that share an id are ranked one by one; items that share an id
    (or have none) are one item with the terms of all. Items are searched in blocks of
    bounded size, each against all documents.
    """
    texts = items.select("item_id", text_bytes().alias("text"))
    blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = None
    for number in range(blocks):
        part = _search_block(docs, texts.where(block == number).toArrow(), k)
        found = part if found is None else found.unionByName(part)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", given_id(), "score")

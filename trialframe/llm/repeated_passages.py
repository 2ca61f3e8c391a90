"""Removal of passages that an earlier document, or an earlier place in the same one, already holds.

Every run of ``width`` words is a window with a Rabin-Karp hash. Documents are
dealt by id into groups of bounded text. A group sends each distinct window once, with the
smallest document that holds it, to the task that counts that hash; the task
answers every group whose copy is not the first. Back with the texts, the
repeated windows are merged into maximal intervals and cut out. A passage in a
third of all documents so costs one message per group, not one per document.

Windows are compared by 64-bit hashes: among n distinct windows, about
n * n / 4e19 are taken for repeats by accident.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm.words import given_id, grouped, hash_words, split_words, text_pieces, window_hashes

WIDTH = 20
# Text of one group. A task needs about 15 times as much memory while it sorts the group's windows.
GROUP_BYTES = 8 << 20

MESSAGE = "bucket int, part int, windows binary, ids binary, runs binary"
CLEANED = "id long, text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"


def _windows(docs: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, id, start, row) of every window of a group, in the order of id and start."""
    hashes = [window_hashes(hash_words(split_words(text)), width) for text in docs["text"]]
    sizes = [len(h) for h in hashes]
    ids = np.repeat(docs["id"].to_numpy(np.int64), sizes)
    starts = np.concatenate([np.arange(n) for n in sizes] or [np.empty(0, np.int64)])
    windows = np.concatenate(hashes or [np.empty(0, np.uint64)])
    rows = np.repeat(np.arange(len(docs)), sizes)
    if not docs["id"].is_unique:
        order = np.lexsort((starts, ids))
        return windows[order], ids[order], starts[order], rows[order]
    return windows, ids, starts, rows


def _send(width: int, buckets: int):
    """One message per bucket: the group's distinct windows there, with the first document of each."""

    def send(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values("id", kind="stable")
        windows, ids, _, _ = _windows(docs, width)
        first = np.sort(np.unique(windows, return_index=True)[1])
        windows, ids = windows[first], ids[first]
        bucket = (windows % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        used, at = np.unique(bucket[order], return_index=True)
        rows = []
        for b, chosen in zip(used, np.split(order, at[1:])):
            change = np.flatnonzero(np.diff(ids[chosen], prepend=ids[chosen[0]] - 1))
            runs = np.diff(np.append(change, len(chosen))).astype(np.int32)
            rows.append((b, docs["part"].iat[0], windows[chosen].tobytes(), ids[chosen][change].tobytes(), runs.tobytes()))
        return pd.DataFrame(rows, columns=["bucket", "part", "windows", "ids", "runs"])

    return send


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """For each group, its windows in this bucket that a document elsewhere holds first."""
    windows = np.concatenate([np.frombuffer(w, np.uint64) for w in messages["windows"]])
    ids = np.concatenate(
        [np.repeat(np.frombuffer(i, np.int64), np.frombuffer(r, np.int32)) for i, r in zip(messages["ids"], messages["runs"])]
    )
    parts = np.repeat(messages["part"].to_numpy(), [len(w) // 8 for w in messages["windows"]])
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    order = order[np.append(same, False) | np.append(False, same)]
    order = order[np.lexsort((ids[order], windows[order]))]
    later = order[1:][windows[order][1:] == windows[order][:-1]]
    later = later[np.argsort(parts[later], kind="stable")]
    used, at = np.unique(parts[later], return_index=True)
    return pd.DataFrame(
        [(p, windows[chosen].tobytes()) for p, chosen in zip(used, np.split(later, at[1:]))], columns=["part", "windows"]
    )


def _clean(width: int):
    """Cut the repeated windows out of a group's texts."""

    def clean(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values("id", kind="stable")
        windows, ids, starts, rows = _windows(docs, width)
        _, first, group = np.unique(windows, return_index=True, return_inverse=True)
        repeated = (ids != ids[first][group]) | (starts != starts[first][group])
        elsewhere = np.concatenate([np.frombuffer(w, np.uint64) for w in answers["windows"]] or [np.empty(0, np.uint64)])
        repeated |= np.isin(windows, elsewhere)
        order = np.lexsort((starts[repeated], rows[repeated]))
        starts = starts[repeated][order]
        bounds = np.searchsorted(rows[repeated][order], np.arange(len(docs) + 1))
        cleaned = []
        for row, (key, text) in enumerate(zip(docs["id"], docs["text"])):
            words = split_words(text)
            own = starts[bounds[row] : bounds[row + 1]]
            breaks = np.flatnonzero(np.diff(own) > width) + 1
            spans = [(int(s[0]), int(s[-1]) + width) for s in np.split(own, breaks) if len(s)]
            kept, at = [], 0
            for start, end in spans:
                kept += words[at:start]
                at = end
            kept += words[at:]
            cleaned.append((key, b" ".join(kept).decode(), len(words), len(words) - len(kept), spans))
        return pd.DataFrame(cleaned, columns=["id", "text", "n_words", "n_removed", "removed"])

    return clean


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document the text left, its words joined by one space, and what was removed.

    Returns doc_id, text, n_words, n_removed and removed, the word intervals
    [start, end) that went. A null text has no words and gives an empty text.
    Rows that share an id count as one document: a window is a repeat only of
    an earlier start there. A null id comes before all others.
    """
    parts = text_pieces(docs, GROUP_BYTES)
    texts = grouped(docs, parts)
    messages = texts.groupBy("part").applyInPandas(_send(width, parts), MESSAGE)
    answers = messages.groupBy("bucket").applyInPandas(_answer, "part int, windows binary")
    cleaned = texts.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(_clean(width), CLEANED)
    return cleaned.select(given_id(), "text", "n_words", "n_removed", "removed")

"""Near-duplicate documents by HyperMinHash sketches, banding and exact confirmation.

A document's set holds its distinct five-word shingles. Its sketch splits the
hash space into REGISTERS buckets and keeps each bucket's minimum in 16 bits:
the number of leading zeros and the ten bits after the first one. Bands of four
registers are the candidate keys: a pair at similarity 0.75 misses all 32 bands
with a probability of about 5e-6.

Documents with equal sets are one class and only its smallest id goes on.
Classes that share a band key are chained into pools; each class is in one pool,
so its text moves once however many keys it shares. Inside a pool, pairs not yet
known to be connected are estimated from their sketches, and the exact overlap
of the full sets decides. Large pools are compared block by block in many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm.blocks import block_pairs, likely_in, saved, without
from trialframe.llm.words import NO_ID, document_id, given_id, mix, shingle_set, text_bytes
from trialframe.operators.graphs import component_roots
from trialframe.session import work_dir

REGISTERS = 128
BAND = 4
WIDTH = 5
MANTISSA = 1024
BLOCK = 4096

SIGNATURES = "id long, n_shingles long, digest binary, bands array<long>"


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The compressed registers of a sorted set; an empty bucket borrows a filled one's value."""
    bits = REGISTERS.bit_length() - 1
    starts = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - bits)
    first = np.searchsorted(shingles, starts)
    filled = first < np.append(first[1:], len(shingles))
    least = shingles[np.minimum(first, len(shingles) - 1)] << np.uint64(bits)
    fraction, exponent = np.frexp(least.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63)
    registers = (zeros * MANTISSA + np.clip((fraction * 2 - 1) * MANTISSA, 0, MANTISSA - 1).astype(np.int64)).astype(np.uint16)
    empty, attempt = np.flatnonzero(~filled), 0
    while len(empty):
        attempt += 1
        donor = (mix(empty.astype(np.uint64) + np.uint64(attempt * REGISTERS)) % np.uint64(REGISTERS)).astype(np.int64)
        found = filled[donor]
        registers[empty[found]] = registers[donor[found]]
        empty = empty[~found]
    return registers


def chance_matches(n: np.ndarray | int, m: np.ndarray | int) -> np.ndarray:
    """Share of registers that two unrelated sets of n and m shingles hold in common by accident."""
    zeros = np.arange(64)

    def spread(size):
        load = np.maximum(np.asarray(size, float) / REGISTERS, 1.0)[..., None]
        return (1 - 0.5 ** (zeros + 1.0)) ** load - (1 - 0.5**zeros) ** load

    return (spread(n) * spread(m)).sum(-1) / MANTISSA


def estimated_similarity(registers: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard estimates of one sketch against many, corrected for accidental matches."""
    chance = chance_matches(size, sizes)
    return ((others == registers).mean(axis=1) - chance) / (1 - chance)


def signatures(docs: DataFrame) -> DataFrame:
    """Per document its set size, a 128-bit digest of the set and its band keys (none for an empty set)."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        salt = mix(np.arange(REGISTERS // BAND, dtype=np.uint64))
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                shingles = shingle_set(text, WIDTH)
                bands = mix(sketch(shingles).view(np.uint64) ^ salt).view(np.int64) if len(shingles) else []
                rows.append((key, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), bands))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "digest", "bands"])

    return docs.select(document_id(), text_bytes().alias("text")).mapInPandas(sign, SIGNATURES)


def _links(threshold: int):
    """Compare the classes of one pool (or of two of its blocks); emit links that join its parts."""

    def compare(pool: pd.DataFrame) -> pd.DataFrame:
        ids = pool["id"].to_numpy(np.int64)
        sets = [shingle_set(text, WIDTH) for text in pool["text"]]
        sizes = np.array([len(s) for s in sets])
        sketches = np.array([sketch(s) for s in sets])
        label = np.arange(len(ids))
        found = []
        for i in range(len(ids) - 1):
            other = np.flatnonzero(label[i + 1 :] != label[i]) + i + 1
            other = other[100 * np.minimum(sizes[other], sizes[i]) >= threshold * np.maximum(sizes[other], sizes[i])]
            if not len(other):
                continue
            near = estimated_similarity(sketches[i], sizes[i], sketches[other], sizes[other]) >= threshold / 100 - 0.2
            for j in other[near]:
                if label[j] == label[i]:
                    continue
                at = np.searchsorted(sets[i], sets[j])
                at[at == sizes[i]] = 0
                shared = int((sets[i][at] == sets[j]).sum())
                if 100 * shared >= threshold * (sizes[i] + sizes[j] - shared):
                    label[label == label[j]] = label[i]
                    found.append((ids[i], ids[j]))
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return compare


def near_duplicate_groups(docs: DataFrame, threshold: int = 75, block: int = BLOCK) -> DataFrame:
    """Per document: n_shingles, component_id (smallest id reachable over links) and kept.

    Two documents are linked when 100 * |A n B| >= threshold * |A u B|. Texts
    that are null or hold no word have an empty set and link with nothing.
    Rows that share an id are one node; each is returned with its own
    n_shingles. A row without id is returned with a null component and is kept.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    signatures(docs).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    # A class is the documents of one set; its smallest id stands for it.
    classes = signed.where((F.col("n_shingles") > 0) & (F.col("id") != NO_ID)).groupBy("digest").agg(F.min("id").alias("class_id"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    heads = signed.join(classes, (signed["digest"] == classes["digest"]) & (signed["id"] == classes["class_id"]), "left_semi")
    keys = heads.select("id", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    stars = keys.join(hubs, "band").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    pools = component_roots(stars)
    members = pools.select(F.col("node").alias("id"), "root").unionByName(
        pools.select(F.col("root").alias("id"), "root").distinct()
    )
    members = saved(block_pairs(members, block), "near-duplicate-pools")
    texts = docs.select(document_id(), text_bytes().alias("text"))
    links = (
        likely_in(texts, members, "id")
        .join(members, "id")
        .groupBy("root", "first", "second")
        .applyInPandas(_links(threshold), "a long, b long")
    )
    same_set = signed.where(F.col("id") != NO_ID).join(classes, "digest").where("id != class_id")
    roots = component_roots(links.unionByName(same_set.select(F.col("id").alias("a"), F.col("class_id").alias("b"))))
    component = F.coalesce("root", "doc_id")
    return signed.join(roots, signed["id"] == roots["node"], "left").select(given_id(), "n_shingles", "root").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """The documents that stay: one of each group, with all their columns.

    Of rows with equal doc_id and text (no id being equal to no id) one stays.
    """
    gone = saved(near_duplicate_groups(docs, threshold).where("not kept").select("doc_id").distinct(), "near-duplicates-gone")
    kept = without(docs, gone, "doc_id")
    repeated = docs.groupBy(F.col("doc_id").alias("_again")).count().where("count > 1").select("_again")
    if repeated.isEmpty():
        return kept
    again = F.col("doc_id").eqNullSafe(F.col("_again"))
    once = kept.join(repeated, again, "left_anti")
    return once.unionByName(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))

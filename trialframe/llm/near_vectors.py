"""Near-duplicate vectors by cross-polytope hashing with several probes, and exact confirmation.

A hash rotates a vector by three rounds of random signs and fast Hadamard
transforms and takes the largest coordinate with its sign. Two such hashes name
a bucket. In every table a vector enters three buckets: its own and the two
next best. Pairs that share a bucket are confirmed by their cosine; each pair
counts once, in the smallest bucket that its two vectors share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm.blocks import block_pairs
from trialframe.llm.words import mix, partitions
from trialframe.operators.graphs import component_roots
from trialframe.session import work_dir

TABLES = 10
SIMILARITY = 0.95
BLOCK = 4096


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random rotation: three times random signs, then a fast Hadamard transform."""
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    rng = np.random.default_rng(seed)
    for _ in range(3):
        turned *= rng.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = turned.reshape(len(vectors), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(-1, size)
            half *= 2
        turned /= np.sqrt(size)
    return turned


def buckets(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """The 3 * tables buckets of each vector, as 64-bit keys that differ between tables."""
    keys = []
    rows = np.arange(len(vectors))
    for table in range(tables):
        best = []
        for turn in range(2):
            turned = rotate(vectors, 2 * table + turn)
            size = np.abs(turned)
            first = size.argmax(axis=1)
            lead = size[rows, first]
            size[rows, first] = -1
            second = size.argmax(axis=1)
            corner = [2 * at + (turned[rows, at] < 0) for at in (first, second)]
            best.append((*corner, lead - size[rows, second]))
        (a, a2, _), (b, b2, _) = best
        for left, right in ((a, b), (a2, b), (a, b2)):
            named = ((left * 2**20 + right) * 64 + table).astype(np.uint64) * np.uint64(2**13) + np.uint64(vectors.shape[1] % 2**13)
            keys.append(mix(named))
    return np.array(keys).T.view(np.int64)


def _sign(tables: int):
    """Unit vectors and bucket keys of a batch; vectors that cannot be compared are left out."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = [np.array(v, np.float64) for v in batch["embedding"]]
            lengths = np.array([len(v) if np.isfinite(v).all() and v.any() else 0 for v in vectors])
            for length in np.unique(lengths[lengths > 0]):
                chosen = np.flatnonzero(lengths == length)
                units = np.array([vectors[i] for i in chosen])
                units /= np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                yield pd.DataFrame(
                    {
                        "id": batch["id"].to_numpy()[chosen],
                        "copies": batch["copies"].to_numpy()[chosen],
                        "unit": [u.tobytes() for u in units],
                        "keys": list(buckets(units, tables)),
                    }
                )

    return sign


def _compare(similarity: float):
    """Links within the buckets of one group: (a, a, number of links) and (a, b, 0) for links that connect."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (key, first, second), bucket in group.groupby(["root", "first", "second"], sort=False):
            if len(bucket) < 2:
                continue
            ids, copies, own = (bucket[c].to_numpy() for c in ("id", "copies", "own"))
            units = np.array([np.frombuffer(u) for u in bucket["unit"]])
            keys = np.array(list(bucket["keys"]))
            counts, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for start in range(0, len(ids), 256):
                near = units[start : start + 256] @ units.T >= similarity
                a, b = np.nonzero(near)
                a += start
                fresh = (a < b) & ((own[a] != own[b]) | (first == second))
                a, b = a[fresh], b[fresh]
                for cut in range(0, len(a), 20_000):
                    x, y = a[cut : cut + 20_000], b[cut : cut + 20_000]
                    shared = (keys[x][:, :, None] == keys[y][:, None, :]).any(axis=2)
                    here = np.where(shared, keys[x], np.iinfo(np.int64).max).min(axis=1) == key
                    x, y = x[here], y[here]
                    np.add.at(counts, x, copies[y])
                    np.add.at(counts, y, copies[x])
                    apart = label[x] != label[y]
                    for i, j in zip(x[apart], y[apart]):
                        if label[i] != label[j]:
                            label[label == label[j]] = label[i]
                            found.append((ids[i], ids[j], 0))
            found += [(i, i, n) for i, n in zip(ids, counts) if n]
        return pd.DataFrame(found, columns=["a", "b", "links"], dtype=np.int64)

    return compare


def near_vector_groups(vectors: DataFrame, similarity: float = SIMILARITY, tables: int = TABLES, block: int = BLOCK) -> DataFrame:
    """Per row of vectors (vec_id, embedding): n_links, component_id and kept.

    n_links counts the other rows at a cosine of ``similarity`` or more, in
    double precision. Vectors that are null, empty or zero, or hold null or
    non-finite numbers, link with nothing; nor do vectors of different
    lengths. Equal vectors are compared once for all their rows. A row without
    vec_id is returned unlinked.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "near-vectors")
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = given.where("vec_id is not null and embedding is not null")
    classes = usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes.mapInPandas(_sign(tables), "id long, copies long, unit binary, keys array<long>").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    entries = block_pairs(signed.select("id", F.explode(F.array_distinct("keys")).alias("root")), block)
    task = F.pmod(F.xxhash64("root", "first", "second"), F.lit(4 * partitions(spark)))
    found = entries.join(signed, "id").withColumn("task", task).groupBy("task").applyInPandas(_compare(similarity), "a long, b long, links long")
    found.write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    same = usable.join(classes.select("embedding", F.col("id").alias("head")), "embedding").join(
        signed.select(F.col("id").alias("head"), "copies"), "head"
    )
    same.select("vec_id", "head", "copies").distinct().write.parquet(f"{folder}/rows")
    same = spark.read.parquet(f"{folder}/rows")
    edges = found.select("a", "b").unionByName(same.select(F.col("vec_id").alias("a"), F.col("head").alias("b")))
    roots = component_roots(edges).select(F.col("node").alias("vec_id"), "root")
    linked = same.join(counts, same["head"] == counts["id"], "left").groupBy("vec_id").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return (
        given.select("vec_id")
        .join(linked, "vec_id", "left")
        .join(roots, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("root", "vec_id").alias("component_id"),
            F.coalesce(F.coalesce("root", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )

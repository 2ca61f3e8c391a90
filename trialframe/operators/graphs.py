"""Connected components of an edge list, by alternating large-star and small-star steps.

Each step reattaches a node's neighbours to the smallest node it can see, so a
component collapses into a star around its smallest node in a number of rounds
that grows with the log of its size, whatever the order of the names. Every
round is written to the shared checkpoint folder: lineage stays short, and a
lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.session import work_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a node to the smallest node in its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    others = edges.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.unionByName(least.select("a", F.col("low").alias("b")))


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) that is not the smallest of its component.

    Either direction of an edge is enough; repeated edges, loops and edges
    with a null end change nothing.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")
    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    ordered.distinct().write.parquet(f"{folder}/0")
    current, before, rounds = spark.read.parquet(f"{folder}/0"), None, 0
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, rounds = state, rounds + 1
        _small_star(_large_star(current).distinct()).distinct().write.parquet(f"{folder}/{rounds}")
        current = spark.read.parquet(f"{folder}/{rounds}")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) with label the smallest node of its component; a node without edges is its own."""
    return (
        nodes.select("node")
        .distinct()
        .join(component_roots(edges), "node", "left")
        .select("node", F.coalesce("root", "node").alias("label"))
    )

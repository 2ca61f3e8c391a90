"""From raw documents to a sharded training corpus.

Each stage works on all documents the one before kept: reject poor text, keep one
of each group of near copies, drop what holds benchmark items, mix sources to
their target weights, and deal the result into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialframe.llm import queries
from trialframe.session import work_dir

STAGES = [
    ("quality", queries.keep_good),
    ("near_duplicates", queries.keep_distinct),
    ("benchmark", queries.keep_untested),
    ("mixing", queries.mix_sources),
    ("sharding", queries.place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; each result is written to the shared folder and read again."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs

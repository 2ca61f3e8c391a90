"""Dense, ordered row numbers without moving every row into one task.

A global ``row_number()`` window sorts the whole input in a single
partition. Instead the rows are range-partitioned on the order key, each
partition is numbered locally, and the per-partition row counts (one small
number per partition) give each partition's starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.session import checkpoint_root


def ordered_index(df: DataFrame, order_cols: list[str], start: int, name: str = "row_index") -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order_cols`` (ties in any order)."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # Freeze partition ids and local positions so the counts and the numbering agree,
    # even when a lost executor forces a recomputation.
    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True)
    counts = sorted((row["_part"], row["count"]) for row in tagged.groupBy("_part").count().collect())
    offsets = [0] * (counts[-1][0] + 1 if counts else 1)
    running = 0
    for part, count in counts:
        offsets[part] = running
        running += count
    offset = F.get(F.array(*map(F.lit, offsets)), F.col("_part"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return tagged.select(
        *[F.col(c) for c in df.columns],
        (F.lit(start) + F.lit(1) + offset.cast("long") + local).cast("long").alias(name),
    )

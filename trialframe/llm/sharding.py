"""Stable assignment of documents to shards by jump consistent hashing.

A key's jumps are drawn from its own hash, so key and shard count alone decide
the shard, and one more shard only takes keys into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key makes about ln(shards) jumps; the chain may end here without breaking the rule above.
MAX_JUMPS = 128
ROWS_PER_BLOCK = 50_000


def jump_hash(key: Column, shards: int) -> Column:
    """Shard 0 .. shards - 1 of a key. Null keys share one shard."""

    def jump(at: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(2.0**53)
        landed = F.least(F.floor((at["next"] + 1) / draw), F.lit(shards).cast("long"))
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), landed.alias("next"))).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda at: at["shard"].cast("int"))


def with_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of every ``_shard`` from 0 without gaps, as ``_slot``.

    Shards are cut into blocks of bounded size; blocks are numbered in parallel
    and start where the blocks before them end.
    """
    blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    cut = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    before = Window.partitionBy("_shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("_shard", "_block").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy("_shard", "_block").orderBy(*order)) - 1
    numbered = cut.withColumn("_place", place).join(starts, ["_shard", "_block"])
    return numbered.withColumn("_slot", (F.col("_start") + F.col("_place")).cast("long")).drop("_block", "_place", "_start")


def assign_shards(docs: DataFrame, shards: int = 16, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """All columns of ``docs`` with its shard, its slot there and the shard it would have with one more.

    Columns of ``docs`` named shard, slot or grown_shard are replaced. Rows
    that share an id share a shard and take slots of their own.
    """
    kept = docs.drop("shard", "slot", "grown_shard")
    key = F.col("doc_id").cast("long")
    placed = with_slots(kept.withColumn("_shard", jump_hash(key, shards)), list(order))
    return placed.select(
        *kept.columns,
        F.col("_shard").alias("shard"),
        F.col("_slot").alias("slot"),
        jump_hash(key, shards + 1).alias("grown_shard"),
    )

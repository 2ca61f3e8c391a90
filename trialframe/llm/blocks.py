"""Joins of texts with tables of ids, and comparing all members of large groups in many bounded tasks.

A long text should not be shuffled only to learn that no row asks for it. Keys are
therefore gathered in a bitmap of fixed size, which every executor gets: rows whose
bit is not set go no further, and only the rest take part in the join itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.session import work_dir

# 16 MB, however many keys there are: with 12 million of them, 9 % of the other rows pass as well.
FILTER_BITS = 1 << 27
# Spark's bitmap functions fill bitmaps of this many bits.
BITMAP_BITS = 1 << 15


def saved(table: DataFrame, name: str) -> DataFrame:
    """``table``, computed once and read back, so that Spark knows its real size when it plans a join."""
    path = work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _marked(rows: DataFrame, keys: DataFrame, names: tuple[str, ...], how: str) -> tuple[DataFrame, Column, list[Column]]:
    """``rows`` beside their bitmap, whether their bit is set, and the columns to drop afterwards."""
    bit = F.pmod(F.xxhash64(*names), F.lit(FILTER_BITS))
    typed = keys.select(*[F.col(name).cast(rows.schema[name].dataType).alias(name) for name in names])
    bitmaps = typed.groupBy(F.floor(bit / BITMAP_BITS).alias("_bitmap")).agg(
        F.bitmap_construct_agg(F.pmod(bit, F.lit(BITMAP_BITS))).alias("_bits")
    )
    beside = rows.join(F.broadcast(bitmaps), F.floor(bit / BITMAP_BITS) == bitmaps["_bitmap"], how)
    place = F.pmod(bit, F.lit(BITMAP_BITS)).cast("int")
    byte = F.conv(F.hex(F.substring(bitmaps["_bits"], F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    is_set = F.coalesce(F.getbit(byte, F.pmod(place, F.lit(8))) == 1, F.lit(False))
    return beside, is_set, [bitmaps["_bitmap"], bitmaps["_bits"]]


def likely_in(rows: DataFrame, keys: DataFrame, *names: str) -> DataFrame:
    """The rows whose ``names`` stand in ``keys``, and a few others; to be joined with ``keys`` next."""
    beside, is_set, extra = _marked(rows, keys, names, "inner")
    return beside.where(is_set).drop(*extra)


def without(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The rows whose ``name`` does not stand in ``keys``, a one-column table; a null stands in none."""
    beside, is_set, extra = _marked(rows, keys, (name,), "left")
    unsure = beside.where(is_set).drop(*extra)
    return beside.where(~is_set).drop(*extra).unionByName(unsure.join(keys, name, "left_anti").select(*unsure.columns))


def block_pairs(members: DataFrame, block: int) -> DataFrame:
    """(id, root, own, first, second): the block pairs of its group in which a member is compared.

    A group up to ``block`` members is one block and so one pair; a larger one
    is cut by hash, and every two of its blocks meet in exactly one pair. A
    group of one has nothing to compare and is left out.
    """
    size = F.count(F.lit(1))
    sizes = members.groupBy("root").agg(size.alias("members"), F.ceil(size / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (
        members.join(sizes.where("members > 1"), "root")
        .select("id", "root", own.alias("own"), met)
        .select("id", "root", "own", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
    )

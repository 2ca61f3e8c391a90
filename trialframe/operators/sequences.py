"""Ordered per-key scans (previous row, running max, running sum) that split hot keys.

A window partitioned by key puts every row of a key into one task, so one
study holding a third of all snapshots would become one third of the job in
a single task. Here the rows are range-partitioned on (key, order): a large
key spreads over several partitions, each scanned by an ordinary window
keyed by (partition, key). Only the first rows of a key in a partition miss
their predecessor; since rows are sorted, that predecessor state is the end
of the nearest earlier partition, which is one row per partition. Those
boundary rows (at most the number of partitions) are chained on the driver
and applied with an array lookup on the partition id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialframe.session import checkpoint_root


def _lookup(values: dict, data_type) -> Column:
    """An array literal with one place per partition id, read at this row's partition."""
    if not values:
        return F.lit(None).cast(data_type)
    places = [F.lit(values.get(part)).cast(data_type) for part in range(max(values) + 1)]
    return F.get(F.array(*places), F.col("_part"))


def scan_by_key(
    df: DataFrame,
    key: str,
    order: list[str],
    lags: list[str] = (),
    max_before: str | None = None,
    sum_upto: str | None = None,
) -> DataFrame:
    """Add, per row and following ``order`` within ``key``:

    * ``prev_<c>`` for each ``c`` in ``lags``: the previous row's value (NULL on a key's first row);
    * ``max_before``: the largest ``max_before`` value over the key's earlier rows (NULLs ignored);
    * ``sum_upto``: the sum of ``sum_upto`` over the key's rows up to and including this one.

    Order ties within a key must not occur (the order columns end in a unique id).
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    types = {f.name: f.dataType for f in df.schema.fields}
    # Range partitioning reads its input twice: keep what was computed for the first time.
    tagged = df.checkpoint().repartitionByRange(parts, key, *order).withColumn("_part", F.spark_partition_id()).checkpoint()

    scan = Window.partitionBy("_part", key).orderBy(*order)
    local = {f"prev_{c}": F.lag(c).over(scan) for c in lags}
    local["_first"] = F.row_number().over(scan) == 1
    if max_before:
        local["_max_before"] = F.max(max_before).over(scan.rowsBetween(Window.unboundedPreceding, -1))
    if sum_upto:
        local["_sum_upto"] = F.sum(sum_upto).over(scan.rowsBetween(Window.unboundedPreceding, 0))
    scanned = tagged.withColumns(local)

    # One row per partition: its last key, that key's last row there, and its max and sum there.
    group_aggs = [F.max_by(F.struct(*order, *lags), F.struct(*order)).alias("last")]
    group_aggs.append(F.max(max_before).alias("gmax") if max_before else F.lit(None).alias("gmax"))
    group_aggs.append(F.sum(sum_upto).alias("gsum") if sum_upto else F.lit(None).alias("gsum"))
    groups = tagged.groupBy("_part", key).agg(*group_aggs)
    ends = groups.groupBy("_part").agg(F.max_by(F.struct(key, "last", "gmax", "gsum"), F.col(key)).alias("end"))
    boundary = sorted((row["_part"], row["end"]) for row in ends.collect())

    carry = None
    carried: dict[int, tuple] = {}
    for part, end in boundary:
        if carry is not None:
            carried[part] = carry
        if carry is not None and carry[0] == end[key]:
            top = max([v for v in (carry[2], end["gmax"]) if v is not None], default=None)
            total = (carry[3] or 0) + (end["gsum"] or 0)
        else:
            top, total = end["gmax"], end["gsum"]
        carry = (end[key], end["last"], top, total)

    same_key = F.coalesce(F.col(key) == _lookup({p: c[0] for p, c in carried.items()}, types[key]), F.lit(False))
    fixed = {}
    for c in lags:
        incoming = _lookup({p: carry_row[1][c] for p, carry_row in carried.items()}, types[c])
        fixed[f"prev_{c}"] = F.when(F.col("_first") & same_key, incoming).otherwise(F.col(f"prev_{c}"))
    if max_before:
        incoming = _lookup({p: c[2] for p, c in carried.items()}, types[max_before])
        fixed[max_before + "_before"] = F.when(same_key, F.greatest("_max_before", incoming)).otherwise(
            F.col("_max_before")
        )
    if sum_upto:
        incoming = _lookup({p: c[3] for p, c in carried.items()}, "bigint")
        fixed[sum_upto + "_upto"] = F.col("_sum_upto") + F.when(same_key, F.coalesce(incoming, F.lit(0))).otherwise(0)
    result = scanned.withColumns(fixed)
    return result.drop("_part", "_first", "_max_before", "_sum_upto")

"""Per-key ordered scans agree with plain per-key windows, whatever the partitioning."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trialframe.operators.sequences import scan_by_key


@pytest.mark.parametrize("parts", ["1", "3", "8", "32"])
def test_scan_matches_window_with_a_hot_key(spark, parts):
    rng = random.Random(7)
    rows = []
    # One key holds most rows, as a study with very many snapshots would.
    for rid, key in enumerate(["HOT"] * 300 + [rng.choice("ABCDEFGHIJ") for _ in range(200)]):
        rows.append((key, f"r{rng.randint(1, 50):03d}", rid, rng.choice(["x", "y", None]), rng.choice([None, 1, 2, 3]), rng.randint(0, 1)))
    df = spark.createDataFrame(rows, "k string, run string, rid long, v string, d int, s int")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = scan_by_key(df, "k", ["run", "rid"], lags=["v", "rid"], max_before="d", sum_upto="s")
        got_rows = {r["rid"]: (r["prev_v"], r["prev_rid"], r["d_before"], r["s_upto"]) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    w = Window.partitionBy("k").orderBy("run", "rid")
    ref = df.select(
        "rid",
        F.lag("v").over(w).alias("pv"),
        F.lag("rid").over(w).alias("pr"),
        F.max("d").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mb"),
        F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("su"),
    )
    assert got_rows == {r["rid"]: (r["pv"], r["pr"], r["mb"], r["su"]) for r in ref.collect()}


def test_hot_key_spreads_over_partitions(spark):
    df = spark.createDataFrame([("HOT", f"r{i:04d}", i) for i in range(400)], "k string, run string, rid long")
    ranged = df.repartitionByRange(8, "k", "run", "rid").select(F.spark_partition_id().alias("p")).distinct()
    assert ranged.count() > 1

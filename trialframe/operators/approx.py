"""Approximate aggregates whose memory does not grow with the data.

Each keeps a fixed-size sketch per group (HyperLogLog for distinct counts,
a quantile summary for quartiles, a frequent-items sketch for heavy
hitters); partial sketches are built before the shuffle and merged after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.functions import json as J
from trialframe.functions.text import clean_code
from trialframe.operators import gold as G
from trialframe.operators import silver as S

# HyperLogLog relative standard deviation for distinct counts (1%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000
# Items the heavy-hitter sketch tracks; its count error is below 3.5 / this of the total,
# far inside the gap between the 0.9% floor and the 1% target.
HEAVY_HITTER_TRACKED = 100_000
HEAVY_HITTER_SHARE = 0.01
# Reported sponsors must clear this share: between the 0.9% floor and the 1% target.
HEAVY_HITTER_CUTOFF = 0.0095


def approx_country_reach(raw: DataFrame) -> DataFrame:
    """Estimated distinct studies ever listing a site in each country, over all snapshots."""
    doc = J.parse(F.col("source_payload"))
    sites = S.objects_of(J.array_at(doc, S.LOCATIONS))
    countries = F.array_distinct(
        F.filter(F.transform(sites, lambda s: clean_code(J.string_at(s, "$.country"))), lambda c: c.isNotNull())
    )
    pairs = raw.select("nct_id", F.explode(countries).alias("country"))
    return pairs.groupBy("country").agg(
        F.approx_count_distinct("nct_id", DISTINCT_RSD).cast("bigint").alias("reach")
    )


def approx_duration_quantiles(docs: DataFrame) -> DataFrame:
    days = docs.select(G.duration_days().alias("days")).where(F.col("days").isNotNull())
    stats = days.agg(
        F.count(F.lit(1)).alias("studies"),
        F.percentile_approx("days", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"),
    )
    return stats.select(
        "studies",
        F.col("q")[0].cast("double").alias("p25_days"),
        F.col("q")[1].cast("double").alias("median_days"),
        F.col("q")[2].cast("double").alias("p75_days"),
    )


def approx_top_sponsors(docs: DataFrame) -> DataFrame:
    """Lead sponsors holding at least about 1% of current studies, with estimated counts."""
    names = docs.select(G.lead_sponsor().alias("name")).where(F.col("name").isNotNull())
    top = int(1 / HEAVY_HITTER_SHARE) + 1
    sketch = names.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(name, {top}, {HEAVY_HITTER_TRACKED})").alias("top"),
    )
    items = sketch.select("n", F.explode("top").alias("hit")).select(
        "n", F.col("hit.item").alias("sponsor_name"), F.col("hit.count").cast("bigint").alias("studies")
    )
    return items.where(F.col("studies") >= F.col("n") * HEAVY_HITTER_CUTOFF).select("sponsor_name", "studies")

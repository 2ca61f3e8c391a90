"""Resolve spelling variants of sponsor and site names into canonical organisations.

Every name (lead sponsor, collaborator, site facility) gets a normalised
key: accents folded, case and punctuation ignored, a trailing legal form
("Ltd", "Inc") or site number ("Site 12") dropped. Names sharing a key are
one organisation, named by its most frequent spelling. Grouping by key is
an aggregation, so no pair of names is ever compared directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.functions.names import organisation_key, organisation_spelling
from trialframe.functions.text import clean_text
from trialframe.operators import silver as S



def name_mentions(docs: DataFrame) -> DataFrame:
    """(name, role) for every sponsor and site name of the given study documents."""
    sponsors = S.study_sponsors(docs).select(F.col("sponsor_name").alias("name"), F.lit("sponsor").alias("role"))
    sites = S.study_locations(docs).select(F.col("facility").alias("name"), F.lit("site").alias("role"))
    return sponsors.unionByName(sites).where(F.col("name").isNotNull())


def sponsor_name_clusters(docs: DataFrame) -> DataFrame:
    """Per distinct spelling: its organisation key, canonical name, variants and mentions."""
    spellings = (
        name_mentions(docs)
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.count_if(F.col("role") == "sponsor").alias("as_sponsor"),
            F.count_if(F.col("role") == "site").alias("as_site"),
        )
        .withColumn("cluster_key", organisation_key(F.col("name")))
        .where(F.col("cluster_key").isNotNull())
    )
    # Canonical name: the organisation spelling (site number dropped) with the most mentions.
    org_spellings = spellings.groupBy("cluster_key", organisation_spelling(F.col("name")).alias("spelling")).agg(
        F.sum("mentions").alias("spelling_mentions")
    )
    per_key = org_spellings.groupBy("cluster_key").agg(F.max("spelling_mentions").alias("top_mentions"))
    # Among spellings tied on mentions, the smallest in binary order.
    tied = org_spellings.join(per_key, "cluster_key").where(F.col("spelling_mentions") == F.col("top_mentions"))
    canonical = tied.groupBy("cluster_key").agg(F.min("spelling").alias("canonical_name"))
    totals = spellings.groupBy("cluster_key").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("mentions").alias("organisation_mentions")
    )
    ranked = spellings.join(canonical, "cluster_key").join(totals, "cluster_key")
    return ranked.select(
        "name",
        "canonical_name",
        "cluster_key",
        F.col("variants").cast("bigint"),
        F.col("mentions").cast("bigint"),
        F.col("organisation_mentions").cast("bigint"),
        F.col("as_sponsor").cast("bigint"),
        F.col("as_site").cast("bigint"),
    )


def organisation_names(clusters: DataFrame) -> DataFrame:
    """One row per organisation: canonical name, key, spellings and mentions."""
    return clusters.groupBy("cluster_key", "canonical_name").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("mentions").alias("mentions"),
        F.sort_array(F.collect_set(clean_text(F.col("name")))).alias("spellings"),
    )

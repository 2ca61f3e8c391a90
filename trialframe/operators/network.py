"""Sponsor networks: connected components of the lead-sponsor / collaborator graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.operators import silver as S
from trialframe.operators.graphs import connected_components


def collaboration_edges(sponsors: DataFrame) -> DataFrame:
    """Undirected (a, b) edges between a study's lead sponsor and each collaborator."""
    named = sponsors.where(F.col("sponsor_name").isNotNull())
    leads = named.where(F.col("role") == "lead").select("nct_id", F.col("sponsor_name").alias("a"))
    partners = named.where(F.col("role") == "collaborator").select("nct_id", F.col("sponsor_name").alias("b"))
    return leads.join(partners, "nct_id").where(F.col("a") != F.col("b")).select("a", "b").distinct()


def sponsor_collaboration_components(docs: DataFrame) -> DataFrame:
    """Per sponsor name: its component (smallest name in it) and the component's size."""
    sponsors = S.study_sponsors(docs)
    nodes = sponsors.where(F.col("sponsor_name").isNotNull()).select(F.col("sponsor_name").alias("node"))
    labels = connected_components(nodes, collaboration_edges(sponsors))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("sponsor_name"), F.col("label").alias("component"), "component_size"
    )

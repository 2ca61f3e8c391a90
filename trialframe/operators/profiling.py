"""Structure profiles of landed pages and studies: which keys occur, with what kind and size.

Each document contributes (key, kind, size) rows, projected before the
copies of repeated pages are dropped; the roll-up is one aggregation per
(key, kind) whose partial step runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.functions import json as J
from trialframe.operators.projections import SELECTED_MODULES
from trialframe.sources import pages as P

MODULE_NAMES = list(SELECTED_MODULES)


def _entries(value: Column) -> Column:
    """An object's (key, value) entries as a map; NULL for anything else."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def _described(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, J.kind(F.col("value")).alias("kind"), J.size_of(F.col("value")).alias("size"))


def _roll_up(df: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    return df.groupBy(*keys, "kind").agg(
        F.count(F.lit(1)).alias(count_name),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
    )


def describe_envelope(pages: DataFrame) -> DataFrame:
    """Top-level keys of usable pages: pages per (key, kind) and size range."""
    entries = P.valid_pages(pages).select("page_id", F.explode(_entries(F.col("doc"))).alias("key", "value"))
    described = _described(entries, ["page_id", "key"]).dropDuplicates(["page_id", "key"])
    return _roll_up(described, ["key"], "pages")


def describe_study(pages: DataFrame) -> DataFrame:
    """Keys of each study ('study') and of its protocolSection ('module')."""
    studies = P.landed_studies(pages)
    own = studies.select(
        "page_id", "position", F.lit("study").alias("level"), F.explode(_entries(F.col("study"))).alias("key", "value")
    )
    modules = studies.select(
        "page_id",
        "position",
        F.lit("module").alias("level"),
        F.explode(_entries(J.at(F.col("study"), "$.protocolSection"))).alias("key", "value"),
    )
    described = _described(own.unionByName(modules), ["page_id", "position", "level", "key"]).dropDuplicates(
        ["page_id", "position", "level", "key"]
    )
    return _roll_up(described, ["level", "key"], "studies")


def describe_module_fields(pages: DataFrame, modules: list[str] | None = None) -> DataFrame:
    """Fields, one level deep, of the selected modules of every study."""
    wanted = modules or MODULE_NAMES
    studies = P.landed_studies(pages)
    section = F.try_variant_get(F.col("study"), "$.protocolSection", "map<string,variant>")
    chosen = studies.select("page_id", "position", F.explode(section).alias("module", "body")).where(
        F.col("module").isin(wanted)
    )
    fields = chosen.select("page_id", "position", "module", F.explode(_entries(F.col("body"))).alias("field", "value"))
    described = _described(fields, ["page_id", "position", "module", "field"]).dropDuplicates(
        ["page_id", "position", "module", "field"]
    )
    return _roll_up(described, ["module", "field"], "studies")


def module_availability(pages: DataFrame, modules: list[str] | None = None) -> DataFrame:
    """Per selected module: studies where it is a non-empty object, and the rest."""
    wanted = modules or MODULE_NAMES
    studies = P.landed_studies(pages)
    flags = {
        f"m{i}": F.coalesce(J.length(_entries(J.at(F.col("study"), f"$.protocolSection.{m}"))), F.lit(0)) > 0
        for i, m in enumerate(wanted)
    }
    per_study = P.once_per_study(studies.select("page_id", "position", *[c.alias(n) for n, c in flags.items()]))
    counts = per_study.agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(F.col(n)).alias(n) for n in flags]
    )
    pairs = ", ".join(f"'{m}', m{i}" for i, m in enumerate(wanted))
    return counts.selectExpr(f"stack({len(wanted)}, {pairs}) as (module, available)", "total").select(
        "module",
        F.col("available").cast("bigint"),
        (F.col("total") - F.col("available")).cast("bigint").alias("unavailable"),
    )

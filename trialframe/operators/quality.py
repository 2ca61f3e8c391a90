"""Data-quality rules over the cleaned study tables, every rule reported even at zero."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.functions import json as J
from trialframe.functions.text import clean_text
from trialframe.operators import silver as S

# Accepted overall statuses.
ACCEPTED_STATUSES = [
    "RECRUITING",
    "NOT_YET_RECRUITING",
    "ENROLLING_BY_INVITATION",
    "ACTIVE_NOT_RECRUITING",
    "SUSPENDED",
    "TERMINATED",
    "COMPLETED",
    "WITHDRAWN",
    "UNKNOWN",
]
ID_PATTERN = r"^NCT[0-9]{8}\z"

RULES = [
    "id_not_null",
    "id_unique",
    "id_pattern",
    "status_accepted",
    "start_parsable",
    "completion_parsable",
    "update_parsable",
    "completion_after_start",
    "child_has_parent",
]


def quality_report(docs: DataFrame) -> DataFrame:
    """Violations per rule; ``docs`` comes from ``current_documents``."""
    doc = F.col("doc")
    silver = docs.select(
        "nct_id",
        "source_updated_at",
        F.col("update_date").alias("last_update_date"),
        clean_text(J.string_at(doc, S.START)).alias("start_text"),
        clean_text(J.string_at(doc, S.COMPLETION)).alias("completion_text"),
        "doc",
    ).withColumns(S.silver_fields())
    checks = silver.agg(
        F.count_if(F.col("nct_id").isNull()).alias("id_not_null"),
        F.count_if(~F.col("nct_id").rlike(ID_PATTERN)).alias("id_pattern"),
        F.count_if(
            F.col("overall_status").isNull() | ~F.col("overall_status").isin(ACCEPTED_STATUSES)
        ).alias("status_accepted"),
        F.count_if(F.col("start_text").isNotNull() & F.col("start_date").isNull()).alias("start_parsable"),
        F.count_if(F.col("completion_text").isNotNull() & F.col("completion_date").isNull()).alias(
            "completion_parsable"
        ),
        F.count_if(clean_text(F.col("source_updated_at")).isNotNull() & F.col("last_update_date").isNull()).alias(
            "update_parsable"
        ),
        F.count_if(F.col("completion_date") < F.col("start_date")).alias("completion_after_start"),
    )
    repeats = (
        docs.groupBy("nct_id").count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("id_unique"))
    )
    child_ids = reduce(
        DataFrame.unionByName, [build(docs).select("nct_id") for build in S.CHILD_TABLES.values()]
    )
    orphans = child_ids.join(docs.select("nct_id"), "nct_id", "left_anti").agg(
        F.count(F.lit(1)).alias("child_has_parent")
    )
    singles = [r for r in RULES if r not in ("id_unique", "child_has_parent")]
    rows = _stack(checks, singles).unionByName(_stack(repeats, ["id_unique"])).unionByName(
        _stack(orphans, ["child_has_parent"])
    )
    return rows


def _stack(one_row: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', cast(`{n}` as bigint)" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) as (rule, violations)")

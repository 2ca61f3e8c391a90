"""Find the rows that break the raw snapshot table's constraints, so that a table without them can be written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.functions import json as J
from trialframe.sources.pages import study_id


def broken_rows(raw: DataFrame) -> DataFrame:
    """The rows to set aside, each for the first rule it breaks: record_id, nct_id, ingestion_run_id, rule, kept_record_id.

    The rules are ``payload_is_object``, ``id_matches_payload`` and
    ``study_run_unique``: of the other rows that share a study and run, the
    one with the smallest record id stays (``kept_record_id``), because a
    load's first write wins. Payloads are parsed where they are read and never
    shuffled.
    """
    doc = F.col("doc")
    is_object = F.coalesce(J.is_object(doc), F.lit(False)) & J.ends_after_value("source_payload")
    rule = F.when(~is_object, "payload_is_object").when(
        ~F.coalesce(F.col("nct_id") == study_id(doc), F.lit(False)), "id_matches_payload"
    )
    keys = ["record_id", "nct_id", "ingestion_run_id"]
    judged = raw.withColumn("doc", J.parse("source_payload")).select(*keys, rule.alias("rule"))
    # Only pairs stored more than once go into the join.
    repeated = judged.where("rule is null").groupBy("nct_id", "ingestion_run_id")
    repeated = repeated.agg(F.min("record_id").alias("kept_record_id"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    repeats = judged.where("rule is null").join(repeated.drop("rows"), ["nct_id", "ingestion_run_id"])
    repeats = repeats.where("record_id > kept_record_id").withColumn("rule", F.lit("study_run_unique"))
    alone = judged.where("rule is not null").withColumn("kept_record_id", F.lit(None).cast("bigint"))
    return alone.unionByName(repeats).select(*keys, "rule", "kept_record_id")

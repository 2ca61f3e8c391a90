"""Jobs over the raw snapshot table: the current row per study and its history.

The current row per study is an aggregation (``max_by`` over a ranking
struct), so a study with many snapshots is reduced on the map side before
any shuffle. Per-study sequences (versions, transitions, late copies) scan
each study's snapshots in load order with ``scan_by_key``, which splits a
study with very many snapshots over several tasks; the scans carry only
narrow columns and a digest, never the payload.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.functions import json as J
from trialframe.functions.dates import parse_date
from trialframe.functions.text import clean_code
from trialframe.operators.sequences import scan_by_key

STATUS_PATH = "$.protocolSection.statusModule.overallStatus"


def with_update_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn("update_date", parse_date(F.col("source_updated_at")))


def current_rank() -> Column:
    """Newest parsed update date first (unknown dates last), then newest run, then record id."""
    update = F.col("update_date")
    return F.struct(update.isNotNull(), F.coalesce(update, F.lit("0001-01-01").cast("date")), F.col("ingestion_run_id"), F.col("record_id"))


def current_rows(raw: DataFrame, with_payload: bool = False, extra: list[str] | None = None) -> DataFrame:
    """One row per nct_id: the snapshot that is current under the ranking rule.

    ``extra`` names further columns of ``raw`` to carry with the winner.
    """
    fields = ["record_id", "ingestion_run_id", "source_updated_at", "update_date"]
    if with_payload:
        fields.append("source_payload")
    fields += list(extra or [])
    ranked = with_update_date(raw)
    winners = ranked.groupBy("nct_id").agg(F.max_by(F.struct(*fields), current_rank()).alias("w"))
    return winners.select("nct_id", *[F.col(f"w.{f}").alias(f) for f in fields])


def current_studies(raw: DataFrame) -> DataFrame:
    return current_rows(raw).select("nct_id", "record_id", "ingestion_run_id", "source_updated_at", "update_date")


def pruned_document(doc: Column, modules: list[str], top_level: list[str] = ()) -> Column:
    """A parsed document reduced to the named protocolSection modules and top-level keys.

    A module that is absent, or sits in a payload that does not parse,
    becomes JSON null, which every accessor reads the same way as absent.
    """
    if not modules and not top_level:
        return F.parse_json(F.lit("{}"))
    section = F.struct(*[J.at(doc, f"$.protocolSection.{m}").alias(m) for m in modules]) if modules else F.lit(None)
    keys = [J.at(doc, f"$.{k}").alias(k) for k in top_level]
    return F.to_variant_object(F.struct(section.alias("protocolSection"), *keys))


def current_documents(raw: DataFrame, modules: list[str] | None = None, top_level: list[str] = ()) -> DataFrame:
    """Current rows with their document as ``doc`` (VARIANT).

    With ``modules`` (and optional ``top_level`` keys) each snapshot is
    pruned to those parts before the winner per study is chosen, so the
    shuffle carries a few modules instead of whole payloads of up to 50 KB
    (long summaries, hundreds of sites). Without it the whole payload is
    carried as text and only the winners are parsed.
    """
    if modules is None:
        return current_rows(raw, with_payload=True).withColumn("doc", J.parse(F.col("source_payload")))
    parsed = raw.withColumn("parsed", J.parse(F.col("source_payload")))
    pruned = parsed.withColumn("doc", pruned_document(F.col("parsed"), modules, list(top_level)))
    return current_rows(pruned, extra=["doc"])


def studies_as_of(raw: DataFrame, as_of_run: str) -> DataFrame:
    """The current-studies table as it stood right after run ``as_of_run``."""
    before = raw.where(F.col("ingestion_run_id") <= F.lit(as_of_run))
    return current_rows(before).select("nct_id", "record_id", "ingestion_run_id", "source_updated_at")


LOAD_ORDER = ["ingestion_run_id", "record_id"]


def freshness(raw: DataFrame, as_of: dt.datetime, max_age_days: int) -> DataFrame:
    """Per run: rows, load time, newest source update, age in days and pass/fail."""
    per_run = with_update_date(raw).groupBy(F.col("ingestion_run_id").alias("run_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("extracted_at").alias("loaded_at"),
        F.max("update_date").alias("newest_update"),
    )
    as_of_date = F.to_date(F.lit(as_of).cast("timestamp"))
    age = F.datediff(as_of_date, F.to_date("loaded_at"))
    return per_run.select(
        "run_id",
        "rows",
        "loaded_at",
        "newest_update",
        age.cast("int").alias("age_days"),
        (age <= max_age_days).alias("passed"),
    )


def check_bronze(raw: DataFrame) -> DataFrame:
    """Violations of the raw table's declared constraints, one row per rule."""
    doc = F.col("doc")
    payload_id = J.string_at(doc, "$.protocolSection.identificationModule.nctId")
    singles = raw.withColumn("doc", J.parse(F.col("source_payload"))).agg(
        F.count_if(F.col("record_id").isNull()).alias("record_id_not_null"),
        F.count_if(F.col("nct_id").isNull()).alias("nct_id_not_null"),
        F.count_if(F.col("source_payload").isNull()).alias("payload_not_null"),
        F.count_if(F.col("extracted_at").isNull()).alias("extracted_at_not_null"),
        F.count_if(F.col("ingestion_run_id").isNull()).alias("run_id_not_null"),
        F.count_if(F.col("source_payload").isNotNull() & ~(F.coalesce(J.is_object(doc), F.lit(False)) & J.ends_after_value("source_payload"))).alias(
            "payload_is_object"
        ),
        F.count_if(~F.coalesce(F.col("nct_id") == payload_id, F.lit(False))).alias("id_matches_payload"),
    )
    record_repeats = (
        raw.groupBy("record_id").count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("record_id_unique"))
    )
    pair_repeats = (
        raw.groupBy("nct_id", "ingestion_run_id")
        .count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("study_run_unique"))
    )
    rules = [
        "record_id_not_null",
        "nct_id_not_null",
        "payload_not_null",
        "extracted_at_not_null",
        "run_id_not_null",
        "payload_is_object",
        "id_matches_payload",
    ]
    rows = _unpivot(singles, rules)
    rows = rows.unionByName(_unpivot(record_repeats, ["record_id_unique"]))
    rows = rows.unionByName(_unpivot(pair_repeats, ["study_run_unique"]))
    return rows


def _unpivot(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into (rule, violations) rows."""
    pairs = ", ".join(f"'{n}', cast(`{n}` as bigint)" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) as (rule, violations)")


def study_history(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """Every stored snapshot of the given study ids (exact match)."""
    return raw.join(ids.select("nct_id").distinct(), "nct_id", "left_semi").select(
        "record_id", "nct_id", "ingestion_run_id", "extracted_at", "source_updated_at"
    )


def status_transitions(raw: DataFrame) -> DataFrame:
    """Counts of consecutive-snapshot status changes per (from, to)."""
    status = clean_code(J.string_at(J.parse(F.col("source_payload")), STATUS_PATH))
    rows = raw.select("nct_id", "ingestion_run_id", "record_id", status.alias("status")).where(
        F.col("status").isNotNull()
    )
    moves = scan_by_key(rows, "nct_id", LOAD_ORDER, lags=["status"]).where(
        F.col("prev_status").isNotNull() & (F.col("prev_status") != F.col("status"))
    )
    return moves.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct("nct_id").alias("studies"),
    )


def status_dwell_time(raw: DataFrame) -> DataFrame:
    """Per status, how many days studies stay in it, from the snapshot that enters it to the one that leaves it.

    A stay is an unbroken series of snapshots with one status; a study's last stay has not ended and is left out.
    """
    status = clean_code(J.string_at(J.parse(F.col("source_payload")), STATUS_PATH))
    rows = raw.select(
        "nct_id", "ingestion_run_id", "record_id", F.to_date("extracted_at").alias("day"), status.alias("status")
    ).where(F.col("status").isNotNull())
    entered = scan_by_key(rows, "nct_id", LOAD_ORDER, lags=["status"]).where(
        F.col("prev_status").isNull() | (F.col("prev_status") != F.col("status"))
    )
    left = scan_by_key(entered.drop("prev_status"), "nct_id", LOAD_ORDER, lags=["status", "day"]).where(
        F.col("prev_status").isNotNull()
    )
    days = F.datediff("day", "prev_day")
    return left.groupBy(F.col("prev_status").alias("overall_status")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.countDistinct("nct_id").alias("studies"),
        F.avg(days).alias("mean_days"),
        F.percentile(days, 0.5).alias("median_days"),
    )


def results_lag(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Days from completion to the first stored snapshot with results, per completed study that reports them.

    ``upper_bound`` marks a study whose first stored snapshot already had results: they may have come sooner.
    """
    reported = J.as_boolean(J.at(J.parse(F.col("source_payload")), "$.hasResults"))
    seen = raw.select("nct_id", "extracted_at", reported.alias("reported")).groupBy("nct_id").agg(
        F.min(F.when(F.col("reported"), F.col("extracted_at"))).alias("seen"), F.min("extracted_at").alias("first")
    )
    completed = silver.where((F.col("overall_status") == "COMPLETED") & F.col("has_results"))
    return completed.select("nct_id", "completion_date").join(seen, "nct_id").select(
        "nct_id",
        "completion_date",
        F.to_date("seen").alias("results_seen"),
        F.datediff(F.to_date("seen"), "completion_date").alias("lag_days"),
        (F.col("seen") == F.col("first")).alias("upper_bound"),
    )


def update_cadence(raw: DataFrame) -> DataFrame:
    """Per study: distinct update dates, first and last, and the mean gap between them."""
    dated = with_update_date(raw).where(F.col("update_date").isNotNull())
    per_study = dated.groupBy("nct_id").agg(
        F.countDistinct("update_date").alias("updates"),
        F.min("update_date").alias("first_update"),
        F.max("update_date").alias("last_update"),
    )
    gap = F.datediff("last_update", "first_update") / (F.col("updates") - 1)
    return per_study.withColumn("mean_gap_days", F.when(F.col("updates") > 1, gap.cast("double")))


def late_snapshots(raw: DataFrame) -> DataFrame:
    """Snapshots whose update date is older than one loaded before them for the same study."""
    dated = with_update_date(raw).select("record_id", "nct_id", "ingestion_run_id", "update_date")
    flagged = scan_by_key(dated, "nct_id", LOAD_ORDER, max_before="update_date")
    return flagged.where(F.col("update_date") < F.col("update_date_before")).select(
        "record_id", "nct_id", "ingestion_run_id", "update_date", F.col("update_date_before").alias("newest_before")
    )


def _with_digest(raw: DataFrame) -> DataFrame:
    """Narrow snapshot rows with a digest of the payload as a JSON value."""
    digest = F.coalesce(
        J.content_hash(J.parse(F.col("source_payload"))),
        F.concat(F.lit("unparsed:"), F.sha2(F.col("source_payload"), 256)),
    )
    return raw.select("record_id", "nct_id", "ingestion_run_id", "extracted_at", digest.alias("digest"))


def redundant_snapshots(raw: DataFrame) -> DataFrame:
    """Snapshots equal (as JSON) to the previous snapshot of the same study."""
    rows = scan_by_key(_with_digest(raw), "nct_id", LOAD_ORDER, lags=["digest", "record_id"])
    return rows.where(F.col("digest") == F.col("prev_digest")).select(
        "record_id", "nct_id", "ingestion_run_id", F.col("prev_record_id").alias("previous_record_id")
    )


def study_versions(raw: DataFrame) -> DataFrame:
    """Distinct consecutive versions of each study, with when each was first and last seen."""
    rows = scan_by_key(_with_digest(raw), "nct_id", LOAD_ORDER, lags=["digest"])
    starts = rows.withColumn(
        "starts", F.when(F.col("prev_digest").isNull() | (F.col("prev_digest") != F.col("digest")), 1).otherwise(0)
    ).drop("prev_digest")
    numbered = scan_by_key(starts, "nct_id", LOAD_ORDER, sum_upto="starts").withColumn(
        "version", F.col("starts_upto").cast("int")
    )
    load_key = F.struct("ingestion_run_id", "record_id")
    versions = numbered.groupBy("nct_id", "version").agg(
        F.min_by("ingestion_run_id", load_key).alias("first_run"),
        F.max_by("ingestion_run_id", load_key).alias("last_run"),
        F.min("extracted_at").alias("valid_from"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    following = versions.select("nct_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["nct_id", "version"], "left").select(
        "nct_id", "version", "first_run", "last_run", "valid_from", "valid_to", "snapshots"
    )


def payload_paths():
    """An Arrow-batched UDF: the distinct key paths present in each JSON payload.

    '[]' marks a step into an array; arrays of scalars add no path. The
    helpers are defined inside so the UDF ships by value to Python workers.
    """
    import json as json_module

    def paths_of(text):
        if text is None:
            return []
        try:
            doc = json_module.loads(text)
        except ValueError:
            return []
        found = set()

        def descend(node, path):
            if isinstance(node, dict):
                for key, value in node.items():
                    child = f"{path}.{key}" if path else key
                    found.add(child)
                    descend(value, child)
            elif isinstance(node, list) and path:
                for item in node:
                    descend(item, path + "[]")

        descend(doc, "")
        return sorted(found)

    def per_batch(texts: pd.Series) -> pd.Series:
        return texts.map(paths_of)

    return F.pandas_udf(per_batch, "array<string>")


def schema_drift(raw: DataFrame) -> DataFrame:
    """Each payload path: the first run that carried it and how many rows carry it."""
    paths = raw.select("ingestion_run_id", F.explode(payload_paths()(F.col("source_payload"))).alias("path"))
    return paths.groupBy("path").agg(
        F.min("ingestion_run_id").alias("first_run"),
        F.count(F.lit(1)).alias("rows"),
    )

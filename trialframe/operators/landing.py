"""Load rules: which landed studies become new rows of the raw snapshot table.

Per landing run, a study needs a usable id; of repeated ids the first copy
by (page_id, position) wins; a pair (nct_id, run) already stored is never
written again, so replaying a run inserts nothing. Every step works on the
narrow study keys; only the final write joins the payload text back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.functions import json as J
from trialframe.operators.indexing import ordered_index
from trialframe.sources import pages as P

RUN_ID_FORMAT = "yyyyMMdd'T'HHmmss'Z'"
RUN_ID_PY_FORMAT = "%Y%m%dT%H%M%SZ"


def format_run_id(instant: dt.datetime) -> str:
    """A UTC instant as compact run-id text; text order is time order."""
    if instant.tzinfo is not None:
        instant = instant.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return instant.strftime(RUN_ID_PY_FORMAT)


def keys_of(studies: DataFrame, *more: Column) -> DataFrame:
    """run_id, page_id, position, nct_id, source_updated_at, ``more`` and kept of each row of ``landed_studies``."""
    study = F.col("study")
    return studies.select(
        "run_id",
        "page_id",
        "position",
        P.study_id(study).alias("nct_id"),
        J.string_at(study, P.UPDATE_DATE_PATH).alias("source_updated_at"),
        *more,
    ).withColumn("kept", P.has_usable_id(F.col("nct_id")))


def study_keys(pages: DataFrame) -> DataFrame:
    """One row per study on usable pages: run_id, page_id, position, nct_id, source_updated_at, kept."""
    return P.once_per_study(keys_of(P.landed_studies(pages)))


def require_id(keys: DataFrame) -> DataFrame:
    """Flag each study: kept when its id is a string other than ""."""
    return keys.select("page_id", "position", "nct_id", "kept")


def dedupe_in_run(keys: DataFrame) -> DataFrame:
    """First copy of every id per run, by page_id then position, with the run's copy count.

    An aggregation, not a window: partial aggregation collapses a hot id's
    copies on the map side before the shuffle.
    """
    kept = keys.where("kept")
    grouped = kept.groupBy("run_id", "nct_id").agg(
        F.min(F.struct("page_id", "position")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.select("run_id", "nct_id", "first.page_id", "first.position", "copies")


def stored_keys(stored: DataFrame, runs: list[str] | None = None) -> DataFrame:
    """Distinct (run_id, nct_id) pairs of the raw snapshot table, only of ``runs`` when given.

    Only a stored row of the same run conflicts with a landed study, so
    naming the landing's runs lets the read prune to those run partitions.
    """
    if runs is not None:
        stored = stored.where(F.col("ingestion_run_id").isin(runs))
    return stored.select(F.col("ingestion_run_id").alias("run_id"), "nct_id").distinct()


def landing_runs(pages: DataFrame) -> list[str]:
    """Distinct run ids of landed pages: one per landing run, read from the run_id column alone."""
    return sorted(row["run_id"] for row in pages.select("run_id").distinct().collect())


def skip_loaded(survivors: DataFrame, stored: DataFrame, runs: list[str] | None = None) -> DataFrame:
    """Drop survivors whose (nct_id, run) is already stored; other runs never conflict."""
    return survivors.join(stored_keys(stored, runs), ["run_id", "nct_id"], "left_anti").select(
        "run_id", "nct_id", "page_id", "position"
    )


def largest_record_id(stored: DataFrame) -> int:
    return stored.agg(F.max("record_id")).first()[0] or 0


def assign_record_id(rows: DataFrame, counted_from: int) -> DataFrame:
    """Record ids above ``counted_from``, increasing with (run_id, page_id, position)."""
    return ordered_index(rows, ["run_id", "page_id", "position"], counted_from, name="record_id")


def stamp_run(studies: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Give every row of one load the same run id and load time."""
    return studies.withColumns(
        {
            "ingestion_run_id": F.lit(format_run_id(loaded_at)),
            "extracted_at": F.lit(loaded_at).cast("timestamp"),
        }
    )


def load_outcomes(keys: DataFrame, stored: DataFrame, runs: list[str] | None = None) -> DataFrame:
    """Label each landed study 'inserted', 'duplicate' or 'missing_id'.

    Missing ids are split off before the joins so they never pile up on one
    null join key. ``runs`` (the landing's run ids) prunes the stored side.
    """
    missing = keys.where(~F.col("kept")).select(
        "run_id", "page_id", "position", F.lit(None).cast("string").alias("nct_id"), F.lit("missing_id").alias("outcome")
    )
    firsts = dedupe_in_run(keys).select(
        "run_id", "nct_id", F.col("page_id").alias("first_page"), F.col("position").alias("first_position")
    )
    kept = keys.where("kept").join(firsts, ["run_id", "nct_id"])
    is_first = (F.col("page_id") == F.col("first_page")) & (F.col("position") == F.col("first_position"))
    pairs = stored_keys(stored, runs)
    already = kept.join(pairs, ["run_id", "nct_id"], "left_semi").withColumn("outcome", F.lit("duplicate"))
    fresh = kept.join(pairs, ["run_id", "nct_id"], "left_anti").withColumn(
        "outcome", F.when(is_first, "inserted").otherwise("duplicate")
    )
    columns = ["run_id", "page_id", "position", "nct_id", "outcome"]
    return missing.select(columns).unionByName(already.select(columns)).unionByName(fresh.select(columns))


def page_counts(pages: DataFrame) -> DataFrame:
    """Per run of the landed pages: distinct pages and rejected pages."""
    return (
        P.page_summary(pages)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected_pages"),
        )
    )


def load_audit(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per run: pages, rejected_pages, found, inserted, missing_id, duplicate; zeros for empty runs."""
    counts = outcomes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "missing_id").alias("missing_id"),
        F.count_if(F.col("outcome") == "duplicate").alias("duplicate"),
    )
    audit = page_counts(pages).join(counts, "run_id", "left")
    return audit.select(
        "run_id",
        F.col("pages").cast("bigint"),
        F.col("rejected_pages").cast("bigint"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["found", "inserted", "missing_id", "duplicate"]],
    )


def staged_studies(pages: DataFrame) -> DataFrame:
    """Every study of usable pages once: keys, kept flag, update date text and payload JSON text."""
    return P.once_per_study(keys_of(P.landed_studies(pages), J.to_text(F.col("study")).alias("source_payload")))


def inserted_rows(staged: DataFrame, outcomes: DataFrame, counted_from: int, loaded_at: dt.datetime) -> DataFrame:
    """The new raw-table rows for the studies labelled 'inserted', with record ids above ``counted_from``.

    ``staged`` comes from :func:`staged_studies`. ``outcomes`` must be
    materialised before the raw table changes, or a second evaluation would
    see the new rows as already stored.
    """
    inserted = outcomes.where(F.col("outcome") == "inserted").select("run_id", "nct_id", "page_id", "position")
    ids = assign_record_id(inserted, counted_from).select("page_id", "position", "record_id")
    return staged.join(ids, ["page_id", "position"]).select(
        "record_id",
        "nct_id",
        "source_payload",
        F.lit(loaded_at).cast("timestamp").alias("extracted_at"),
        "source_updated_at",
        F.col("run_id").alias("ingestion_run_id"),
    )

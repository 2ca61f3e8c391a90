"""Compare a landing run with what is stored: new, updated or unchanged studies, and the merge.

Payloads are compared as JSON values through a digest of their canonical
text (keys sorted, no white space), so only 64-character digests travel
through the joins, never the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.functions import json as J
from trialframe.operators import landing as L
from trialframe.operators import snapshots as H
from trialframe.session import work_dir
from trialframe.sources import pages as P


def stored_digests(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """Current stored row of each id in ``ids`` (nct_id) with the digest of its payload.

    Only snapshots of these ids are parsed, and they are hashed before the
    winner is chosen, so that a 64-character digest moves instead of the payload.
    """
    hashed = raw.join(ids.select("nct_id").distinct(), "nct_id", "left_semi")
    hashed = hashed.withColumn("digest", J.content_hash(J.parse(F.col("source_payload"))))
    current = H.current_rows(hashed, extra=["digest"])
    return current.select(
        "nct_id",
        F.col("record_id").alias("stored_record_id"),
        F.col("digest").alias("stored_digest"),
    )


def landed_digests(pages: DataFrame) -> DataFrame:
    """Per landed study with a usable id: run, page, position, id and payload digest."""
    studies = P.landed_studies(pages)
    rows = studies.select(
        "run_id",
        "page_id",
        "position",
        P.study_id(F.col("study")).alias("nct_id"),
        J.content_hash(F.col("study")).alias("digest"),
    ).where(P.has_usable_id(F.col("nct_id")))
    return P.once_per_study(rows)


def landed_versions(pages: DataFrame) -> DataFrame:
    """Every landed study's keys (as :func:`landing.study_keys`) and payload digest, written once and read back.

    The merge looks at the landed studies from several sides; each of them
    reads these narrow rows instead of parsing the pages again.
    """
    studies = P.landed_studies(pages)
    rows = L.keys_of(studies, J.content_hash(F.col("study")).alias("digest"))
    path = work_dir(pages.sparkSession, "landed")
    P.once_per_study(rows).write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def changed_studies(pages: DataFrame, raw: DataFrame, run_id: str) -> DataFrame:
    """Each id of run ``run_id``'s first copies: 'new', 'updated' or 'unchanged'."""
    run_rows = landed_digests(pages.where(F.col("run_id") == run_id))
    incoming = run_rows.groupBy("nct_id").agg(F.min_by("digest", F.struct("page_id", "position")).alias("digest"))
    joined = incoming.join(stored_digests(raw, incoming), "nct_id", "left")
    change = (
        F.when(F.col("stored_record_id").isNull(), "new")
        .when(F.col("digest") == F.col("stored_digest"), "unchanged")
        .otherwise("updated")
    )
    return joined.select("nct_id", change.alias("change"))


def upsert_current_studies(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Merge the rows a load of ``pages`` would insert into the current-studies table.

    action: 'inserted' for ids new to the raw table, 'updated' when the
    winner is a new row whose payload differs from the stored current one,
    'kept' otherwise (ids absent from the pages included).
    """
    landed = landed_versions(pages)
    outcomes = L.load_outcomes(landed.drop("digest"), raw, L.landing_runs(pages))
    inserted = outcomes.where(F.col("outcome") == "inserted").select("run_id", "nct_id", "page_id", "position")
    with_ids = L.assign_record_id(inserted, L.largest_record_id(raw))
    details = landed.select("page_id", "position", "source_updated_at", "digest")
    new_rows = with_ids.join(details, ["page_id", "position"]).select(
        "nct_id",
        "record_id",
        F.col("run_id").alias("ingestion_run_id"),
        "source_updated_at",
        "digest",
    )
    candidates = raw.select("nct_id", "record_id", "ingestion_run_id", "source_updated_at").unionByName(
        new_rows.drop("digest")
    )
    winners = H.current_rows(candidates).select("nct_id", "record_id", "ingestion_run_id", "source_updated_at")
    merged = (
        winners.join(new_rows.select("record_id", "digest"), "record_id", "left")
        .join(stored_digests(raw, new_rows), "nct_id", "left")
    )
    # Only a winner among the new rows can be new or updated.
    action = (
        F.when(F.col("digest").isNotNull() & F.col("stored_record_id").isNull(), "inserted")
        .when(F.col("digest").isNotNull() & ~F.col("digest").eqNullSafe(F.col("stored_digest")), "updated")
        .otherwise("kept")
    )
    return merged.select("nct_id", "ingestion_run_id", "source_updated_at", action.alias("action"))

"""The load job: landed pages -> new rows of the raw snapshot table, with an audit.

One call loads every run present in the pages as one load of the raw table,
which readers see whole or not at all. Each load works in a new folder
``<audit_path>/load-<id>``: the pages are parsed once into a staged table of
studies (``studies``), and outcomes are written next (``outcomes``): the raw
table changes during the load, and every later step (ids, rows, audit) must
see the outcomes as they were decided. Nothing existing is overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trialframe.operators import landing as L
from trialframe.sources import bronze as B
from trialframe.sources.page_files import read_saved_pages


class Load(NamedTuple):
    """``audit``: figures per run; ``inserted``: run, page, position, id and update date of the rows appended."""

    load: str
    audit: DataFrame
    inserted: DataFrame


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def decide_outcomes(spark: SparkSession, pages: DataFrame, stored: DataFrame, audit_path: str) -> DataFrame:
    """Write each landed study's outcome to ``audit_path`` and read it back."""
    L.load_outcomes(L.study_keys(pages), stored, L.landing_runs(pages)).write.parquet(audit_path)
    return spark.read.parquet(audit_path)


def run_load(
    spark: SparkSession,
    pages: DataFrame,
    bronze_path: str,
    audit_path: str,
    loaded_at: dt.datetime | None = None,
    prior: DataFrame | None = None,
    counted_from: int | None = None,
) -> Load:
    """Load the studies of usable pages into the raw table at ``bronze_path``.

    ``prior`` holds snapshot rows stored elsewhere that count as already
    loaded (see ``read_bronze``). New record ids follow the largest one stored;
    a caller that knows it passes ``counted_from``, and nothing is read for it.
    Loading the same pages again inserts nothing.
    """
    loaded_at = loaded_at or now_utc()
    B.create_bronze(spark, bronze_path)
    stored = B.read_bronze(spark, bronze_path, prior)
    # Parse the pages once: stage their studies, then decide and write from the staged table.
    stage = f"{audit_path.rstrip('/')}/load-{uuid.uuid4().hex[:12]}"
    L.staged_studies(pages).write.parquet(f"{stage}/studies")
    staged = spark.read.parquet(f"{stage}/studies")
    keys = staged.select("run_id", "page_id", "position", "nct_id", "source_updated_at", "kept")
    L.load_outcomes(keys, stored, L.landing_runs(pages)).write.parquet(f"{stage}/outcomes")
    outcomes = spark.read.parquet(f"{stage}/outcomes")
    if counted_from is None:
        counted_from = max(B.last_record_id(spark, bronze_path), L.largest_record_id(prior) if prior is not None else 0)
    load = B.append_bronze(L.inserted_rows(staged, outcomes, counted_from, loaded_at), bronze_path, counted_from)
    inserted = outcomes.where("outcome = 'inserted'").join(
        keys.select("page_id", "position", "source_updated_at"), ["page_id", "position"]
    )
    return Load(load, L.load_audit(pages, outcomes), inserted.drop("outcome"))


def load_pages(
    spark: SparkSession,
    pages: DataFrame,
    bronze_path: str,
    audit_path: str,
    loaded_at: dt.datetime | None = None,
    prior: DataFrame | None = None,
) -> DataFrame:
    """:func:`run_load`, returning the per-run audit (pages, rejected_pages, found, inserted, missing_id, duplicate)."""
    return run_load(spark, pages, bronze_path, audit_path, loaded_at, prior).audit


def load_saved_pages(
    spark: SparkSession,
    root: str,
    bronze_path: str,
    audit_path: str,
    run_ids: list[str] | None = None,
    loaded_at: dt.datetime | None = None,
    prior: DataFrame | None = None,
) -> Load:
    """Load the pages saved under ``root`` (all runs, or ``run_ids``) from their files and manifest alone.

    The files are read once, into a table beside the audit. A file that the
    manifest lists but that is missing or has another length fails the load
    before the raw table is touched.
    """
    copy = f"{audit_path.rstrip('/')}/pages-{uuid.uuid4().hex[:12]}"
    read_saved_pages(spark, root, run_ids).write.parquet(copy)
    return run_load(spark, spark.read.parquet(copy), bronze_path, audit_path, loaded_at, prior)

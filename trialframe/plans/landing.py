"""Jobs over landed pages (``raw_pages``) and the raw snapshot table (``raw_studies``).

Each function takes a session and the folder holding the input tables.
Jobs that must write (the load, the outcome audit, page files) write under a
fresh folder in the session's shared checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators import changes as C
from trialframe.operators import coverage as V
from trialframe.operators import landing as L
from trialframe.operators import profiling as N
from trialframe.operators import projections as R
from trialframe.operators import snapshots as H
from trialframe.plans import load as LD
from trialframe.session import prepare, work_dir
from trialframe.sources import page_files
from trialframe.sources import pages as P
from trialframe.sources.tables import raw_pages, raw_studies, search_terms

STAMP_TIME = dt.datetime(2026, 12, 1, 5, 6, 7, tzinfo=dt.timezone.utc)
HISTORY_RUN = "20261005T040007Z"
CHANGED_RUN = "20261019T040003Z"


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return raw_pages(spark, folder)


def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct landed page: whether the body parses, is an object, and how many studies it holds."""
    return P.scan_pages(_pages(spark, folder))


def page_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected pages with their reason, written to a quarantine table and read back."""
    pages = _pages(spark, folder)
    path = work_dir(spark, "quarantine")
    P.page_quarantine(pages).write.parquet(path)
    return spark.read.parquet(path)


def unnest_studies(spark: SparkSession, folder: str) -> DataFrame:
    """One row per study of a usable page: page, run, 1-based position and payload JSON."""
    return P.unnest_studies(_pages(spark, folder))


def require_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed study with its id and whether the load can use it."""
    return L.require_id(L.study_keys(_pages(spark, folder)))


def dedupe_in_run(spark: SparkSession, folder: str) -> DataFrame:
    """The first copy of every study id per landing run, with the run's copy count."""
    return L.dedupe_in_run(L.study_keys(_pages(spark, folder)))


def skip_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """First copies whose (id, run) is not stored yet: what a load would insert."""
    pages = _pages(spark, folder)
    survivors = L.dedupe_in_run(L.study_keys(pages))
    return L.skip_loaded(survivors, raw_studies(spark, folder), L.landing_runs(pages))


def assign_record_id(spark: SparkSession, folder: str) -> DataFrame:
    """Record ids for the studies a load would insert: above every stored one, in load order."""
    stored = raw_studies(spark, folder)
    pages = _pages(spark, folder)
    rows = L.skip_loaded(L.dedupe_in_run(L.study_keys(pages)), stored, L.landing_runs(pages))
    return L.assign_record_id(rows, L.largest_record_id(stored)).select("run_id", "nct_id", "record_id")


def stamp_run(spark: SparkSession, folder: str, loaded_at: dt.datetime = STAMP_TIME) -> DataFrame:
    """Every landed study stamped with one load's run id (UTC time as compact text) and load time."""
    keys = L.study_keys(_pages(spark, folder)).select("page_id", "position")
    return L.stamp_run(keys, loaded_at).select("page_id", "position", "ingestion_run_id", "extracted_at")


def load_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every landed study against the stored table, written to an audit table."""
    pages = _pages(spark, folder)
    return LD.decide_outcomes(spark, pages, raw_studies(spark, folder), work_dir(spark, "outcomes"))


def load_bronze(spark: SparkSession, folder: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load every run of the landed pages on top of ``raw_studies``; return the audit.

    New rows go to a fresh folder; the given table counts as stored and is not copied.
    """
    pages = _pages(spark, folder)
    root = work_dir(spark, "load")
    audit = LD.load_pages(
        spark, pages, f"{root}/raw_studies", f"{root}/outcomes", loaded_at, prior=raw_studies(spark, folder)
    )
    audit.write.parquet(f"{root}/audit")
    return spark.read.parquet(f"{root}/audit")


def count_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing run: usable pages and the studies they carry."""
    return R.count_studies(_pages(spark, folder))


def first_study(spark: SparkSession, folder: str) -> DataFrame:
    """The first study of every usable landed page."""
    return R.first_study(_pages(spark, folder))


def limit_studies(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` studies of every usable landed page."""
    return R.limit_studies(_pages(spark, folder), n)


def study_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The id and update-date text the load promotes from each landed study."""
    return R.study_keys(_pages(spark, folder))


def study_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Position, id, title and status of every landed study."""
    return R.study_headlines(_pages(spark, folder))


def study_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-field profile of every landed study."""
    return R.study_profile(_pages(spark, folder))


def status_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Status and every date field of every landed study."""
    return R.status_dates(_pages(spark, folder))


def sponsor_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Lead sponsor and first collaborator of every landed study."""
    return R.sponsor_detail(_pages(spark, folder))


def conditions_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Conditions and keywords of every landed study, in source order."""
    return R.conditions_keywords(_pages(spark, folder))


def study_design(spark: SparkSession, folder: str) -> DataFrame:
    """The whole design module of every landed study as JSON, unknown fields included."""
    return R.study_design(_pages(spark, folder))


def first_intervention(spark: SparkSession, folder: str) -> DataFrame:
    """The first intervention of every landed study."""
    return R.first_intervention(_pages(spark, folder))


def first_location(spark: SparkSession, folder: str) -> DataFrame:
    """The first site of every landed study."""
    return R.first_location(_pages(spark, folder))


def child_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of collaborators, conditions, keywords, interventions and sites per landed study."""
    return R.child_counts(_pages(spark, folder))


def study_modules(spark: SparkSession, folder: str) -> DataFrame:
    """The seven modules the project reads, per landed study, as JSON ('{}' when absent)."""
    return R.study_modules(_pages(spark, folder))


def describe_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys of usable landed pages: pages per key and kind, and size range."""
    return N.describe_envelope(_pages(spark, folder))


def describe_study(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of every landed study and of its protocolSection: studies per key and kind, size range."""
    return N.describe_study(_pages(spark, folder))


def describe_module_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the seven selected modules: studies per field and kind, size range."""
    return N.describe_module_fields(_pages(spark, folder))


def module_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Per selected module: landed studies that have it as a non-empty object, and the rest."""
    return N.module_availability(_pages(spark, folder))


def run_ids_to_load(pages: DataFrame, run_id: str) -> DataFrame:
    """Distinct usable ids on one run's usable pages."""
    keys = L.study_keys(pages.where(F.col("run_id") == run_id))
    return keys.where("kept").select("nct_id").distinct()


def study_history(spark: SparkSession, folder: str, run_id: str = HISTORY_RUN) -> DataFrame:
    """Every stored snapshot of the studies that run ``run_id`` is about to load."""
    ids = run_ids_to_load(_pages(spark, folder), run_id)
    return H.study_history(raw_studies(spark, folder), ids)


def changed_studies(spark: SparkSession, folder: str, run_id: str = CHANGED_RUN) -> DataFrame:
    """New, updated or unchanged: run ``run_id``'s studies against the stored current rows."""
    return C.changed_studies(_pages(spark, folder), raw_studies(spark, folder), run_id)


def upsert_current_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Merge what a load of the landed pages would insert into the current table; written, then read back."""
    merged = C.upsert_current_studies(_pages(spark, folder), raw_studies(spark, folder))
    path = work_dir(spark, "current")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def build_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Full build from ``folder`` into a fresh output root; one row per written table."""
    from trialframe.plans.build import build_layers as build

    return build(spark, folder, folder, work_dir(spark, "build"))


def _coverage(spark: SparkSession, folder: str) -> DataFrame:
    path = work_dir(spark, "coverage")
    V.page_coverage(_pages(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def fetch_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing run and search term: requests left unanswered, whether the list's end was reached, and its own studies."""
    active = [row["term"] for row in search_terms(spark, folder).where("active").select("term").distinct().collect()]
    return V.fetch_coverage(_coverage(spark, folder), active)


def delisted_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Studies that a search term used to bring and its later complete fetches no longer do."""
    return V.delisted_studies(_coverage(spark, folder))


def refresh_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tables from ``raw_studies``, then load the landed pages and report what that changes in each table."""
    from trialframe.plans import build

    pages, stored, root = _pages(spark, folder), raw_studies(spark, folder), work_dir(spark, "refresh")
    build.build_tables(spark, root, stored)
    return build.refresh_layers(spark, pages, root, stored)


def load_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fetched pages as files with a manifest, load from those alone, and list the rows appended."""
    root = work_dir(spark, "files")
    page_files.save_pages(_pages(spark, folder), f"{root}/landed")
    load = LD.load_saved_pages(
        spark, f"{root}/landed", f"{root}/raw_studies", f"{root}/outcomes", prior=raw_studies(spark, folder)
    )
    return load.inserted.select(
        "nct_id", F.col("run_id").alias("ingestion_run_id"), "page_id", "position", "source_updated_at"
    )


def land_pages(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write each distinct landed page's body to one file per page; report what was written."""
    written = page_files.land_pages(_pages(spark, folder), root or work_dir(spark, "pages"))
    return written.select("page_id", "run_id", "chars")

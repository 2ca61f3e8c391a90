"""Jobs over the raw snapshot table's history: constraints, freshness, versions, drift.

Each function takes a session and the folder holding ``raw_studies``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trialframe.operators import repair as R
from trialframe.operators import snapshots as H
from trialframe.operators import timeline as T
from trialframe.plans.current import silver_studies
from trialframe.session import prepare, work_dir
from trialframe.sources.bronze import seed_bronze
from trialframe.sources.tables import raw_studies


def check_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the raw table's declared constraints, one row per rule."""
    prepare(spark)
    return H.check_bronze(raw_studies(spark, folder))


def repair_bronze(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Write the raw table without the rows that break its constraints, and those rows apart; list the latter.

    Under ``output_root``: ``raw_studies``, clustered for look-ups by study id,
    ``set_aside`` with whole rows and their rule, and ``report``. The original stays as it is.
    """
    prepare(spark)
    raw, root = raw_studies(spark, folder), output_root or work_dir(spark, "repair")
    R.broken_rows(raw).write.parquet(f"{root}/report")
    report = spark.read.parquet(f"{root}/report")
    raw.join(report.select("record_id", "rule"), "record_id").write.parquet(f"{root}/set_aside")
    seed_bronze(spark, raw.join(report, "record_id", "left_anti"), f"{root}/raw_studies")
    return report


def freshness(
    spark: SparkSession,
    folder: str,
    as_of: dt.datetime = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc),
    max_age_days: int = 30,
) -> DataFrame:
    """Per load run: rows, load time, newest source update, age in days and pass/fail against ``max_age_days``."""
    prepare(spark)
    return H.freshness(raw_studies(spark, folder), as_of, max_age_days)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often stored studies move between statuses from one snapshot to the next."""
    prepare(spark)
    return H.status_transitions(raw_studies(spark, folder))


def status_dwell_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per overall status, how long stored studies stay in it before they move on."""
    prepare(spark)
    return H.status_dwell_time(raw_studies(spark, folder))


def results_lag(spark: SparkSession, folder: str) -> DataFrame:
    """For completed current studies with results, days from completion to the first snapshot that reports them."""
    return H.results_lag(raw_studies(spark, folder), silver_studies(spark, folder))


def status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """How many studies stood in each overall status after every load run."""
    prepare(spark)
    return T.status_timeline(raw_studies(spark, folder))


def study_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a study's main fields from one stored snapshot to the next, with the old and the new value."""
    prepare(spark)
    return T.study_change_log(raw_studies(spark, folder))


def field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows of each load run lack each main field, with an alarm when far more do than before."""
    prepare(spark)
    return T.field_completeness(raw_studies(spark, folder))


def update_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored study: distinct update dates, first and last, and the mean gap."""
    prepare(spark)
    return H.update_cadence(raw_studies(spark, folder))


def late_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots whose update date is older than one loaded before them for the same study."""
    prepare(spark)
    return H.late_snapshots(raw_studies(spark, folder))


def redundant_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots equal, as JSON, to the previous snapshot of the same study."""
    prepare(spark)
    return H.redundant_snapshots(raw_studies(spark, folder))


def study_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct consecutive versions of each study, with when each was first and last seen."""
    prepare(spark)
    return H.study_versions(raw_studies(spark, folder))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every payload key path, the first run carrying it and how many rows carry it."""
    prepare(spark)
    return H.schema_drift(raw_studies(spark, folder))

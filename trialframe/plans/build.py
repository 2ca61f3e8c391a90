"""The cleaned and analytic tables: built in full, or brought up to date after a load.

The current documents (one per study, pruned to the modules the tables
read) are written once to a working table, and the cleaned and analytic
tables are all read from that table, so the raw table is aggregated once
per build rather than once per output. A refresh reads only the loads that
the newest build has not seen, finds the studies whose current row changes,
and derives cleaned rows for those alone.
Builds are immutable folders published by id, so the same inputs always give
the same tables and the second load of the same pages inserts nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trialframe.operators import gold as G
from trialframe.operators import silver as S
from trialframe.operators import snapshots as H
from trialframe.operators.landing import format_run_id
from trialframe.plans.load import load_pages
from trialframe.session import prepare
from trialframe.sources import bronze as B
from trialframe.sources.tables import raw_pages, raw_studies

AS_OF = dt.date(2026, 12, 1)
# The protocolSection modules the cleaned and analytic tables read.
MODULES = [
    "identificationModule",
    "statusModule",
    "sponsorCollaboratorsModule",
    "conditionsModule",
    "designModule",
    "armsInterventionsModule",
    "contactsLocationsModule",
]


# Columns of the working table; ``doc`` holds a study's modules.
DOCUMENTS = "_current_documents"
CURRENT_COLUMNS = ["nct_id", "record_id", "ingestion_run_id", "source_updated_at", "update_date"]


def cleaned_tables(docs: DataFrame) -> dict[str, DataFrame]:
    """The tables whose rows each come from one current study."""
    tables = {"current_studies": docs.select(*CURRENT_COLUMNS), "silver_studies": S.silver_studies(docs)}
    return tables | {name: build(docs) for name, build in S.CHILD_TABLES.items()}


def analytic_tables(docs: DataFrame) -> dict[str, DataFrame]:
    return {
        "phase_distribution": G.phase_distribution(docs),
        "active_by_country": G.active_by_country(docs),
        "top_sponsors": G.top_sponsors(docs),
        "intervention_types": G.intervention_types(docs),
        "trial_duration": G.trial_duration(docs),
        "stale_studies": G.stale_studies(docs, AS_OF),
        "imaging_usage": G.imaging_usage(docs),
        "trial_trends": G.trial_trends(docs),
    }


class Build:
    """A new build under ``output_root``: tables are written to its own folder, then published together."""

    def __init__(self, spark: SparkSession, output_root: str):
        self.spark, self.root = spark, output_root.rstrip("/")
        self.started = dt.datetime.now(dt.timezone.utc)
        self.id = f"{format_run_id(self.started)}-{uuid.uuid4().hex[:8]}"
        self.rows: list[tuple[str, int]] = []

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table and read it back; names with a leading underscore are working tables."""
        path = f"{self.root}/builds/build={self.id}/{name}"
        table.write.parquet(path)
        written = self.spark.read.parquet(path)
        if not name.startswith("_"):
            self.rows.append((name, written.count()))
        return written

    def publish(self, loads: list[str]) -> DataFrame:
        """Let readers follow this build, which has seen ``loads`` of the raw table; one row per table: table_name, rows."""
        summary = self.write("_tables", self.spark.createDataFrame(self.rows, "table_name string, rows bigint"))
        published = [(self.id, self.started.replace(tzinfo=None), loads)]
        published = self.spark.createDataFrame(published, "build_id string, built_at timestamp, loads array<string>")
        published.coalesce(1).write.mode("append").parquet(f"{self.root}/published")
        return summary


def build_tables(spark: SparkSession, output_root: str, prior: DataFrame) -> DataFrame:
    """Build every cleaned and analytic table from the raw table as it stands; one row per written table.

    The raw table is ``prior`` (read-only) together with the rows appended
    under ``<output_root>/raw_studies``.
    """
    prepare(spark)
    build = Build(spark, output_root)
    bronze = f"{build.root}/raw_studies"
    B.create_bronze(spark, bronze)
    loads = [row["load"] for row in B.commits(spark, bronze)]
    current = H.current_documents(B.read_bronze(spark, bronze, prior, loads), MODULES, ["hasResults"])
    docs = build.write(DOCUMENTS, current)
    for name, table in (cleaned_tables(docs) | analytic_tables(docs)).items():
        build.write(name, table)
    return build.publish(loads)


def build_layers(
    spark: SparkSession,
    pages_folder: str,
    raw_folder: str,
    output_root: str,
    run_ids: list[str] | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Load pages (all runs, or ``run_ids``), then build every cleaned and analytic table.

    The raw table is ``raw_studies`` in ``raw_folder`` (read-only) together
    with the rows this build and earlier builds appended under
    ``<output_root>/raw_studies``. Each build writes its tables to a new
    folder ``<output_root>/builds/build=<id>/<table>`` and then publishes its
    id in ``<output_root>/published``; readers use :func:`read_layer`, which
    follows the newest published build, so a build replaces the earlier
    contents without deleting or rewriting anything. Returns one row per
    written table: table_name, rows.
    """
    prepare(spark)
    root = output_root.rstrip("/")
    prior = raw_studies(spark, raw_folder)
    pages = raw_pages(spark, pages_folder)
    if run_ids is not None:
        pages = pages.where(F.col("run_id").isin(run_ids))
    load_pages(spark, pages, f"{root}/raw_studies", f"{root}/loads", loaded_at, prior=prior)
    return build_tables(spark, root, prior)


def _changes(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """(added, removed): rows that only ``new`` has, and rows that only ``old`` has, by all columns."""
    signed = new.withColumn("_side", F.lit(1)).unionByName(old.withColumn("_side", F.lit(-1)))
    surplus = signed.groupBy(*new.columns).agg(F.sum("_side").alias("surplus"))
    added, removed = F.sum(F.greatest("surplus", F.lit(0))), F.sum(F.greatest(-F.col("surplus"), F.lit(0)))
    return tuple(value or 0 for value in surplus.agg(added, removed).first())


def refresh_layers(
    spark: SparkSession,
    pages: DataFrame,
    output_root: str,
    prior: DataFrame,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Load ``pages``, then bring the newest build's tables up to date and publish them as a new build.

    The current row of a study is the largest under a fixed order, so the
    stored current rows and the rows of the new loads decide it together;
    older snapshots are not read again. Cleaned rows are derived for the
    studies whose current row changed, the others are carried over, and the
    analytic tables are counted anew from the current documents. Loads left
    behind by a refresh that failed are picked up by the next one. Returns one
    row per cleaned table: table_name, rows, added, removed.
    """
    prepare(spark)
    last, build = latest_build(spark, output_root), Build(spark, output_root)
    bronze = f"{build.root}/raw_studies"
    load_pages(spark, pages, bronze, f"{build.root}/loads", loaded_at, prior=prior)
    loads = [row["load"] for row in B.commits(spark, bronze)]
    unseen = B.read_bronze(spark, bronze, loads=[load for load in loads if load not in last["loads"]])

    stored = read_layer(spark, build.root, DOCUMENTS, last["build_id"])
    fresh = build.write("_new_documents", H.current_documents(unseen, MODULES, ["hasResults"]))
    rivals = stored.join(fresh.select("nct_id"), "nct_id", "left_semi").withColumn("new", F.lit(False))
    winners = H.current_rows(rivals.unionByName(fresh.withColumn("new", F.lit(True))), extra=["doc", "new"])
    changed = build.write("_changed_documents", winners.where("new").drop("new"))
    ids = changed.select("nct_id")

    docs = build.write(DOCUMENTS, stored.join(ids, "nct_id", "left_anti").unionByName(changed))
    report = []
    for name, table in cleaned_tables(changed).items():
        # Written first: the new table and the comparison both read these rows.
        before, after = read_layer(spark, build.root, name, last["build_id"]), build.write(f"_changed_{name}", table)
        build.write(name, before.join(ids, "nct_id", "left_anti").unionByName(after))
        report.append((*build.rows[-1], *_changes(before.join(ids, "nct_id", "left_semi"), after)))
    for name, table in analytic_tables(docs).items():
        build.write(name, table)
    build.publish(loads)
    schema = "table_name string, rows bigint, added bigint, removed bigint"
    return build.write("_changes", spark.createDataFrame(report, schema))


def latest_build(spark: SparkSession, output_root: str) -> Row:
    """The newest published build under ``output_root``: build_id, built_at and the loads it has seen."""
    published = spark.read.parquet(f"{output_root.rstrip('/')}/published")
    return published.orderBy(F.desc("built_at"), F.desc("build_id")).first()


def read_layer(spark: SparkSession, output_root: str, table_name: str, build_id: str | None = None) -> DataFrame:
    """A table of the newest published build (or of ``build_id``)."""
    build = build_id or latest_build(spark, output_root)["build_id"]
    return spark.read.parquet(f"{output_root.rstrip('/')}/builds/build={build}/{table_name}")

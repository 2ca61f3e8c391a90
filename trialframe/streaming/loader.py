"""Incremental loading of landed pages with Structured Streaming.

Landed page rows arrive as Parquet files (the ``raw_pages`` schema) in a
folder; the file source's checkpoint remembers which files were read. Each
micro-batch runs the ordinary load (``load_pages``) against the raw table,
so a study already stored for its run is never written twice: replaying a
batch after a failure, or restarting the query, adds nothing twice.

Beside the raw table the loader keeps, per micro-batch, folders keyed by the
batch id. Every attempt writes a new ``attempt=<id>`` folder, whole or not at
all, and nothing is overwritten; a replayed batch writes the same content
again:

* ``pages/epoch=N/attempt=<id>``: one row per page seen, with its study
  counts, for the running audit (repeated pages are counted once when read);
* ``current/delta=N/attempt=<id>``: the current row per id among the rows
  batch N appended; ``current/base=N`` folds the deltas up to N into one table
  every ``COMPACT_EVERY`` batches. The table is the current row per id over
  the newest base and the deltas after it, so a batch never rewrites it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators import landing as L
from trialframe.operators import snapshots as H
from trialframe.plans.load import now_utc, run_load
from trialframe.sources import bronze as B
from trialframe.sources import pages as P
from trialframe.sources.tables import RAW_PAGES_SCHEMA

CURRENT_COLUMNS = ["nct_id", "record_id", "ingestion_run_id", "source_updated_at", "merged_through"]
# Deltas folded into a new base of the current-studies table.
COMPACT_EVERY = 16
# Page files per micro-batch, so that a backlog is worked off in bounded batches.
FILES_PER_BATCH = 256


def page_stream(
    spark: SparkSession, source: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed page rows as a stream, with the declared schema, oldest files first."""
    reader = spark.readStream.schema(RAW_PAGES_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _subfolders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the ``<prefix>=...`` folders directly under ``root``."""
    if not B.path_exists(spark, root):
        return []
    fs, path = B.filesystem_path(spark, root)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(path)
        if status.isDirectory() and status.getPath().getName().startswith(prefix + "=")
    )


def _complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first attempt under ``folder`` whose write finished, if any."""
    for name in _subfolders(spark, folder, "attempt"):
        if B.path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


def _numbers(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """N of the ``<prefix>=N`` folders under ``root``, largest first."""
    return sorted((int(name.split("=", 1)[1]) for name in _subfolders(spark, root, prefix)), reverse=True)


def _attempt() -> str:
    return f"attempt={uuid.uuid4().hex[:12]}"


class StreamingLoader:
    """Load landed pages into the raw table at ``bronze_path`` as they arrive.

    ``state_root`` holds the stream checkpoint and the per-batch folders.
    ``prior`` holds snapshot rows stored elsewhere that count as already
    loaded. ``track_pages`` keeps the page ledger behind ``run_audit``;
    ``track_current`` merges every batch into the current-studies table,
    folding its deltas into a new base every ``compact_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        bronze_path: str,
        state_root: str,
        prior: DataFrame | None = None,
        track_pages: bool = False,
        track_current: bool = False,
        compact_every: int = COMPACT_EVERY,
    ):
        self.spark = spark
        self.bronze_path = bronze_path
        self.state_root = state_root.rstrip("/")
        self.prior = prior
        self.track_pages = track_pages
        self.track_current = track_current
        self.compact_every = compact_every
        B.create_bronze(spark, bronze_path)

    def stored(self) -> DataFrame:
        return B.read_bronze(self.spark, self.bronze_path, self.prior)

    @property
    def checkpoint(self) -> str:
        return f"{self.state_root}/checkpoint"

    def start_mark(self) -> int:
        """Largest record id stored before the stream first ran; recorded once."""
        mark_path = f"{self.state_root}/start_mark"
        done = _complete_attempt(self.spark, mark_path)
        if done is None:
            base = L.largest_record_id(self.stored())
            done = f"{mark_path}/{_attempt()}"
            self.spark.createDataFrame([(int(base),)], "record_id bigint").write.parquet(done)
        return self.spark.read.parquet(done).first()["record_id"]

    def last_record_id(self) -> int:
        """Largest record id given so far, from the start mark and the raw table's commit log: no table is read."""
        return max(self.start_mark(), B.last_record_id(self.spark, self.bronze_path))

    def load_batch(self, batch: DataFrame, epoch: int, loaded_at: dt.datetime | None = None) -> None:
        batch = batch.persist()
        try:
            run_load(
                self.spark,
                batch,
                self.bronze_path,
                f"{self.state_root}/outcomes/epoch={epoch}",
                loaded_at or now_utc(),
                prior=self.prior,
                counted_from=self.last_record_id(),
            )
            if self.track_pages:
                self._record_pages(batch, epoch)
            if self.track_current:
                self._merge_current(epoch)
        finally:
            batch.unpersist()

    def _record_pages(self, batch: DataFrame, epoch: int) -> None:
        summary = P.page_summary(batch).select("page_id", "run_id", F.col("reason").isNotNull().alias("rejected"))
        keys = L.study_keys(batch).groupBy("page_id").agg(
            F.count(F.lit(1)).alias("found"),
            F.count_if(~F.col("kept")).alias("missing_id"),
            F.count_if("kept").alias("kept"),
        )
        pages = summary.join(keys, "page_id", "left").na.fill(0, ["found", "missing_id", "kept"])
        pages.write.parquet(f"{self.state_root}/pages/epoch={epoch}/{_attempt()}")

    def _merged_parts(self, upto: int) -> tuple[list[str], int | None]:
        """Folders making up the current table after batch ``upto``: the newest base, then later deltas."""
        root = f"{self.state_root}/current"
        base, folders = None, []
        for number in _numbers(self.spark, root, "base"):
            attempt = _complete_attempt(self.spark, f"{root}/base={number}") if number <= upto else None
            if attempt:
                base, folders = number, [attempt]
                break
        for number in reversed(_numbers(self.spark, root, "delta")):
            if number <= upto and (base is None or number > base):
                attempt = _complete_attempt(self.spark, f"{root}/delta={number}")
                folders += [attempt] if attempt else []
        return folders, base

    def _merge_current(self, epoch: int) -> None:
        """Write this batch's delta: current rows among the rows appended since the last merge.

        The current rule is a maximum, so the table is the current row per id over
        the newest base and the deltas after it; every ``COMPACT_EVERY`` batches a
        new base folds the deltas in. A batch writes only what changed.
        """
        root = f"{self.state_root}/current"
        folders, base = self._merged_parts(epoch - 1)
        if folders:
            # Only loads with rows beyond those merged are read.
            through = self._merged_through(folders)
            new_loads = [row["load"] for row in B.commits(self.spark, self.bronze_path) if row["last_record_id"] > through]
            fresh = B.read_bronze(self.spark, self.bronze_path, loads=new_loads).where(F.col("record_id") > through)
        else:
            fresh = self.stored()
        newest = self.last_record_id()
        delta = H.current_rows(fresh.select("nct_id", "record_id", "ingestion_run_id", "source_updated_at")).select(
            "nct_id", "record_id", "ingestion_run_id", "source_updated_at", F.lit(newest).cast("bigint").alias("merged_through")
        )
        delta.write.parquet(f"{root}/delta={epoch}/{_attempt()}")
        deltas_since_base = len(folders) - (1 if base is not None else 0) + 1
        if deltas_since_base >= self.compact_every:
            parts, _ = self._merged_parts(epoch)
            self._current_of(parts).write.parquet(f"{root}/base={epoch}/{_attempt()}")

    def _merged_through(self, folders: list[str]) -> int:
        """The largest record id merged into the given folders."""
        return self.spark.read.parquet(*folders).agg(F.max("merged_through")).first()[0] or 0

    def _current_of(self, folders: list[str]) -> DataFrame:
        """Current row per id over the given base and delta folders, with their merge watermark."""
        rows, through = self.spark.read.parquet(*folders), self._merged_through(folders)
        current = H.current_rows(rows.select("nct_id", "record_id", "ingestion_run_id", "source_updated_at"))
        return current.withColumn("merged_through", F.lit(through).cast("bigint"))

    def run(self, source: str, glob: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
        """Process every page file available now, then stop."""
        self.start_mark()
        stream = page_stream(self.spark, source, glob, max_files_per_trigger)
        query = (
            stream.writeStream.foreachBatch(lambda df, epoch: self.load_batch(df, epoch))
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def appended_rows(self) -> DataFrame:
        """Raw-table rows this stream appended."""
        mark = self.start_mark()
        return self.stored().where(F.col("record_id") > mark)

    def current_table(self) -> DataFrame:
        """The merged current-studies table: the current row per id over the newest base and later deltas."""
        folders, _ = self._merged_parts(1 << 62)
        if not folders:
            raise RuntimeError("no micro-batch has been merged yet")
        return self._current_of(folders).select(*CURRENT_COLUMNS)

    def run_audit(self) -> DataFrame:
        """Per run: load_bronze's audit figures over every page this stream has seen."""
        pages = self.spark.read.parquet(f"{self.state_root}/pages").drop("epoch", "attempt").dropDuplicates(["page_id"])
        per_run = pages.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("pages"),
            F.count_if("rejected").alias("rejected_pages"),
            F.sum(F.when(~F.col("rejected"), F.col("found"))).alias("found"),
            F.sum(F.when(~F.col("rejected"), F.col("missing_id"))).alias("missing_id"),
            F.sum(F.when(~F.col("rejected"), F.col("kept"))).alias("kept"),
        )
        inserted = self.appended_rows().groupBy(F.col("ingestion_run_id").alias("run_id")).agg(
            F.count(F.lit(1)).alias("inserted")
        )
        audit = per_run.join(inserted, "run_id", "left").na.fill(0, ["found", "missing_id", "kept", "inserted"])
        return audit.select(
            "run_id",
            F.col("pages").cast("bigint"),
            F.col("rejected_pages").cast("bigint"),
            F.col("found").cast("bigint"),
            F.col("inserted").cast("bigint"),
            F.col("missing_id").cast("bigint"),
            (F.col("kept") - F.col("inserted")).cast("bigint").alias("duplicate"),
        )

"""Streaming jobs over a data folder: ``raw_pages`` is read as a stream of landed page files.

Each job appends to a fresh folder under the session's shared checkpoint
root, with ``raw_studies`` counting as already stored (it is never copied),
streams the page files through the loader until every available file is
processed, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialframe.session import prepare, work_dir
from trialframe.sources.bronze import is_folder
from trialframe.sources.tables import raw_studies
from trialframe.streaming.loader import StreamingLoader

PAGES_FILE = "raw_pages.parquet"


def _streamed(spark: SparkSession, folder: str, **tracking) -> StreamingLoader:
    prepare(spark)
    root = work_dir(spark, "stream")
    loader = StreamingLoader(
        spark, f"{root}/raw_studies", f"{root}/state", prior=raw_studies(spark, folder), **tracking
    )
    table = f"{folder.rstrip('/')}/{PAGES_FILE}"
    # A table of many files is a folder and is streamed as such; a single file is picked out of its folder.
    if is_folder(spark, table):
        loader.run(table)
    else:
        loader.run(folder, glob=PAGES_FILE)
    return loader


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the stream appended to the raw table."""
    return _streamed(spark, folder).appended_rows().select("nct_id", "ingestion_run_id", "source_updated_at")


def streaming_current_studies(spark: SparkSession, folder: str) -> DataFrame:
    """The current-studies table merged micro-batch by micro-batch."""
    loader = _streamed(spark, folder, track_current=True)
    return loader.current_table().select("nct_id", "ingestion_run_id", "source_updated_at")


def streaming_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The running load audit per landing run after every page has arrived."""
    return _streamed(spark, folder, track_pages=True).run_audit()

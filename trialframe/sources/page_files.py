"""Land page bodies as files: one UTF-8 JSON file per page, grouped by run.

Spark's text writer appends a line separator to every row, so the files are
written by the tasks themselves through Arrow's filesystem layer (local
disk, HDFS or object stores, whatever the URI names). Each page has one
fixed path, ``<root>/run_id=<run>/<page>.json``; the body is written to a
temporary name beside it and moved into place, so a retried or repeated
write replaces the file instead of adding a copy.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.session import BATCH_BYTES, checkpoint_root, prepare
from trialframe.sources.tables import RAW_PAGES_SCHEMA

MANIFEST_COLUMNS = ["page_id", "run_id", "term", "request_url", "http_status", "fetched_at"]
# Files that one task reads.
TASK_BYTES = 32 << 20


def _page_writer(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mapInArrow function that writes each row's body and puts the file's path in its place.

    Defined inside so that it ships by value.
    """

    def write(batches):
        import uuid
        from urllib.parse import quote

        import pyarrow as pa
        import pyarrow.fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        made = set()
        for batch in batches:
            paths = []
            for page_id, run_id, body in zip(batch["page_id"].to_pylist(), batch["run_id"].to_pylist(), batch["body"]):
                folder = f"run_id={quote(run_id, safe='')}"
                if folder not in made:
                    filesystem.create_dir(f"{base}/{folder}", recursive=True)
                    made.add(folder)
                path = f"{folder}/{quote(page_id, safe='')}.json"
                scratch = f"{base}/{folder}/.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(scratch) as out:
                    out.write(body.as_buffer() or b"")
                filesystem.move(scratch, f"{base}/{path}")
                paths.append(path)
            kept = [name for name in batch.schema.names if name != "body"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(paths, pa.string())], [*kept, "path"])

    return write


def write_page_files(pages: DataFrame, root: str) -> DataFrame:
    """Write each row's body to ``<root>/run_id=<run_id>/<page_id>.json`` when the result is computed.

    Rows must be distinct. Returns the other columns of ``pages`` and the
    file's path under ``root``.
    """
    prepare(pages.sparkSession)  # bounds the text that a task holds at once
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != "body")
    bodies = pages.withColumn("body", F.col("body").cast("binary"))
    return bodies.mapInArrow(_page_writer(root.rstrip("/")), f"{kept}, path string")


def land_pages(pages: DataFrame, root: str) -> DataFrame:
    """Write every distinct page's body to its file under ``root``; one row per page written.

    The files are there when this function returns: page_id, run_id, chars
    (Unicode characters of the body) and path.
    """
    chars = F.char_length("body").cast("bigint").alias("chars")
    written = write_page_files(pages.dropDuplicates(["page_id"]).select("page_id", "run_id", chars, "body"), root)
    checkpoint_root(pages.sparkSession)
    return written.checkpoint(eager=True)


def save_pages(pages: DataFrame, root: str) -> None:
    """Save fetched pages, whatever their status: bodies as files, everything else in a manifest.

    The files lie under ``<root>/pages`` and the manifest, which also holds
    each file's length, under ``<root>/manifest``. A save shows in the
    manifest when all its files are written; saving a page again replaces it.
    """
    length = F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint").alias("bytes")
    saved_at = F.lit(dt.datetime.now(dt.timezone.utc)).alias("saved_at")
    rows = pages.dropDuplicates(["page_id"]).select(*MANIFEST_COLUMNS, length, saved_at, "body")
    write_page_files(rows, f"{root.rstrip('/')}/pages").write.parquet(f"{root.rstrip('/')}/manifest/save={uuid.uuid4().hex[:12]}")


def _page_reader(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mapInArrow function that reads the body of each manifest row; ships by value."""

    def read(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            kept = batch.select([name for name in batch.schema.names if name not in ("path", "bytes")])
            bodies, held = [], 0
            for read_rows, (path, length) in enumerate(zip(batch["path"].to_pylist(), batch["bytes"].to_pylist()), 1):
                # A missing file raises here and so fails the job.
                with filesystem.open_input_stream(f"{base}/{path}") as source:
                    body = source.read()
                if len(body) != length:
                    raise ValueError(f"{path} has {len(body)} bytes where the manifest lists {length}")
                bodies.append(body)
                held += length
                if held >= BATCH_BYTES or read_rows == batch.num_rows:
                    rows = kept.slice(read_rows - len(bodies), len(bodies))
                    texts = pa.array(bodies, pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, "body"])
                    bodies, held = [], 0

    return read


def read_saved_pages(spark: SparkSession, root: str, run_ids: list[str] | None = None) -> DataFrame:
    """The pages saved under ``root`` as they were fetched (all runs, or ``run_ids``), each once.

    Reading fails when a file that the manifest lists is missing or has another length.
    """
    manifest = spark.read.parquet(f"{root.rstrip('/')}/manifest").drop("save")
    if run_ids is not None:
        manifest = manifest.where(F.col("run_id").isin(run_ids))
    newest = manifest.groupBy("page_id").agg(F.max_by(F.struct(*manifest.columns), "saved_at").alias("row")).select("row.*")
    # Dealt by the size of the files, not by that of the few bytes that list them.
    tasks = -(-(newest.agg(F.sum("bytes")).first()[0] or 1) // TASK_BYTES)
    files = newest.select(*MANIFEST_COLUMNS, "bytes", "path").repartition(tasks, "page_id")
    return files.mapInArrow(_page_reader(f"{root.rstrip('/')}/pages"), RAW_PAGES_SCHEMA)


def read_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed page files back as (page_id, run_id, body), the body exactly as written."""
    files = spark.read.schema("value string, run_id string").option("pathGlobFilter", "*.json").text(root, wholetext=True)
    # file_name is in URI form (our '%' escapes appear as '%25'): undo that, then our own escaping.
    name = F.url_decode(F.col("_metadata.file_name"))
    return files.select(
        F.url_decode(F.regexp_extract(name, r"^(.*)\.json$", 1)).alias("page_id"),
        F.col("run_id").cast("string").alias("run_id"),
        F.col("value").alias("body"),
    )

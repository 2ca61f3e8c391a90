"""The raw snapshot table: one row per study per load run, only ever appended to.

Every load writes its rows to a folder of its own, ``<path>/data/load=<id>``, with
one part per ``ingestion_run_id``, and then adds one record to the commit log,
``<path>/commits``. Readers see only the loads in the log, so a load that stops
halfway leaves no visible row, whatever files it wrote. A commit also notes the
largest record id given so far: the next load counts on from there without reading
the table. The payload is the study document as compact JSON text, unknown fields
included.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trialframe.sources.tables import RAW_STUDIES_SCHEMA

BRONZE_COLUMNS = [
    "record_id",
    "nct_id",
    "source_payload",
    "extracted_at",
    "source_updated_at",
    "ingestion_run_id",
]
COMMIT_SCHEMA = "rows bigint, last_record_id bigint, committed_at timestamp, load string"


def filesystem_path(spark: SparkSession, path: str):
    """The Hadoop filesystem and path object for ``path`` (any scheme the cluster supports)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = filesystem_path(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = filesystem_path(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def commits(spark: SparkSession, path: str) -> list[Row]:
    """The complete loads of the table at ``path``, oldest first: load, rows, last_record_id, committed_at."""
    log = f"{path.rstrip('/')}/commits"
    if not path_exists(spark, log):
        return []
    return sorted(spark.read.schema(COMMIT_SCHEMA).parquet(log).collect(), key=lambda row: (row["last_record_id"], row["load"]))


def _commit(spark: SparkSession, path: str, load: str, rows: int, last_record_id: int) -> None:
    """Make a load visible: one small file, there or not there."""
    record = (rows, last_record_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    log = spark.createDataFrame([record], COMMIT_SCHEMA.rsplit(",", 1)[0]).coalesce(1)
    log.write.parquet(f"{path.rstrip('/')}/commits/load={load}")


def create_bronze(spark: SparkSession, path: str) -> None:
    """Create the empty table at ``path`` unless it exists."""
    if not path_exists(spark, f"{path.rstrip('/')}/commits"):
        _commit(spark, path, "created", 0, 0)


def last_record_id(spark: SparkSession, path: str) -> int:
    """The largest record id that any complete load has given or found; 0 for a new table."""
    return max((row["last_record_id"] for row in commits(spark, path)), default=0)


def read_bronze(spark: SparkSession, path: str, prior: DataFrame | None = None, loads: list[str] | None = None) -> DataFrame:
    """Rows of the complete loads at ``path`` (or of ``loads`` among them), plus ``prior`` rows stored elsewhere.

    ``prior`` lets a load append to its own folder while an existing
    snapshot table, which it may not write to, still counts as stored:
    nothing is copied.
    """
    data = f"{path.rstrip('/')}/data"
    seen = [row["load"] for row in commits(spark, path) if row["rows"] and (loads is None or row["load"] in loads)]
    if seen:
        reader = spark.read.schema(RAW_STUDIES_SCHEMA).option("basePath", data)
        own = reader.parquet(*[f"{data}/load={load}" for load in seen]).select(*BRONZE_COLUMNS)
    else:
        own = spark.createDataFrame([], RAW_STUDIES_SCHEMA).select(*BRONZE_COLUMNS)
    return own if prior is None else prior.select(*BRONZE_COLUMNS).unionByName(own)


def append_bronze(rows: DataFrame, path: str, counted_from: int = 0) -> str:
    """Append rows as one load and return its id; a failed write publishes none of them.

    The rows are cut by run and study id, so that files of a run hold separate
    id ranges; with their min/max statistics and Bloom filters a look-up of a
    few studies skips most of the table. ``counted_from`` is the largest
    record id given before.
    """
    spark, load = rows.sparkSession, uuid.uuid4().hex[:12]
    folder = f"{path.rstrip('/')}/data/load={load}"
    placed = rows.select(*BRONZE_COLUMNS).repartitionByRange("ingestion_run_id", "nct_id")
    placed = placed.sortWithinPartitions("ingestion_run_id", "nct_id")
    writer = placed.write.partitionBy("ingestion_run_id").option("parquet.bloom.filter.enabled#nct_id", "true")
    writer.parquet(folder)
    written = spark.read.schema(RAW_STUDIES_SCHEMA).parquet(folder)
    count, last = written.agg(F.count(F.lit(1)), F.max("record_id")).first()
    _commit(spark, path, load, count, max(counted_from, last or 0))
    return load


def seed_bronze(spark: SparkSession, snapshots: DataFrame, path: str) -> None:
    """Create the table at ``path`` with the rows of an existing snapshot table."""
    if path_exists(spark, path):
        raise FileExistsError(path)
    append_bronze(snapshots, path)


def register_bronze(spark: SparkSession, name: str, path: str) -> None:
    """Expose the complete loads at ``path`` to SQL as the view ``name``; call it again after a load."""
    create_bronze(spark, path)
    read_bronze(spark, path).createOrReplaceTempView(name)

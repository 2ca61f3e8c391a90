"""Session settings the jobs rely on, and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Data that a Python worker gets or gives at once; Spark's own limit counts rows, whatever their size.
BATCH_BYTES = 16 << 20

# Settings every job assumes: UTC wall clock for run ids and dates, "last key
# wins" when a JSON object repeats a key, and batches of bounded size.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the checkpoint folder already set on the context, else the
    cluster's ``spark.checkpoint.dir``. Only a local-mode session without
    either gets a private temporary folder; a cluster session must name a
    shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trialframe-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/work/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable on executors (``addPyFile`` of a zip of it).

    Needed where executors import our classes by name, as the Python Data
    Source reader does. Each package is shipped once per context.
    """
    import os
    import shutil

    package_dir = os.path.dirname(os.path.abspath(package.__file__))
    parent, name = os.path.split(package_dir)
    key = (id(spark.sparkContext), package_dir)
    if key in _SHIPPED:
        return
    staging = tempfile.mkdtemp(prefix="trialframe-code-")
    archive = shutil.make_archive(f"{staging}/{name}-{uuid.uuid4().hex[:8]}", "zip", root_dir=parent, base_dir=name)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)

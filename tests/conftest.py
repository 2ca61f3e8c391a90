import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from trialframe.session import prepare
from trialframe.sources.tables import RAW_PAGES_SCHEMA, RAW_STUDIES_SCHEMA


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("trialframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trialframe-test-ckpt-"))
    prepare(session)
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="trialframe-test-")


FETCHED = dt.datetime(2026, 10, 5, 4, 0, 0)


def page(page_id, body, run_id="20261005T040007Z", status=200, term="lymphoma"):
    """A landed page row; ``body`` may be a dict (serialised) or raw text."""
    text = body if isinstance(body, str) else json.dumps(body, indent=2, ensure_ascii=False)
    return (page_id, run_id, term, f"https://registry.example.invalid/{page_id}", status, FETCHED, text)


def study(nct_id=None, **modules):
    """A study document with the given protocolSection modules; nct_id None leaves the id out."""
    ident = {} if nct_id is None else {"nctId": nct_id}
    section = {"identificationModule": ident, **modules}
    return {"protocolSection": section}


def pages_df(spark, rows):
    return spark.createDataFrame(rows, RAW_PAGES_SCHEMA)


def snapshot(record_id, nct_id, payload, run_id, updated=None, extracted=None):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return (record_id, nct_id, text, extracted or dt.datetime(2024, 1, 1), updated, run_id)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_STUDIES_SCHEMA)

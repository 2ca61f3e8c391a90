"""Fetch pages of studies from the registry's public API as landed page rows.

A Python Data Source: one input partition per search term, so executors
fetch terms in parallel, and each partition follows its term's
``nextPageToken`` chain until the last page. Every response is a row
(page_id, run_id, term, request_url, http_status, fetched_at, body), errors
included, so the load's page validation decides what is usable. A
rate-limited or failed request is retried with backoff before its error
response is kept.

The transport is pluggable: option ``transport`` names ``module:factory``;
``factory(config)`` returns a callable ``url -> (status, body)``. The
default performs HTTPS GETs with a timeout.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
from http.client import HTTPException
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from trialframe.sources.tables import RAW_PAGES_SCHEMA

# Statuses worth retrying: rate limiting and transient server errors.
RETRY_STATUSES = {429, 500, 502, 503, 504}


def http_transport(config: dict):
    """GET over HTTP(S) with the configured timeout; returns (status, body text)."""
    import urllib.error
    import urllib.request

    timeout = float(config.get("timeout", 30))

    def get(url: str) -> tuple[int, str]:
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", errors="replace")

    return get


def request_url(base_url: str, field: str, term: str, page_size: int, token: str | None) -> str:
    """``<base>?query.<field>=<term>&pageSize=<n>&format=json[&pageToken=<t>]``."""
    url = f"{base_url}?query.{field}={quote_plus(term)}&pageSize={page_size}&format=json"
    return url + (f"&pageToken={quote_plus(token)}" if token else "")


def next_token(body: str) -> str | None:
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    token = doc.get("nextPageToken") if isinstance(doc, dict) else None
    return token if isinstance(token, str) and token else None


def complete(body: str) -> bool:
    """Whether a response arrived whole: a cut-off one is not valid JSON."""
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


def fetch(get, url: str) -> tuple[int, str]:
    """One request; a lost connection, a timeout or a reply cut off in transfer counts as status 504 with the error as its text."""
    try:
        return get(url)
    except (OSError, HTTPException, UnicodeDecodeError) as error:
        return 504, str(error)


class TermPartition(InputPartition):
    def __init__(self, term_id: int, term: str, field: str, page_size: int):
        super().__init__(term_id)
        self.term_id = term_id
        self.term = term
        self.field = field
        self.page_size = page_size


class RegistryReader(DataSourceReader):
    def __init__(self, options: dict):
        self.terms = json.loads(options["terms"])
        self.run_id = options["run_id"]
        self.base_url = options["base_url"]
        self.transport = options.get("transport", "trialframe.sources.registry_api:http_transport")
        self.config = json.loads(options.get("transport_config", "{}"))
        self.retries = int(options.get("retries", 3))
        self.backoff = float(options.get("backoff_seconds", 1.0))

    def partitions(self):
        return [TermPartition(t["term_id"], t["term"], t["field"], t["page_size"]) for t in self.terms]

    def _transport(self):
        module, factory = self.transport.split(":")
        return getattr(importlib.import_module(module), factory)(self.config)

    def read(self, partition: TermPartition):
        get = self._transport()
        token = None
        seq = 0
        while True:
            seq += 1
            url = request_url(self.base_url, partition.field, partition.term, partition.page_size, token)
            status, body = fetch(get, url)
            attempt = 0
            while (status in RETRY_STATUSES or (status == 200 and not complete(body))) and attempt < self.retries:
                attempt += 1
                time.sleep(self.backoff * 2 ** (attempt - 1))
                status, body = fetch(get, url)
            fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            page_id = f"{self.run_id}-{partition.term_id:03d}-{seq:06d}"
            yield (page_id, self.run_id, partition.term, url, int(status), fetched_at, body)
            token = next_token(body) if status == 200 else None
            if token is None:
                return


class RegistryDataSource(DataSource):
    """``spark.read.format("trial_registry")`` with options ``terms`` (JSON), ``run_id`` and ``base_url``."""

    @classmethod
    def name(cls) -> str:
        return "trial_registry"

    def schema(self) -> str:
        return RAW_PAGES_SCHEMA

    def reader(self, schema):
        return RegistryReader(self.options)


def fetch_registry_pages(
    spark: SparkSession,
    search_terms: DataFrame,
    run_id: str,
    base_url: str,
    transport: str | None = None,
    transport_config: dict | None = None,
) -> DataFrame:
    """Landed page rows for every active search term (a small, fixed list read once).

    ``base_url`` is the studies endpoint of the registry's API; requests add
    ``query.<field>``, ``pageSize``, ``format`` and ``pageToken``.
    """
    terms = [
        {"term_id": int(r["term_id"]), "term": r["term"], "field": r["field"], "page_size": int(r["page_size"])}
        for r in search_terms.where(F.col("active")).orderBy("term_id").collect()
    ]
    import trialframe
    from trialframe.session import ship_package

    ship_package(spark, trialframe)
    spark.dataSource.register(RegistryDataSource)
    reader = (
        spark.read.format("trial_registry")
        .option("terms", json.dumps(terms))
        .option("run_id", run_id)
        .option("base_url", base_url)
    )
    if transport:
        reader = reader.option("transport", transport)
    if transport_config is not None:
        reader = reader.option("transport_config", json.dumps(transport_config))
    return reader.load()

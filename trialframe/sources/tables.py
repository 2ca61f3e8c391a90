"""Declared schemas of the input tables, so no job depends on inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_PAGES_SCHEMA = (
    "page_id string, run_id string, term string, request_url string, "
    "http_status int, fetched_at timestamp, body string"
)
RAW_STUDIES_SCHEMA = (
    "record_id bigint, nct_id string, source_payload string, extracted_at timestamp, "
    "source_updated_at string, ingestion_run_id string"
)
SEARCH_TERMS_SCHEMA = (
    "term_id bigint, term string, field string, page_size int, active boolean, added_at timestamp"
)

SCHEMAS = {
    "raw_pages": RAW_PAGES_SCHEMA,
    "raw_studies": RAW_STUDIES_SCHEMA,
    "search_terms": SEARCH_TERMS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def raw_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_pages")


def raw_studies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_studies")


def search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_terms")

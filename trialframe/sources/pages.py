"""Landed API pages: parse, validate and unnest into one row per study.

A landed page row carries the HTTP status and the response text. A page is
usable only when the request succeeded and the text is one JSON object whose
``studies`` key, if present and not null, is an array. Repeated page rows
(the same page landed twice) are identical, so instead of shuffling whole
bodies to drop copies, callers project what they need first and drop copies
on their narrow output key (page_id, or page_id and position).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.functions import json as J

STUDY_ID_PATH = "$.protocolSection.identificationModule.nctId"
UPDATE_DATE_PATH = "$.protocolSection.statusModule.lastUpdatePostDateStruct.date"

# Rejection reasons, in the order they are tested.
REJECT_REASONS = ["http_error", "invalid_json", "not_object", "bad_studies"]


def inspect_pages(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (the body as one JSON value), ``studies_array`` and ``reason`` (NULL for a usable page)."""
    marked = pages.withColumn("marked", J.parse_with_end("body"))
    parsed = marked.withColumn("doc", J.whole_value(F.col("marked"))).drop("marked")
    doc = F.col("doc")
    studies_value = J.at(doc, "$.studies")
    studies_array = J.array_at(doc, "$.studies")
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(doc.isNull(), F.lit("invalid_json"))
        .when(~J.is_object(doc), F.lit("not_object"))
        .when(
            studies_value.isNotNull() & ~F.is_variant_null(studies_value) & studies_array.isNull(),
            F.lit("bad_studies"),
        )
    )
    return parsed.withColumns({"studies_array": studies_array, "reason": reason})


def page_summary(pages: DataFrame) -> DataFrame:
    """One row per distinct page: run, term, status, parse checks, study count and reason."""
    checked = inspect_pages(pages)
    doc = F.col("doc")
    parsed = doc.isNotNull()
    is_obj = parsed & J.is_object(doc)
    summary = checked.select(
        "page_id",
        "run_id",
        "term",
        "http_status",
        parsed.alias("parsed"),
        is_obj.alias("is_object"),
        F.when(is_obj, F.coalesce(J.length("studies_array"), F.lit(0))).cast("int").alias("studies"),
        "reason",
    )
    return summary.dropDuplicates(["page_id"])


def scan_pages(pages: DataFrame) -> DataFrame:
    """Per distinct page: whether the body parses, is an object, and its study count."""
    return page_summary(pages).select("page_id", "run_id", "http_status", "parsed", "is_object", "studies")


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Pages a load must not use, each with the first reason that applies."""
    return (
        page_summary(pages)
        .where(F.col("reason").isNotNull())
        .select("page_id", "run_id", "term", "reason")
    )


def valid_pages(pages: DataFrame) -> DataFrame:
    """Usable page rows (copies kept) with their parsed document."""
    return inspect_pages(pages).where(F.col("reason").isNull())


def landed_studies(pages: DataFrame) -> DataFrame:
    """One row per element of ``studies`` on every usable page row.

    Columns: run_id, page_id, term, fetched_at, position (1-based), study
    (VARIANT). Copies of a page give copies of its rows; project, then call
    :func:`once_per_study`.

    Rejected pages give no elements instead of being filtered out: a filter
    would be moved below the parsing and parse each body again for every test.
    """
    usable = F.when(F.col("reason").isNull(), F.col("studies_array"))
    return inspect_pages(pages).select(
        "run_id",
        "page_id",
        "term",
        "fetched_at",
        F.posexplode(usable).alias("pos", "study"),
    ).select(
        "run_id", "page_id", "term", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"), "study"
    )


def study_id(study: Column) -> Column:
    """The study id when it is a JSON string, as given (not trimmed); else NULL."""
    return J.string_at(study, STUDY_ID_PATH)


def has_usable_id(nct_id: Column) -> Column:
    """A study keeps its id unless it is missing or the empty string."""
    return nct_id.isNotNull() & (nct_id != "")


def once_per_study(df: DataFrame) -> DataFrame:
    """Drop the copies that repeated page rows produce."""
    return df.dropDuplicates(["page_id", "position"])


def unnest_studies(pages: DataFrame) -> DataFrame:
    """One row per study of a usable page, its payload as compact JSON text."""
    return once_per_study(
        landed_studies(pages).select("page_id", "run_id", "position", J.to_text(F.col("study")).alias("payload"))
    )

"""Cleaned tables: one typed row per current study, and one row per listed child.

All columns come from the current snapshot's payload. Text is trimmed with
blanks as NULL; codes are upper-cased; a field of an unexpected JSON type,
or inside a null or absent module, is NULL. Child tables keep the 1-based
position of each element in its source array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.functions import json as J
from trialframe.functions.dates import date_precision, parse_date
from trialframe.functions.text import clean_code, clean_text

PS = "$.protocolSection"
TITLE = f"{PS}.identificationModule.briefTitle"
STATUS = f"{PS}.statusModule.overallStatus"
START = f"{PS}.statusModule.startDateStruct.date"
PRIMARY_COMPLETION = f"{PS}.statusModule.primaryCompletionDateStruct.date"
COMPLETION = f"{PS}.statusModule.completionDateStruct.date"
VERIFIED = f"{PS}.statusModule.statusVerifiedDate"
LEAD_SPONSOR = f"{PS}.sponsorCollaboratorsModule.leadSponsor"
COLLABORATORS = f"{PS}.sponsorCollaboratorsModule.collaborators"
STUDY_TYPE = f"{PS}.designModule.studyType"
PHASES = f"{PS}.designModule.phases"
ENROLLMENT = f"{PS}.designModule.enrollmentInfo.count"
CONDITIONS = f"{PS}.conditionsModule.conditions"
KEYWORDS = f"{PS}.conditionsModule.keywords"
INTERVENTIONS = f"{PS}.armsInterventionsModule.interventions"
LOCATIONS = f"{PS}.contactsLocationsModule.locations"
HAS_RESULTS = "$.hasResults"

SILVER_COLUMNS = [
    "nct_id",
    "record_id",
    "brief_title",
    "overall_status",
    "study_type",
    "start_date",
    "start_precision",
    "primary_completion_date",
    "completion_date",
    "completion_precision",
    "verified_date",
    "last_update_date",
    "lead_sponsor_name",
    "lead_sponsor_class",
    "enrollment",
    "has_results",
]

DOC = "doc"


def silver_fields(doc: Column = DOC) -> dict[str, Column]:
    """Typed, cleaned columns of one study document."""
    start_text = J.string_at(doc, START)
    completion_text = J.string_at(doc, COMPLETION)
    return {
        "brief_title": clean_text(J.string_at(doc, TITLE)),
        "overall_status": clean_code(J.string_at(doc, STATUS)),
        "study_type": clean_code(J.string_at(doc, STUDY_TYPE)),
        "start_date": parse_date(start_text),
        "start_precision": date_precision(start_text),
        "primary_completion_date": parse_date(J.string_at(doc, PRIMARY_COMPLETION)),
        "completion_date": parse_date(completion_text),
        "completion_precision": date_precision(completion_text),
        "verified_date": parse_date(J.string_at(doc, VERIFIED)),
        "lead_sponsor_name": clean_text(J.string_at(doc, f"{LEAD_SPONSOR}.name")),
        "lead_sponsor_class": clean_code(J.string_at(doc, f"{LEAD_SPONSOR}.class")),
        "enrollment": J.as_integer(J.at(doc, ENROLLMENT)),
        "has_results": J.as_boolean(J.at(doc, HAS_RESULTS)),
    }


def silver_studies(docs: DataFrame) -> DataFrame:
    """One typed row per current study; ``docs`` comes from ``current_documents``."""
    typed = docs.select("nct_id", "record_id", F.col("update_date").alias("last_update_date"), "doc").withColumns(
        silver_fields()
    )
    return typed.select(*SILVER_COLUMNS)


def clean_strings(array: Column, clean=clean_text) -> Column:
    """Cleaned, non-blank string elements of an ``array<variant>`` (order and repeats kept)."""
    return F.filter(F.transform(array, lambda e: clean(J.as_string(e))), lambda s: s.isNotNull())


def objects_of(array: Column) -> Column:
    """The object elements of an ``array<variant>``."""
    return F.filter(array, J.is_object)


def _elements(docs: DataFrame, path: str) -> DataFrame:
    return docs.select("nct_id", F.posexplode(J.array_at(DOC, path)).alias("pos", "elem")).withColumn(
        "ordinal", (F.col("pos") + 1).cast("int")
    )


def _string_children(docs: DataFrame, path: str, name: str, clean) -> DataFrame:
    rows = _elements(docs, path).select("nct_id", "ordinal", clean(J.as_string(F.col("elem"))).alias(name))
    return rows.where(F.col(name).isNotNull())


def study_phases(docs: DataFrame) -> DataFrame:
    return _string_children(docs, PHASES, "phase", clean_code)


def study_conditions(docs: DataFrame) -> DataFrame:
    return _string_children(docs, CONDITIONS, "condition", clean_text)


def study_keywords(docs: DataFrame) -> DataFrame:
    return _string_children(docs, KEYWORDS, "keyword", clean_text)


def study_interventions(docs: DataFrame) -> DataFrame:
    elem = F.col("elem")
    return (
        _elements(docs, INTERVENTIONS)
        .where(J.is_object(elem))
        .select(
            "nct_id",
            "ordinal",
            clean_code(J.string_at(elem, "$.type")).alias("intervention_type"),
            clean_text(J.string_at(elem, "$.name")).alias("intervention_name"),
        )
    )


def study_locations(docs: DataFrame) -> DataFrame:
    elem = F.col("elem")
    return (
        _elements(docs, LOCATIONS)
        .where(J.is_object(elem))
        .select(
            "nct_id",
            "ordinal",
            clean_text(J.string_at(elem, "$.facility")).alias("facility"),
            clean_text(J.string_at(elem, "$.city")).alias("city"),
            clean_text(J.string_at(elem, "$.country")).alias("country"),
        )
    )


def study_sponsors(docs: DataFrame) -> DataFrame:
    """Lead sponsor (ordinal 0) and every collaborator object (1-based ordinal)."""
    lead = J.at(DOC, LEAD_SPONSOR)
    leads = docs.where(J.is_object(lead)).select(
        "nct_id",
        F.lit("lead").alias("role"),
        F.lit(0).alias("ordinal"),
        clean_text(J.string_at(lead, "$.name")).alias("sponsor_name"),
        clean_code(J.string_at(lead, "$.class")).alias("sponsor_class"),
    )
    elem = F.col("elem")
    collaborators = (
        _elements(docs, COLLABORATORS)
        .where(J.is_object(elem))
        .select(
            "nct_id",
            F.lit("collaborator").alias("role"),
            "ordinal",
            clean_text(J.string_at(elem, "$.name")).alias("sponsor_name"),
            clean_code(J.string_at(elem, "$.class")).alias("sponsor_class"),
        )
    )
    return leads.unionByName(collaborators)


CHILD_TABLES = {
    "study_phases": study_phases,
    "study_conditions": study_conditions,
    "study_keywords": study_keywords,
    "study_sponsors": study_sponsors,
    "study_interventions": study_interventions,
    "study_locations": study_locations,
}

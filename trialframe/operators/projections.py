"""Field projections of every study on the landed pages.

All run on :func:`landed_studies` rows, project first, and only then drop
the copies that repeated page rows produce, so the shuffle carries the
narrow projection rather than page bodies. Values are as in the payload (not
trimmed); a value of an unexpected JSON type is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.functions import json as J
from trialframe.operators import silver as S
from trialframe.sources import pages as P

STUDY = "study"
STATUS_MODULE = f"{S.PS}.statusModule"

# The seven modules the project reads, with the output column each becomes.
SELECTED_MODULES = {
    "identificationModule": "identification_json",
    "statusModule": "status_json",
    "sponsorCollaboratorsModule": "sponsor_json",
    "conditionsModule": "conditions_json",
    "designModule": "design_json",
    "armsInterventionsModule": "interventions_json",
    "contactsLocationsModule": "locations_json",
}


def _project(pages: DataFrame, columns: dict[str, Column]) -> DataFrame:
    rows = P.landed_studies(pages).select(
        "page_id", "position", P.study_id(STUDY).alias("nct_id"), *[c.alias(n) for n, c in columns.items()]
    )
    return P.once_per_study(rows)


def _text(path: str) -> Column:
    return J.string_at(STUDY, path)


def study_headlines(pages: DataFrame) -> DataFrame:
    return _project(pages, {"brief_title": _text(S.TITLE), "overall_status": _text(S.STATUS)})


def child_count_columns() -> dict[str, Column]:
    return {
        "n_collaborators": J.count_at(STUDY, S.COLLABORATORS),
        "n_conditions": J.count_at(STUDY, S.CONDITIONS),
        "n_keywords": J.count_at(STUDY, S.KEYWORDS),
        "n_interventions": J.count_at(STUDY, S.INTERVENTIONS),
        "n_locations": J.count_at(STUDY, S.LOCATIONS),
    }


def child_counts(pages: DataFrame) -> DataFrame:
    return _project(pages, child_count_columns())


def _strings_or_empty(path: str) -> Column:
    return F.coalesce(J.strings_of(J.array_at(STUDY, path)), F.array().cast("array<string>"))


def study_profile(pages: DataFrame) -> DataFrame:
    return _project(
        pages,
        {
            "overall_status": _text(S.STATUS),
            "start_date": _text(f"{STATUS_MODULE}.startDateStruct.date"),
            "start_date_type": _text(f"{STATUS_MODULE}.startDateStruct.type"),
            "phases": _strings_or_empty(S.PHASES),
            "study_type": _text(S.STUDY_TYPE),
            "lead_sponsor_name": _text(f"{S.LEAD_SPONSOR}.name"),
            "lead_sponsor_class": _text(f"{S.LEAD_SPONSOR}.class"),
            **child_count_columns(),
            "has_results": J.as_boolean(J.at(STUDY, S.HAS_RESULTS)),
        },
    )


def status_dates(pages: DataFrame) -> DataFrame:
    columns = {
        "brief_title": _text(S.TITLE),
        "verified_date": _text(S.VERIFIED),
        "overall_status": _text(S.STATUS),
    }
    for prefix, struct in [
        ("start", "startDateStruct"),
        ("primary_completion", "primaryCompletionDateStruct"),
        ("completion", "completionDateStruct"),
        ("last_update", "lastUpdatePostDateStruct"),
    ]:
        columns[f"{prefix}_date"] = _text(f"{STATUS_MODULE}.{struct}.date")
        columns[f"{prefix}_type"] = _text(f"{STATUS_MODULE}.{struct}.type")
    return _project(pages, columns)


def sponsor_detail(pages: DataFrame) -> DataFrame:
    first = J.first_of(J.array_at(STUDY, S.COLLABORATORS))
    return _project(
        pages,
        {
            "lead_sponsor_name": _text(f"{S.LEAD_SPONSOR}.name"),
            "lead_sponsor_class": _text(f"{S.LEAD_SPONSOR}.class"),
            "first_collaborator_name": J.string_at(first, "$.name"),
            "first_collaborator_class": J.string_at(first, "$.class"),
        },
    )


def conditions_keywords(pages: DataFrame) -> DataFrame:
    return _project(pages, {"conditions": _strings_or_empty(S.CONDITIONS), "keywords": _strings_or_empty(S.KEYWORDS)})


def _module_json(name: str) -> Column:
    return J.to_text(J.object_or_empty(J.at(STUDY, f"{S.PS}.{name}")))


def study_design(pages: DataFrame) -> DataFrame:
    return _project(pages, {"design_json": _module_json("designModule")})


def study_modules(pages: DataFrame) -> DataFrame:
    return _project(pages, {column: _module_json(module) for module, column in SELECTED_MODULES.items()})


def first_intervention(pages: DataFrame) -> DataFrame:
    first = J.first_of(J.array_at(STUDY, S.INTERVENTIONS))
    return _project(
        pages,
        {"intervention_type": J.string_at(first, "$.type"), "intervention_name": J.string_at(first, "$.name")},
    )


def first_location(pages: DataFrame) -> DataFrame:
    first = J.first_of(J.array_at(STUDY, S.LOCATIONS))
    return _project(
        pages,
        {name: J.string_at(first, f"$.{name}") for name in ["facility", "city", "country"]},
    )


def study_keys(pages: DataFrame) -> DataFrame:
    keys = _project(pages, {"source_updated_at": _text(P.UPDATE_DATE_PATH)})
    return keys.withColumn("id_missing", ~P.has_usable_id(F.col("nct_id")))


def first_study(pages: DataFrame) -> DataFrame:
    firsts = P.landed_studies(pages).where(F.col("position") == 1)
    rows = firsts.select("page_id", P.study_id(STUDY).alias("nct_id"), _text(S.TITLE).alias("brief_title"))
    return rows.dropDuplicates(["page_id"])


def limit_studies(pages: DataFrame, n: int = 5) -> DataFrame:
    capped = P.landed_studies(pages).where(F.col("position") <= n)
    return P.once_per_study(capped.select("page_id", "position", P.study_id(STUDY).alias("nct_id")))


def count_studies(pages: DataFrame) -> DataFrame:
    """Per run with usable pages: distinct usable pages and their total study count."""
    usable = P.page_summary(pages).where(F.col("reason").isNull())
    return usable.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("studies").cast("bigint").alias("studies"),
    )

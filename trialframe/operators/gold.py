"""Analytic questions over the current studies.

Each function takes the current documents (``current_documents``) and
computes the typed fields and child arrays it needs in one projection, so a
question that reads the cleaned row and a child table needs no join. Counts
per hot value (a sponsor, a country) are plain aggregations whose partial
step runs before the shuffle; top-k uses ``orderBy().limit()``, which keeps
k rows per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialframe.functions import json as J
from trialframe.functions.dates import parse_date
from trialframe.functions.imaging import modality_flags
from trialframe.functions.text import clean_code
from trialframe.operators import silver as S

DOC = "doc"

# Statuses that count as an active study.
ACTIVE_STATUSES = ["RECRUITING", "NOT_YET_RECRUITING", "ENROLLING_BY_INVITATION", "ACTIVE_NOT_RECRUITING"]
# Statuses that count as stopped early.
STOPPED_STATUSES = ["TERMINATED", "SUSPENDED", "WITHDRAWN"]


def status() -> Column:
    return S.silver_fields()["overall_status"]


def conditions() -> Column:
    return S.clean_strings(J.array_at(DOC, S.CONDITIONS))


def matches_term(term: str) -> Column:
    """Any listed condition contains ``term``, ignoring case."""
    needle = F.lower(F.lit(term))
    return F.exists(conditions(), lambda c: F.lower(c).contains(needle))


def phase_label() -> Column:
    """Distinct phases sorted and joined by '/', or NOT_REPORTED."""
    phases = F.array_sort(F.array_distinct(S.clean_strings(J.array_at(DOC, S.PHASES), clean_code)))
    return F.when(J.length(phases) > 0, F.array_join(phases, "/")).otherwise(F.lit("NOT_REPORTED"))


def countries() -> Column:
    """Distinct trimmed, upper-cased countries of a study's sites."""
    sites = S.objects_of(J.array_at(DOC, S.LOCATIONS))
    names = F.transform(sites, lambda s: clean_code(J.string_at(s, "$.country")))
    return F.array_distinct(F.filter(names, lambda c: c.isNotNull()))


def intervention_types_of() -> Column:
    arms = S.objects_of(J.array_at(DOC, S.INTERVENTIONS))
    types = F.transform(arms, lambda a: clean_code(J.string_at(a, "$.type")))
    return F.array_distinct(F.filter(types, lambda t: t.isNotNull()))


def lead_sponsor() -> Column:
    return S.silver_fields()["lead_sponsor_name"]


def duration_days() -> Column:
    """Days from start to completion; NULL when either date is unknown or the span is negative."""
    fields = S.silver_fields()
    days = F.datediff(fields["completion_date"], fields["start_date"])
    return F.when(days >= 0, days)


def _top_k(counts: DataFrame, value: str, name: str, k: int) -> DataFrame:
    order = [F.col(value).desc(), F.col(name).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), name, value)


def recruiting_count(docs: DataFrame, term: str = "lymphoma") -> DataFrame:
    """Current studies with status RECRUITING and a condition matching ``term``."""
    hits = docs.agg(F.count_if((status() == "RECRUITING") & matches_term(term)).alias("recruiting_studies"))
    return hits.select(F.lit(term).alias("term"), F.col("recruiting_studies").cast("bigint"))


def phase_distribution(docs: DataFrame) -> DataFrame:
    counts = docs.groupBy(phase_label().alias("phase_label")).agg(F.count(F.lit(1)).alias("studies"))
    total = F.sum("studies").over(Window.partitionBy())
    return counts.withColumn("share", (F.col("studies") / total).cast("double"))


def active_by_country(docs: DataFrame, k: int = 10, statuses: list[str] | None = None) -> DataFrame:
    active = docs.where(status().isin(statuses or ACTIVE_STATUSES))
    counts = (
        active.select(F.explode(countries()).alias("country"))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("active_studies"))
    )
    return _top_k(counts, "active_studies", "country", k)


def top_sponsors(docs: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        docs.select(lead_sponsor().alias("sponsor_name"))
        .where(F.col("sponsor_name").isNotNull())
        .groupBy("sponsor_name")
        .agg(F.count(F.lit(1)).alias("studies"))
    )
    return _top_k(counts, "studies", "sponsor_name", k)


def intervention_types(docs: DataFrame) -> DataFrame:
    return (
        docs.select(F.explode(intervention_types_of()).alias("intervention_type"))
        .groupBy("intervention_type")
        .agg(F.count(F.lit(1)).alias("studies"))
    )


def trial_duration(docs: DataFrame) -> DataFrame:
    days = docs.select(duration_days().alias("days")).where(F.col("days").isNotNull())
    stats = days.agg(
        F.count(F.lit(1)).alias("studies"),
        F.avg("days").alias("mean_days"),
        F.percentile(F.col("days"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
    )
    return stats.select(
        "studies",
        F.col("mean_days").cast("double"),
        F.col("q")[0].cast("double").alias("p25_days"),
        F.col("q")[1].cast("double").alias("median_days"),
        F.col("q")[2].cast("double").alias("p75_days"),
    )


def duration_by_phase(docs: DataFrame) -> DataFrame:
    rows = docs.select(phase_label().alias("phase_label"), duration_days().alias("days")).where(
        F.col("days").isNotNull()
    )
    return rows.groupBy("phase_label").agg(
        F.count(F.lit(1)).alias("studies"),
        F.avg("days").cast("double").alias("mean_days"),
        F.percentile(F.col("days"), F.lit(0.5)).cast("double").alias("median_days"),
    )


def stale_studies(docs: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    since = F.datediff(F.lit(as_of), F.col("update_date"))
    state = F.when(F.col("update_date").isNull(), "unknown").when(since > days, "stale")
    return (
        docs.select(
            "nct_id",
            F.col("update_date").alias("last_update_date"),
            since.cast("int").alias("days_since_update"),
            state.alias("state"),
        )
        .where(F.col("state").isNotNull())
    )


def imaging_text() -> Column:
    """Title, keywords and intervention names, untrimmed, joined with ' | '."""
    names = F.transform(J.array_at(DOC, S.INTERVENTIONS), lambda a: J.string_at(a, "$.name"))
    return F.concat_ws(
        " | ",
        J.string_at(DOC, S.TITLE),
        J.strings_of(J.array_at(DOC, S.KEYWORDS)),
        F.filter(names, lambda n: n.isNotNull()),
    )


def imaging_cohort(docs: DataFrame) -> DataFrame:
    flagged = docs.select("nct_id", imaging_text().alias("text")).select(
        "nct_id", *[c.alias(n) for n, c in modality_flags(F.col("text")).items()]
    )
    return flagged.where(F.col("pet_ct") | F.col("pet") | F.col("mri") | F.col("other"))


def imaging_usage(docs: DataFrame) -> DataFrame:
    flagged = docs.select(imaging_text().alias("text")).select(
        *[c.alias(n) for n, c in modality_flags(F.col("text")).items()]
    )
    counts = flagged.agg(
        F.count_if("pet_ct").alias("pet_ct"),
        F.count_if("pet").alias("pet"),
        F.count_if("mri").alias("mri"),
        F.count_if("other").alias("other"),
        F.count_if(F.col("pet_ct") | F.col("pet") | F.col("mri") | F.col("other")).alias("any"),
    )
    return counts.selectExpr(
        "stack(5, 'PET/CT', pet_ct, 'PET', pet, 'MRI', mri, 'OTHER', other, 'ANY', any) as (modality, studies)"
    ).select("modality", F.col("studies").cast("bigint"))


def trial_trends(docs: DataFrame) -> DataFrame:
    fields = S.silver_fields()
    rows = docs.select(F.year(fields["start_date"]).alias("start_year"), status().alias("overall_status")).where(
        F.col("start_year").isNotNull()
    )
    counts = rows.groupBy("start_year", "overall_status").agg(F.count(F.lit(1)).alias("studies"))
    previous = F.lag("studies").over(Window.partitionBy("overall_status").orderBy("start_year"))
    return counts.select(
        F.col("start_year").cast("int"), "overall_status", "studies", (F.col("studies") - previous).alias("change")
    )


def recruiting_by_country(docs: DataFrame, term: str = "lymphoma") -> DataFrame:
    hits = docs.where((status() == "RECRUITING") & matches_term(term))
    return (
        hits.select(F.explode(countries()).alias("country"))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("studies"))
    )


def condition_cooccurrence(docs: DataFrame) -> DataFrame:
    """Pairs of a study's distinct lower-cased conditions, counted over studies."""
    conds = F.array_sort(F.array_distinct(F.transform(conditions(), F.lower)))
    pairs = F.flatten(
        F.transform(
            conds,
            lambda a, i: F.transform(
                F.slice(conds, i + 2, J.length(conds)), lambda b: F.struct(a.alias("a"), b.alias("b"))
            ),
        )
    )
    return (
        docs.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a").alias("condition_a"), F.col("p.b").alias("condition_b"))
        .agg(F.count(F.lit(1)).alias("studies"))
    )


def results_reporting_rate(docs: DataFrame) -> DataFrame:
    fields = S.silver_fields()
    completed = docs.select(
        fields["overall_status"].alias("overall_status"),
        fields["lead_sponsor_class"].alias("lead_sponsor_class"),
        fields["has_results"].alias("has_results"),
    ).where(F.col("overall_status") == "COMPLETED")
    return completed.groupBy("lead_sponsor_class").agg(
        F.count(F.lit(1)).alias("completed"),
        F.count_if(F.coalesce(F.col("has_results"), F.lit(False))).alias("with_results"),
    ).withColumn("rate", (F.col("with_results") / F.col("completed")).cast("double"))


def sponsor_portfolio(docs: DataFrame) -> DataFrame:
    fields = S.silver_fields()
    rows = docs.select(
        fields["lead_sponsor_name"].alias("sponsor_name"),
        fields["overall_status"].alias("s"),
        fields["has_results"].alias("r"),
    ).where(F.col("sponsor_name").isNotNull())
    return rows.groupBy("sponsor_name").agg(
        F.count(F.lit(1)).alias("studies"),
        F.count_if(F.col("s").isin(ACTIVE_STATUSES)).alias("active"),
        F.count_if(F.col("s") == "COMPLETED").alias("completed"),
        F.count_if(F.col("s").isin(STOPPED_STATUSES)).alias("terminated"),
        F.count_if(F.coalesce(F.col("r"), F.lit(False))).alias("with_results"),
    )


def overdue_studies(docs: DataFrame, as_of: dt.date) -> DataFrame:
    fields = S.silver_fields()
    rows = docs.select(
        "nct_id",
        fields["overall_status"].alias("overall_status"),
        fields["completion_date"].alias("completion_date"),
    )
    overdue = rows.where(F.col("overall_status").isin(ACTIVE_STATUSES) & (F.col("completion_date") < F.lit(as_of)))
    return overdue.withColumn("days_overdue", F.datediff(F.lit(as_of), F.col("completion_date")).cast("int"))


def filter_condition(docs: DataFrame, term: str = "lymphoma") -> DataFrame:
    needle = F.lower(F.lit(term))
    matched = F.array_sort(F.array_distinct(F.filter(conditions(), lambda c: F.lower(c).contains(needle))))
    return docs.select("nct_id", matched.alias("matched_conditions")).where(J.length("matched_conditions") > 0)


def enrollment_by_phase(docs: DataFrame) -> DataFrame:
    """Enrollment per phase label: studies reporting it, total, mean and exact median."""
    fields = S.silver_fields()
    rows = docs.select(phase_label().alias("phase_label"), fields["enrollment"].alias("enrollment")).where(
        F.col("enrollment").isNotNull()
    )
    return rows.groupBy("phase_label").agg(
        F.count(F.lit(1)).alias("studies"),
        F.sum("enrollment").cast("bigint").alias("total_enrollment"),
        F.avg("enrollment").cast("double").alias("mean_enrollment"),
        F.percentile(F.col("enrollment"), F.lit(0.5)).cast("double").alias("median_enrollment"),
    )


def imaging_trends(docs: DataFrame) -> DataFrame:
    """Per start year: current studies, and how many mention each imaging modality."""
    fields = S.silver_fields()
    flagged = docs.select(F.year(fields["start_date"]).alias("start_year"), imaging_text().alias("text")).where(
        F.col("start_year").isNotNull()
    ).select("start_year", *[c.alias(n) for n, c in modality_flags(F.col("text")).items()])
    return flagged.groupBy(F.col("start_year").cast("int").alias("start_year")).agg(
        F.count(F.lit(1)).alias("studies"),
        F.count_if("pet_ct").alias("pet_ct"),
        F.count_if("pet").alias("pet"),
        F.count_if("mri").alias("mri"),
        F.count_if("other").alias("other"),
        F.count_if(F.col("pet_ct") | F.col("pet") | F.col("mri") | F.col("other")).alias("any_imaging"),
    )


def site_footprint(docs: DataFrame) -> DataFrame:
    """Per lead sponsor: current studies, sites listed across them and distinct countries."""
    rows = docs.select(
        lead_sponsor().alias("sponsor_name"),
        J.length(S.objects_of(J.array_at(DOC, S.LOCATIONS))).alias("sites"),
        countries().alias("countries"),
    ).where(F.col("sponsor_name").isNotNull())
    per_study = rows.groupBy("sponsor_name").agg(
        F.count(F.lit(1)).alias("studies"),
        F.sum(F.coalesce(F.col("sites"), F.lit(0))).cast("bigint").alias("sites"),
    )
    # Distinct countries from (sponsor, country) pairs: partial aggregation per pair before the count.
    pairs = rows.select("sponsor_name", F.explode("countries").alias("country")).distinct()
    reach = pairs.groupBy("sponsor_name").agg(F.count(F.lit(1)).alias("countries"))
    return per_study.join(reach, "sponsor_name", "left").select(
        "sponsor_name", "studies", "sites", F.coalesce(F.col("countries"), F.lit(0)).cast("bigint").alias("countries")
    )


def sponsor_class_trends(docs: DataFrame) -> DataFrame:
    """Current studies per start year and lead sponsor class, with the change from the nearest earlier year."""
    fields = S.silver_fields()
    rows = docs.select(
        F.year(fields["start_date"]).alias("start_year"), fields["lead_sponsor_class"].alias("lead_sponsor_class")
    ).where(F.col("start_year").isNotNull())
    counts = rows.groupBy("start_year", "lead_sponsor_class").agg(F.count(F.lit(1)).alias("studies"))
    previous = F.lag("studies").over(Window.partitionBy("lead_sponsor_class").orderBy("start_year"))
    return counts.select(
        F.col("start_year").cast("int"), "lead_sponsor_class", "studies", (F.col("studies") - previous).alias("change")
    )


def dashboard_cube(docs: DataFrame) -> DataFrame:
    """Current studies for every combination of start year, status, phase label and country, with 'all' for any value.

    A study adds one row to each combination it belongs to, so plain counts
    are distinct studies; they are added up before the shuffle. A missing
    value is null and a value like others.
    """
    found = countries()
    year = F.date_format(parse_date(J.string_at(DOC, S.START)), "yyyy")
    rows = docs.select(
        year.alias("start_year"),
        clean_code(J.string_at(DOC, S.STATUS)).alias("overall_status"),
        phase_label().alias("phase_label"),
        F.explode(F.array_append(F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(None).cast("string"))), F.lit("all"))).alias("country"),
    )
    dimensions = ["start_year", "overall_status", "phase_label"]
    for name in dimensions:
        rows = rows.withColumn(name, F.explode(F.array(F.col(name), F.lit("all"))))
    return rows.groupBy(*dimensions, "country").agg(F.count(F.lit(1)).alias("studies"))

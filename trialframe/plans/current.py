"""Jobs over the raw snapshot table: current rows, cleaned tables and analytics.

Each function reads ``raw_studies`` from ``folder`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trialframe.operators import approx as A
from trialframe.operators import gold as G
from trialframe.operators import names as NM
from trialframe.operators import network as NW
from trialframe.operators import quality as Q
from trialframe.operators import risk as RK
from trialframe.operators import search as SE
from trialframe.operators import silver as S
from trialframe.operators import snapshots as H
from trialframe.session import prepare, work_dir
from trialframe.sources.tables import raw_studies, search_terms

AS_OF_DATE = dt.date(2026, 12, 1)


# protocolSection modules, as the jobs below name the parts of a study they read.
IDENT = "identificationModule"
STATUS = "statusModule"
SPONSORS = "sponsorCollaboratorsModule"
CONDS = "conditionsModule"
DESIGN = "designModule"
ARMS = "armsInterventionsModule"
SITES = "contactsLocationsModule"
TEXTS = "descriptionModule"
SILVER_MODULES = [IDENT, STATUS, SPONSORS, DESIGN]
ALL_MODULES = [IDENT, STATUS, SPONSORS, CONDS, DESIGN, ARMS, SITES]


def _docs(spark: SparkSession, folder: str, *modules: str, results: bool = False) -> DataFrame:
    """Current study documents, each pruned to ``modules`` (and hasResults) before the shuffle."""
    prepare(spark)
    return H.current_documents(raw_studies(spark, folder), list(modules), ["hasResults"] if results else [])


def current_studies(spark: SparkSession, folder: str) -> DataFrame:
    """The current snapshot of every study: newest parsed update date, then newest run, then largest record id.
    """
    prepare(spark)
    return H.current_studies(raw_studies(spark, folder))


def silver_studies(spark: SparkSession, folder: str) -> DataFrame:
    """One typed, cleaned row per current study (title, status, type, dates with precision, sponsor, enrollment,
    results flag).
    """
    return S.silver_studies(_docs(spark, folder, *SILVER_MODULES, results=True))


def study_phases(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed phase of each current study, with its position in the source array."""
    return S.study_phases(_docs(spark, folder, DESIGN))


def study_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed condition of each current study."""
    return S.study_conditions(_docs(spark, folder, CONDS))


def study_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed keyword of each current study."""
    return S.study_keywords(_docs(spark, folder, CONDS))


def study_interventions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed intervention (type upper-cased, name trimmed) of each current study."""
    return S.study_interventions(_docs(spark, folder, ARMS))


def study_locations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed site (facility, city, country) of each current study."""
    return S.study_locations(_docs(spark, folder, SITES))


def study_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """The lead sponsor (ordinal 0) and every collaborator of each current study."""
    return S.study_sponsors(_docs(spark, folder, SPONSORS))


def recruiting_count(spark: SparkSession, folder: str, term: str = "lymphoma") -> DataFrame:
    """How many current studies with a condition matching ``term`` are recruiting."""
    return G.recruiting_count(_docs(spark, folder, STATUS, CONDS), term)


def phase_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Current studies per phase label (distinct phases joined by '/', or NOT_REPORTED) and their share."""
    return G.phase_distribution(_docs(spark, folder, DESIGN))


def active_by_country(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` countries hosting the most active current studies, counting studies, not sites."""
    return G.active_by_country(_docs(spark, folder, STATUS, SITES), k)


def top_sponsors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` lead sponsors of the most current studies."""
    return G.top_sponsors(_docs(spark, folder, SPONSORS), k)


def intervention_types(spark: SparkSession, folder: str) -> DataFrame:
    """Current studies per intervention type, each study counted once per type."""
    return G.intervention_types(_docs(spark, folder, ARMS))


def trial_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and exact quartiles of start-to-completion days of current studies."""
    return G.trial_duration(_docs(spark, folder, STATUS))


def duration_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and exact median of study duration per phase label."""
    return G.duration_by_phase(_docs(spark, folder, STATUS, DESIGN))


def stale_studies(spark: SparkSession, folder: str, as_of: dt.date = AS_OF_DATE, days: int = 365) -> DataFrame:
    """Current studies not updated for more than ``days`` before ``as_of``, and those with no update date."""
    return G.stale_studies(_docs(spark, folder), as_of, days)


def imaging_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Current studies mentioning PET/CT, PET, MRI, other imaging, and any of them."""
    return G.imaging_usage(_docs(spark, folder, IDENT, CONDS, ARMS))


def imaging_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The current studies mentioning any imaging modality, with a flag per modality."""
    return G.imaging_cohort(_docs(spark, folder, IDENT, CONDS, ARMS))


def trial_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Current studies per start year and status, with the change from the nearest earlier year."""
    return G.trial_trends(_docs(spark, folder, STATUS))


def recruiting_by_country(spark: SparkSession, folder: str, term: str = "lymphoma") -> DataFrame:
    """Recruiting current studies matching ``term`` per country of their sites."""
    return G.recruiting_by_country(_docs(spark, folder, STATUS, CONDS, SITES), term)


def condition_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of conditions listed together in current studies, with how many studies list both."""
    return G.condition_cooccurrence(_docs(spark, folder, CONDS))


def results_reporting_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of completed current studies reporting results, per lead sponsor class."""
    return G.results_reporting_rate(_docs(spark, folder, STATUS, SPONSORS, results=True))


def sponsor_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Per lead sponsor: its current studies by broad status and with results."""
    return G.sponsor_portfolio(_docs(spark, folder, STATUS, SPONSORS, results=True))


def overdue_studies(spark: SparkSession, folder: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Active current studies whose completion date has passed by ``as_of``."""
    return G.overdue_studies(_docs(spark, folder, STATUS), as_of)


def filter_condition(spark: SparkSession, folder: str, term: str = "lymphoma") -> DataFrame:
    """Current studies listing a condition that matches ``term``, with the matching conditions."""
    return G.filter_condition(_docs(spark, folder, CONDS), term)


def studies_as_of(spark: SparkSession, folder: str, as_of_run: str = "20250102T040000Z") -> DataFrame:
    """The current-studies table as it stood right after run ``as_of_run``."""
    prepare(spark)
    return H.studies_as_of(raw_studies(spark, folder), as_of_run)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per data-quality rule over the cleaned study tables, every rule reported."""
    return Q.quality_report(_docs(spark, folder, *ALL_MODULES, results=True))


def approx_country_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct studies ever listing a site in each country, over every stored snapshot."""
    prepare(spark)
    return A.approx_country_reach(raw_studies(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of study duration, from a fixed-size quantile summary."""
    return A.approx_duration_quantiles(_docs(spark, folder, STATUS))


def approx_top_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """Lead sponsors holding about 1% or more of current studies, from a frequent-items sketch."""
    return A.approx_top_sponsors(_docs(spark, folder, SPONSORS))


def sponsor_collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Sponsor networks: connected components of lead-sponsor/collaborator links."""
    return NW.sponsor_collaboration_components(_docs(spark, folder, SPONSORS))


def sponsor_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants of sponsor and site names resolved into canonical organisations."""
    return NM.sponsor_name_clusters(_docs(spark, folder, SPONSORS, SITES))


def termination_risk_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit, save and apply the termination-risk model; scores every current study."""
    docs = _docs(spark, folder, STATUS, SPONSORS, CONDS, DESIGN, ARMS, SITES)
    return RK.termination_risk(docs, model_path or f"{work_dir(spark, 'risk')}/model")


def enrollment_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment of current studies per phase label: studies reporting it, total, mean, exact median."""
    return G.enrollment_by_phase(_docs(spark, folder, DESIGN))


def imaging_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per start year: current studies and how many mention each imaging modality."""
    return G.imaging_trends(_docs(spark, folder, IDENT, STATUS, CONDS, ARMS))


def site_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Per lead sponsor: current studies, sites listed across them and distinct countries."""
    return G.site_footprint(_docs(spark, folder, SPONSORS, SITES))


def sponsor_class_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Current studies per start year and lead sponsor class, with the change from the nearest earlier year.
    """
    return G.sponsor_class_trends(_docs(spark, folder, STATUS, SPONSORS))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The table behind a filterable dashboard: current studies per start year, status, phase and country, totals included."""
    path = work_dir(spark, "dashboard")
    G.dashboard_cube(_docs(spark, folder, STATUS, DESIGN, SITES)).write.parquet(path)
    return spark.read.parquet(path)


def search_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Every current study that matches an active search term, with a relevance score."""
    terms = SE.term_words(search_terms(spark, folder).where("active"))
    words = [row["word"] for row in terms.select("word").distinct().collect()]
    path = work_dir(spark, "search")
    SE.word_counts(_docs(spark, folder, IDENT, CONDS, ARMS, TEXTS), words).write.parquet(path)
    return SE.search_studies(spark.read.parquet(path), terms)

"""Analytic questions: counting rules, ranking and exact statistics against brute force."""

import datetime as dt

import numpy as np

from tests.conftest import raw_df, snapshot, study
from trialframe.operators import gold as G
from trialframe.operators import snapshots as H
from trialframe.plans import current
from trialframe.sources.tables import raw_studies


def docs_of(spark, docs):
    return H.current_documents(raw_df(spark, [snapshot(i + 1, f"NCT{i:08d}", d, "r1", "2024-01-01") for i, d in enumerate(docs)]))


def trial(status=None, conditions=None, phases=None, countries=None, types=None, start=None, completion=None, title=None, keywords=None, names=None, sponsor=None):
    modules = {"statusModule": {"overallStatus": status}}
    if start:
        modules["statusModule"]["startDateStruct"] = {"date": start}
    if completion:
        modules["statusModule"]["completionDateStruct"] = {"date": completion}
    if conditions is not None or keywords is not None:
        modules["conditionsModule"] = {"conditions": conditions, "keywords": keywords}
    if phases is not None:
        modules["designModule"] = {"phases": phases}
    if countries is not None:
        modules["contactsLocationsModule"] = {"locations": [{"country": c} for c in countries]}
    if types is not None or names is not None:
        arms = [{"type": t} for t in (types or [])] + [{"name": n} for n in (names or [])]
        modules["armsInterventionsModule"] = {"interventions": arms}
    if sponsor is not None:
        modules["sponsorCollaboratorsModule"] = {"leadSponsor": {"name": sponsor}}
    doc = study(None, **modules)
    if title:
        doc["protocolSection"]["identificationModule"]["briefTitle"] = title
    return doc


def test_recruiting_count_matches_case_insensitively_once_per_study(spark):
    docs = docs_of(
        spark,
        [
            trial("RECRUITING", ["Non-Hodgkin Lymphoma", "lymphoma, t-cell"]),
            trial("recruiting ", ["LYMPHOMA"]),
            trial("COMPLETED", ["Lymphoma"]),
            trial("RECRUITING", ["Leukemia"]),
        ],
    )
    assert G.recruiting_count(docs, "LymPhoma").first()["recruiting_studies"] == 2


def test_phase_labels(spark):
    docs = docs_of(spark, [trial(phases=["PHASE2", "PHASE1"]), trial(phases=["PHASE1", "PHASE2", "PHASE1"]), trial(phases=[]), trial()])
    got = {r["phase_label"]: (r["studies"], r["share"]) for r in G.phase_distribution(docs).collect()}
    assert got == {"PHASE1/PHASE2": (2, 0.5), "NOT_REPORTED": (2, 0.5)}


def test_countries_count_studies_not_sites(spark):
    docs = docs_of(
        spark,
        [
            trial("RECRUITING", countries=["France", " FRANCE", "Spain"]),
            trial("ACTIVE_NOT_RECRUITING", countries=["France"]),
            trial("COMPLETED", countries=["Italy"]),
            trial("RECRUITING", countries=["", None]),
        ],
    )
    assert [(r["rank"], r["country"], r["active_studies"]) for r in G.active_by_country(docs, 10).collect()] == [
        (1, "FRANCE", 2),
        (2, "SPAIN", 1),
    ]


def test_top_sponsors_ties_by_binary_name(spark):
    docs = docs_of(spark, [trial(sponsor=n) for n in ["b", "B", "a", "a", " ", None]])
    assert [(r["rank"], r["sponsor_name"], r["studies"]) for r in G.top_sponsors(docs, 2).collect()] == [(1, "a", 2), (2, "B", 1)]


def test_intervention_types_distinct_per_study(spark):
    docs = docs_of(spark, [trial(types=["drug", "Drug ", "DRUG", "DEVICE"]), trial(types=["device", " "])])
    assert {r["intervention_type"]: r["studies"] for r in G.intervention_types(docs).collect()} == {"DRUG": 1, "DEVICE": 2}


def test_imaging_patterns(spark):
    docs = docs_of(
        spark,
        [
            trial(title="FDG PET/CT staging"),
            trial(title="pet therapy", keywords=["petition", "competitive"]),
            trial(keywords=["PET-CT", "MRI"]),
            trial(names=["Whole-body magnetic resonance scan"]),
            trial(title="Positron Emission Tomography and CT"),
            trial(keywords=["ultrasound"], names=["SPECT"]),
        ],
    )
    flags = {r["nct_id"]: (r["pet_ct"], r["pet"], r["mri"], r["other"]) for r in G.imaging_cohort(docs).collect()}
    assert flags == {
        "NCT00000000": (True, False, False, False),
        "NCT00000002": (True, False, True, False),
        "NCT00000003": (False, False, True, False),
        "NCT00000004": (False, True, False, True),
        "NCT00000005": (False, False, False, True),
    }
    usage = {r["modality"]: r["studies"] for r in G.imaging_usage(docs).collect()}
    assert usage == {"PET/CT": 2, "PET": 1, "MRI": 2, "OTHER": 2, "ANY": 5}


def test_trial_duration_against_numpy(spark, sf001):
    docs = H.current_documents(raw_studies(spark, sf001))
    days = [r["d"] for r in docs.select(G.duration_days().alias("d")).collect() if r["d"] is not None]
    row = G.trial_duration(docs).first()
    assert row["studies"] == len(days)
    assert abs(row["mean_days"] - np.mean(days)) < 1e-6
    for column, p in [("p25_days", 25), ("median_days", 50), ("p75_days", 75)]:
        assert abs(row[column] - np.percentile(days, p)) < 1e-9


def test_trial_duration_with_no_qualifying_study(spark):
    docs = docs_of(spark, [trial(start="2024-05-01", completion="2024-01-01"), trial()])
    row = G.trial_duration(docs).first()
    assert row["studies"] == 0 and row["mean_days"] is None and row["median_days"] is None


def test_trial_trends_change_uses_nearest_earlier_year(spark):
    docs = docs_of(
        spark,
        [trial("COMPLETED", start="2019"), trial("COMPLETED", start="2019-05"), trial("COMPLETED", start="2022-01-01"), trial(None, start="2022")],
    )
    got = {(r["start_year"], r["overall_status"]): (r["studies"], r["change"]) for r in G.trial_trends(docs).collect()}
    assert got == {(2019, "COMPLETED"): (2, None), (2022, "COMPLETED"): (1, -1), (2022, None): (1, None)}


def test_condition_pairs_against_brute_force(spark, sf001):
    from itertools import combinations

    docs = H.current_documents(raw_studies(spark, sf001))
    per_study = [
        sorted({c.lower() for c in r["c"]}) for r in docs.select(G.conditions().alias("c")).collect() if r["c"]
    ]
    expected = {}
    for conds in per_study:
        for a, b in combinations(conds, 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    got = {(r["condition_a"], r["condition_b"]): r["studies"] for r in G.condition_cooccurrence(docs).collect()}
    assert got == expected


def test_stale_and_overdue(spark):
    docs = H.current_documents(
        raw_df(
            spark,
            [
                snapshot(1, "A", trial("RECRUITING", completion="2026-11-30"), "r1", "2025-11-30"),
                snapshot(2, "B", trial("COMPLETED", completion="2020"), "r1", None),
                snapshot(3, "C", trial("RECRUITING", completion="2026-12-01"), "r1", "2025-12-01"),
            ],
        )
    )
    stale = {r["nct_id"]: (r["days_since_update"], r["state"]) for r in G.stale_studies(docs, dt.date(2026, 12, 1)).collect()}
    assert stale == {"A": (366, "stale"), "B": (None, "unknown")}
    overdue = [(r["nct_id"], r["days_overdue"]) for r in G.overdue_studies(docs, dt.date(2026, 12, 1)).collect()]
    assert overdue == [("A", 1)]


def test_flagship_runs_end_to_end(spark, data_root):
    row = current.recruiting_count(spark, f"{data_root}/sf0.001").first()
    assert row["term"] == "lymphoma" and row["recruiting_studies"] >= 0

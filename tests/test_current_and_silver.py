"""Current-row rule, cleaned fields and child tables on small made-up snapshots."""

import datetime as dt

from tests.conftest import raw_df, snapshot, study
from trialframe.operators import silver as S
from trialframe.operators import snapshots as H


def test_current_rule_prefers_newest_update_then_run_then_record(spark):
    rows = [
        snapshot(1, "A", {}, "20240101T000000Z", "2024-05-01"),
        snapshot(2, "A", {}, "20250101T000000Z", "2023-01-01"),  # late, older copy
        snapshot(3, "B", {}, "20240101T000000Z", None),
        snapshot(4, "B", {}, "20230101T000000Z", "2020"),
        snapshot(5, "C", {}, "20240101T000000Z", "2024-02-30"),  # impossible date counts as unknown
        snapshot(6, "C", {}, "20250101T000000Z", None),
        snapshot(7, "D", {}, "20240101T000000Z", "2024-03"),
        snapshot(8, "D", {}, "20240101T000000Z", " 2024-03-01 "),
        snapshot(9, "d", {}, "20240101T000000Z", "2024-03-01"),
    ]
    got = {r["nct_id"]: r for r in H.current_studies(raw_df(spark, rows)).collect()}
    assert got["A"]["record_id"] == 1
    assert got["B"]["record_id"] == 4 and got["B"]["update_date"] == dt.date(2020, 1, 1)
    assert got["C"]["record_id"] == 6 and got["C"]["update_date"] is None
    assert got["D"]["record_id"] == 8  # same date, same run: larger record id
    assert got["d"]["record_id"] == 9  # ids compare exactly


def test_silver_fields(spark):
    doc = study(
        "NCT00000001",
        identificationModule={"nctId": "NCT00000001", "briefTitle": "  A title \t"},
        statusModule={
            "overallStatus": " recruiting ",
            "statusVerifiedDate": "2024-02",
            "startDateStruct": {"date": "2022-03", "type": "ACTUAL"},
            "primaryCompletionDateStruct": {"date": "2020-02-30"},
            "completionDateStruct": {"date": "2025"},
        },
        sponsorCollaboratorsModule={"leadSponsor": {"name": " ", "class": "other"}},
        designModule={"studyType": 5, "enrollmentInfo": {"count": 130}},
    )
    doc["hasResults"] = "false"
    bare = {"protocolSection": {"statusModule": None, "designModule": {"enrollmentInfo": {"count": "12"}}}, "hasResults": True}
    rows = [snapshot(1, "NCT00000001", doc, "r1", "2024-02-14"), snapshot(2, "NCT00000002", bare, "r1")]
    silver = {r["nct_id"]: r for r in S.silver_studies(H.current_documents(raw_df(spark, rows))).collect()}
    one = silver["NCT00000001"]
    assert (one["brief_title"], one["overall_status"], one["study_type"]) == ("A title", "RECRUITING", None)
    assert (one["start_date"], one["start_precision"]) == (dt.date(2022, 3, 1), "month")
    assert one["primary_completion_date"] is None
    assert (one["completion_date"], one["completion_precision"]) == (dt.date(2025, 1, 1), "year")
    assert one["verified_date"] == dt.date(2024, 2, 1)
    assert one["last_update_date"] == dt.date(2024, 2, 14)
    assert (one["lead_sponsor_name"], one["lead_sponsor_class"]) == (None, "OTHER")
    assert one["enrollment"] == 130 and one["has_results"] is None
    two = silver["NCT00000002"]
    assert two["overall_status"] is None and two["enrollment"] is None and two["has_results"] is True
    assert two["start_precision"] is None


def test_child_tables_keep_source_positions(spark):
    doc = study(
        "N1",
        designModule={"phases": ["phase2", " ", 7, "PHASE1", "PHASE2"]},
        conditionsModule={"conditions": ["Lymphoma  ", None, "LYMPHOMA"], "keywords": None},
        armsInterventionsModule={"interventions": [{"type": "drug", "name": " A "}, "oops", {"type": "Drug "}]},
        contactsLocationsModule={"locations": [{"facility": "S", "city": "C", "country": " France"}, {}]},
        sponsorCollaboratorsModule={"leadSponsor": {"name": "L"}, "collaborators": [{"name": "X", "class": "nih"}, 3, {"name": "X"}]},
    )
    docs = H.current_documents(raw_df(spark, [snapshot(1, "N1", doc, "r1")]))
    assert [(r["ordinal"], r["phase"]) for r in S.study_phases(docs).orderBy("ordinal").collect()] == [
        (1, "PHASE2"),
        (4, "PHASE1"),
        (5, "PHASE2"),
    ]
    assert [(r["ordinal"], r["condition"]) for r in S.study_conditions(docs).orderBy("ordinal").collect()] == [
        (1, "Lymphoma"),
        (3, "LYMPHOMA"),
    ]
    assert S.study_keywords(docs).count() == 0
    assert [(r["ordinal"], r["intervention_type"], r["intervention_name"]) for r in S.study_interventions(docs).orderBy("ordinal").collect()] == [
        (1, "DRUG", "A"),
        (3, "DRUG", None),
    ]
    assert [(r["ordinal"], r["country"]) for r in S.study_locations(docs).orderBy("ordinal").collect()] == [
        (1, "France"),
        (2, None),
    ]
    sponsors = [(r["role"], r["ordinal"], r["sponsor_name"], r["sponsor_class"]) for r in S.study_sponsors(docs).orderBy("role", "ordinal").collect()]
    assert sponsors == [("collaborator", 1, "X", "NIH"), ("collaborator", 3, "X", None), ("lead", 0, "L", None)]


def test_studies_as_of_ignores_later_runs(spark):
    rows = [
        snapshot(1, "A", {}, "20240101T000000Z", "2024-01-01"),
        snapshot(2, "A", {}, "20250201T000000Z", "2025-01-01"),
        snapshot(3, "B", {}, "20250301T000000Z", "2025-01-01"),
    ]
    raw = raw_df(spark, rows)
    got = {r["nct_id"]: r["record_id"] for r in H.studies_as_of(raw, "20250102T040000Z").collect()}
    assert got == {"A": 1}
    everything = {r["nct_id"]: r["record_id"] for r in H.studies_as_of(raw, "99999999T999999Z").collect()}
    assert everything == {r["nct_id"]: r["record_id"] for r in H.current_studies(raw).collect()}

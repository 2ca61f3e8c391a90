"""Page validation, unnesting and per-study projections on small made-up pages."""

import json

from pyspark.sql import functions as F

from tests.conftest import page, pages_df, study
from trialframe.functions.dates import date_precision, parse_date
from trialframe.operators import landing as L
from trialframe.operators import profiling as N
from trialframe.operators import projections as R
from trialframe.sources import pages as P


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_quarantine_reasons_in_order(spark):
    rows = [
        page("p1", {"studies": [study("NCT00000001")]}),
        page("p2", '{"message": "Too many requests"}', status=429),
        page("p3", '{"studies": [ {"protocolSection": '),  # truncated on purpose
        page("p4", "[1, 2]"),
        page("p5", {"studies": {"not": "an array"}}),
        page("p6", {"studies": None}),
        page("p7", {"nextPageToken": "x"}),
        page("p8", "<html><body>Bad gateway</body></html>", status=502),
        page("p9", "<html>not json</html>"),
    ]
    reasons = by_key(P.page_quarantine(pages_df(spark, rows)).collect(), "page_id")
    assert {k: v["reason"] for k, v in reasons.items()} == {
        "p2": "http_error",
        "p3": "invalid_json",
        "p4": "not_object",
        "p5": "bad_studies",
        "p8": "http_error",
        "p9": "invalid_json",
    }


def test_scan_pages_counts(spark):
    rows = [
        page("a", {"studies": [{}, {}, {}]}),
        page("a", {"studies": [{}, {}, {}]}),  # the same page landed twice
        page("b", {"Studies": [{}]}),
        page("c", '"just a string"'),
        page("d", "{broken"),
        page("e", {"studies": 5}),
    ]
    got = by_key(P.scan_pages(pages_df(spark, rows)).collect(), "page_id")
    assert len(got) == 5
    assert (got["a"]["parsed"], got["a"]["is_object"], got["a"]["studies"]) == (True, True, 3)
    assert got["b"]["studies"] == 0  # keys match exactly
    assert (got["c"]["parsed"], got["c"]["is_object"], got["c"]["studies"]) == (True, False, None)
    assert (got["d"]["parsed"], got["d"]["is_object"], got["d"]["studies"]) == (False, False, None)
    assert got["e"]["studies"] == 0


def test_unnest_positions_copies_and_payloads(spark):
    doc = study("NCT00000001", designModule={"phases": ["PHASE1"], "extraField": 7})
    doc["protocolSection"]["identificationModule"]["briefTitle"] = "Étude hôpital"
    rows = [
        page("p1", {"studies": [doc, {}, study("NCT00000002")]}),
        page("p1", {"studies": [doc, {}, study("NCT00000002")]}),
        page("p2", {"studies": []}),
        page("p3", {"studies": None}),
        page("p4", {"other": 1}),
    ]
    got = P.unnest_studies(pages_df(spark, rows)).orderBy("page_id", "position").collect()
    assert [(r["page_id"], r["position"]) for r in got] == [("p1", 1), ("p1", 2), ("p1", 3)]
    assert json.loads(got[0]["payload"]) == doc  # unknown fields and non-ASCII text kept
    assert "Étude hôpital" in got[0]["payload"]
    assert json.loads(got[1]["payload"]) == {}


def test_repeated_key_last_value_wins(spark):
    body = '{"studies": [{"protocolSection": {"identificationModule": {"nctId": "NCT1", "nctId": "NCT2"}}}]}'
    got = L.study_keys(pages_df(spark, [page("p1", body)])).collect()
    assert got[0]["nct_id"] == "NCT2"


def test_require_id_rules(spark):
    studies = [
        study("NCT00000001"),
        study(""),
        study(" "),
        {"protocolSection": {"identificationModule": {"nctId": 12345678}}},
        {"protocolSection": {"identificationModule": {"nctId": None}}},
        {},
        {"protocolSection": {"identificationModule": None}},
    ]
    got = L.require_id(L.study_keys(pages_df(spark, [page("p1", {"studies": studies})]))).orderBy("position").collect()
    assert [(r["nct_id"], r["kept"]) for r in got] == [
        ("NCT00000001", True),
        ("", False),
        (" ", True),
        (None, False),
        (None, False),
        (None, False),
        (None, False),
    ]


def test_profile_and_first_elements(spark):
    doc = study(
        "NCT00000001",
        statusModule={"overallStatus": "RECRUITING", "startDateStruct": {"date": "2022-03", "type": "ACTUAL"}},
        designModule={"studyType": "INTERVENTIONAL", "phases": ["PHASE2", 3, "PHASE1"]},
        sponsorCollaboratorsModule={"leadSponsor": {"name": "Hôpital Exemple", "class": "OTHER"}, "collaborators": None},
        conditionsModule={"conditions": ["Lymphoma", "Lymphoma"], "keywords": "not a list"},
        armsInterventionsModule={"interventions": [{"type": "DRUG", "name": "A"}, {"type": "DEVICE"}]},
        contactsLocationsModule={"locations": []},
    )
    bare = study("NCT00000002")
    pages = pages_df(spark, [page("p1", {"studies": [doc, bare]})])
    profile = by_key(R.study_profile(pages).collect(), "position")
    assert profile[1]["phases"] == ["PHASE2", "PHASE1"]
    assert (profile[1]["n_collaborators"], profile[1]["n_conditions"], profile[1]["n_keywords"]) == (0, 2, 0)
    assert (profile[1]["n_interventions"], profile[1]["n_locations"]) == (2, 0)
    assert profile[1]["has_results"] is None
    assert profile[2]["phases"] == [] and profile[2]["overall_status"] is None
    first = by_key(R.first_intervention(pages).collect(), "position")
    assert (first[1]["intervention_type"], first[1]["intervention_name"]) == ("DRUG", "A")
    assert first[2]["intervention_type"] is None
    loc = by_key(R.first_location(pages).collect(), "position")
    assert loc[1]["country"] is None
    design = by_key(R.study_design(pages).collect(), "position")
    assert json.loads(design[1]["design_json"]) == {"studyType": "INTERVENTIONAL", "phases": ["PHASE2", 3, "PHASE1"]}
    assert design[2]["design_json"] == "{}"
    modules = by_key(R.study_modules(pages).collect(), "position")
    assert modules[2]["status_json"] == "{}"
    assert json.loads(modules[1]["sponsor_json"])["collaborators"] is None


def test_first_and_limit(spark):
    rows = [page("p1", {"studies": [study(f"NCT0000000{i}") for i in range(1, 8)]}), page("p2", {"studies": []})]
    pages = pages_df(spark, rows)
    assert [(r["page_id"], r["nct_id"]) for r in R.first_study(pages).collect()] == [("p1", "NCT00000001")]
    assert sorted(r["position"] for r in R.limit_studies(pages, 5).collect()) == [1, 2, 3, 4, 5]


def test_module_availability_and_envelope(spark):
    studies = [
        study("NCT1", statusModule={"overallStatus": "X"}, designModule={}),
        {"protocolSection": {"statusModule": None, "designModule": "text"}},
        {},
    ]
    pages = pages_df(spark, [page("p1", {"studies": studies, "nextPageToken": "t", "totalCount": 3})])
    avail = by_key(N.module_availability(pages).collect(), "module")
    assert len(avail) == 7
    assert (avail["statusModule"]["available"], avail["statusModule"]["unavailable"]) == (1, 2)
    assert (avail["designModule"]["available"], avail["designModule"]["unavailable"]) == (0, 3)
    assert avail["identificationModule"]["available"] == 1
    envelope = by_key(N.describe_envelope(pages).collect(), "key", "kind")
    assert envelope[("studies", "array")]["min_size"] == 3
    assert envelope[("totalCount", "integer")]["pages"] == 1
    assert envelope[("nextPageToken", "string")]["max_size"] is None
    described = by_key(N.describe_study(pages).collect(), "level", "key", "kind")
    assert described[("study", "protocolSection", "object")]["studies"] == 2
    assert described[("module", "statusModule", "null")]["studies"] == 1
    assert described[("module", "designModule", "string")]["studies"] == 1
    fields = by_key(N.describe_module_fields(pages).collect(), "module", "field", "kind")
    assert fields[("statusModule", "overallStatus", "string")]["studies"] == 1


def test_count_studies_ignores_rejected_pages(spark):
    rows = [
        page("p1", {"studies": [{}, {}]}),
        page("p2", {"studies": [{}]}, run_id="r2"),
        page("p3", "oops", run_id="r2"),
        page("p4", "{}", run_id="r3", status=500),
    ]
    got = by_key(R.count_studies(pages_df(spark, rows)).collect(), "run_id")
    assert set(got) == {"20261005T040007Z", "r2"}
    assert (got["r2"]["pages"], got["r2"]["studies"]) == (1, 1)


def test_page_ids_stay_text(spark):
    rows = [page("000123", {"studies": [{}]})]
    got = P.scan_pages(pages_df(spark, rows)).select(F.col("page_id")).first()[0]
    assert got == "000123"


def test_profiles_read_the_last_of_a_repeated_key(spark):
    body = '{"studies": [{"hasResults": null, "hasResults": true, "protocolSection": {}}]}'
    rows = N.describe_study(pages_df(spark, [page("p1", body)])).collect()
    got = {(r["level"], r["key"], r["kind"]): r["studies"] for r in rows}
    assert got == {("study", "hasResults", "boolean"): 1, ("study", "protocolSection", "object"): 1}


def test_counts_of_absent_arrays_are_zero_whatever_the_sql_mode(spark):
    pages = pages_df(spark, [page("p1", {"studies": [study("NCT1")]})])
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ["true", "false"]:
            spark.conf.set("spark.sql.ansi.enabled", mode)
            row = R.child_counts(pages).first()
            assert (row["n_collaborators"], row["n_conditions"], row["n_locations"]) == (0, 0, 0)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_text_after_the_json_value_is_rejected(spark):
    good = '{"studies": [{"protocolSection": {"identificationModule": {"nctId": "NCT1"}}}]}'
    bodies = {"ok": good, "cut": good + " <html>cut", "two": good + good, "bracket": good + "]", "comma": good + ",1"}
    pages = pages_df(spark, [page(name, body) for name, body in bodies.items()])
    rejected = {r["page_id"]: r["reason"] for r in P.page_quarantine(pages).collect()}
    assert rejected == {name: "invalid_json" for name in bodies if name != "ok"}
    assert [r["page_id"] for r in P.unnest_studies(pages).collect()] == ["ok"]


def test_each_body_is_parsed_once(spark):
    """Parsing is most of the work on a page, so no filter may repeat it."""
    keys = L.study_keys(pages_df(spark, [page("p1", {"studies": [study("NCT1")]})]).repartition(2))
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_dates_of_all_shapes(spark):
    texts = [" 2020-02-29\t", "2019-02-29", "2020-13", "2020-07", "1999", "0000", "0000-01-01", "2020-1-1", "2020-01-01T00", "+2020", "", None]
    rows = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "n int, text string")
    got = rows.select("n", parse_date(F.col("text")).cast("string"), date_precision(F.col("text"))).orderBy("n").collect()
    dates = [("2020-02-29", "day"), (None, None), (None, None), ("2020-07-01", "month"), ("1999-01-01", "year")]
    assert [tuple(row)[1:] for row in got] == dates + [(None, None)] * 7

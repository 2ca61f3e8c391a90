"""Coverage of fetches against plain Python, histories on odd rows, and replies that break off."""

import datetime as dt
import json
from collections import defaultdict

from tests.conftest import page, pages_df, raw_df, snapshot, study
from trialframe.operators import coverage as V
from trialframe.operators import timeline as T
from trialframe.operators.profiling import describe_envelope
from trialframe.plans import landing
from trialframe.sources.registry_api import fetch_registry_pages
from trialframe.sources.tables import SEARCH_TERMS_SCHEMA, raw_pages, search_terms


def _fetched(rows):
    """{(run, term): {url: [(ends the list, ids) of each usable page]}} from collected page rows."""
    found = defaultdict(lambda: defaultdict(list))
    for row in {r["page_id"]: r for r in rows}.values():
        requests = found[row["run_id"], row["term"]]
        requests[row["request_url"]]
        try:
            doc = json.loads(row["body"]) if row["http_status"] == 200 else None
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("studies") or [], list):
            ids = set()
            for entry in doc.get("studies") or []:
                ident = ((entry.get("protocolSection") or {}).get("identificationModule") or {}).get("nctId")
                ids |= {ident} if isinstance(ident, str) and ident else set()
            requests[row["request_url"]].append((not doc.get("nextPageToken"), ids))
    return found


def _ids(requests):
    return {i for pages in requests.values() for _, ids in pages for i in ids}


def test_fetch_coverage_and_delisted_studies(spark, sf001):
    fetched = _fetched(raw_pages(spark, sf001).collect())
    active = {r["term"] for r in search_terms(spark, sf001).where("active").collect()}
    expected, listed, complete = set(), defaultdict(dict), defaultdict(list)
    for run in sorted({run for run, _ in fetched}):
        for term in active | {t for r, t in fetched if r == run}:
            requests = fetched.get((run, term), {})
            others = set().union(*(_ids(q) for (r, t), q in fetched.items() if r == run and t != term))
            ends, open_requests = any(end for p in requests.values() for end, _ in p), sum(not p for p in requests.values())
            expected.add((run, term, len(requests), open_requests, ends, len(_ids(requests)), len(_ids(requests) - others)))
            for study_id in _ids(requests):
                listed[term, study_id] = run
            if ends and not open_requests:
                complete[term].append(run)
    assert {tuple(r) for r in landing.fetch_coverage(spark, sf001).collect()} == expected
    gone = set()
    for (term, study_id), last in listed.items():
        later = [run for run in complete[term] if run > last]
        if later:
            gone.add((term, study_id, last, later[0], any(listed.get((t, study_id), "") >= later[0] for t in {t for t, _ in listed} - {term})))
    got = landing.delisted_studies(spark, sf001).collect()
    assert {tuple(r) for r in got} == gone and len(got) == len(gone) > 0


def test_term_without_pages_has_zeros_and_an_open_request_hides_nothing(spark):
    pages = pages_df(spark, [
        page("p1", {"studies": [study("A"), study("A"), study("B"), study("")]}, "r1", term="x"),
        page("p2", {"studies": [study("B")], "nextPageToken": "n"}, "r1", term="y"),
        page("p3", "oops", "r2", status=502, term="x"),
        page("p4", {"studies": [study("B")]}, "r3", term="x"),
    ])
    coverage = V.page_coverage(pages)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in V.fetch_coverage(coverage, ["x", "z"]).collect()}
    assert got["r1", "x"] == (1, 0, True, 2, 1) and got["r1", "y"] == (1, 0, False, 1, 0)
    assert got["r2", "x"] == (1, 1, False, 0, 0) and got["r2", "z"] == (0, 0, False, 0, 0) and len(got) == 7
    # The failed fetch of r2 does not make A missing; the complete one of r3 does.
    assert [tuple(r) for r in V.delisted_studies(coverage).collect()] == [("x", "A", "r1", "r3", False)]


def _dated(status, updated, **modules):
    return study("A", statusModule={"overallStatus": status, "lastUpdatePostDateStruct": {"date": updated}}, **modules)


def test_late_snapshots_leave_the_timeline_alone(spark):
    rows = [
        snapshot(1, "A", _dated("recruiting ", "2024-01-01"), "r1", "2024-01-01"),
        snapshot(2, "B", study("B"), "r2"),
        snapshot(3, "A", _dated("COMPLETED", "2024-03-01"), "r3", "2024-03-01"),
        snapshot(4, "A", _dated("SUSPENDED", "2023-01-01"), "r4", "2023-01-01"),
        snapshot(5, "B", "not json", "r5"),
    ]
    got = {(r["run_id"], r["overall_status"]): r["studies"] for r in T.status_timeline(raw_df(spark, rows)).collect()}
    later = {(run, status): 1 for run in ("r3", "r4", "r5") for status in ("COMPLETED", None)}
    assert got == {("r1", "RECRUITING"): 1, ("r2", "RECRUITING"): 1, ("r2", None): 1} | later
    assert T.status_timeline(raw_df(spark, [])).count() == 0


def test_changes_lead_from_the_first_to_the_last_snapshot(spark):
    rows = [
        snapshot(9, "A", _dated("RECRUITING", "2024-01", designModule={"enrollmentInfo": {"count": 10}}), "r1"),
        snapshot(2, "A", _dated(" recruiting", "2024-01", designModule={"enrollmentInfo": {"count": 12}}) | {"hasResults": True}, "r2"),
        snapshot(3, "A", "[]", "r2"),
        snapshot(4, "B", study("B"), "r2"),
    ]
    got = sorted(tuple(r) for r in T.study_change_log(raw_df(spark, rows)).collect())
    assert got == [
        ("A", 2, "r2", "enrollment", "10", "12"),
        ("A", 2, "r2", "has_results", None, "true"),
        ("A", 3, "r2", "enrollment", "12", None),
        ("A", 3, "r2", "has_results", "true", None),
        ("A", 3, "r2", "overall_status", "RECRUITING", None),
    ]


def test_numbers_written_with_a_fraction_are_floats(spark):
    body = '{"a": 1, "b": 1.0, "c": 2e3, "d": 1.5, "e": 123456789012345678901}'
    kinds = {r["key"]: r["kind"] for r in describe_envelope(pages_df(spark, [page("p", body)])).collect()}
    assert kinds == {"a": "integer", "b": "float", "c": "float", "d": "float", "e": "integer"}


def test_replies_cut_off_in_transfer_are_fetched_again(spark):
    terms = spark.createDataFrame([(1, "lymphoma", "cond", 20, True, dt.datetime(2023, 1, 2))], SEARCH_TERMS_SCHEMA)
    rows = fetch_registry_pages(
        spark, terms, "r1", base_url="https://registry.example.invalid/api", transport="tests.fake_registry_cut:cut_transport"
    ).collect()
    assert [(r["page_id"], r["http_status"]) for r in sorted(rows)] == [("r1-001-000001", 200), ("r1-001-000002", 200)]
    assert all(json.loads(r["body"])["studies"] for r in rows)

"""Snapshot history: versions, redundant and late copies, transitions, drift; brute force where it helps."""

import datetime as dt
import json

from tests.conftest import raw_df, snapshot, study
from trialframe.operators import snapshots as H
from trialframe.sources.tables import raw_studies


def test_versions_and_redundant_copies(spark):
    v1 = '{"protocolSection": {"a": 1, "b": [1, 2]}}'
    v1_reordered = '{ "protocolSection" : { "b" : [1,2], "a" : 1 } }'
    v2 = '{"protocolSection": {"a": 2}}'
    rows = [
        snapshot(1, "A", v1, "20240101T000000Z"),
        snapshot(2, "A", v1_reordered, "20240201T000000Z"),
        snapshot(3, "A", v2, "20240301T000000Z"),
        snapshot(4, "A", v1, "20240401T000000Z"),
        snapshot(5, "B", v2, "20240101T000000Z"),
    ]
    raw = raw_df(spark, rows)
    redundant = {r["record_id"]: r["previous_record_id"] for r in H.redundant_snapshots(raw).collect()}
    assert redundant == {2: 1}
    versions = [(r["nct_id"], r["version"], r["first_run"], r["last_run"], r["snapshots"]) for r in H.study_versions(raw).orderBy("nct_id", "version").collect()]
    assert versions == [
        ("A", 1, "20240101T000000Z", "20240201T000000Z", 2),
        ("A", 2, "20240301T000000Z", "20240301T000000Z", 1),
        ("A", 3, "20240401T000000Z", "20240401T000000Z", 1),
        ("B", 1, "20240101T000000Z", "20240101T000000Z", 1),
    ]
    valid = H.study_versions(raw).where("nct_id = 'A'").orderBy("version").collect()
    assert [v["valid_to"] for v in valid[:-1]] == [v["valid_from"] for v in valid[1:]] and valid[-1]["valid_to"] is None


def test_late_snapshots_ignore_unknown_dates(spark):
    rows = [
        snapshot(1, "A", {}, "20240101T000000Z", "2024-05-01"),
        snapshot(2, "A", {}, "20240201T000000Z", None),
        snapshot(3, "A", {}, "20240301T000000Z", "2024-04-01"),
        snapshot(4, "A", {}, "20240401T000000Z", "2024-06"),
    ]
    got = [(r["record_id"], str(r["newest_before"])) for r in H.late_snapshots(raw_df(spark, rows)).collect()]
    assert got == [(3, "2024-05-01")]


def test_status_transitions(spark):
    def st(s):
        return study("A", statusModule={"overallStatus": s})

    rows = [
        snapshot(1, "A", st("NOT_YET_RECRUITING"), "20240101T000000Z"),
        snapshot(2, "A", st("recruiting"), "20240201T000000Z"),
        snapshot(3, "A", {}, "20240301T000000Z"),
        snapshot(4, "A", st("RECRUITING "), "20240401T000000Z"),
        snapshot(5, "A", st("COMPLETED"), "20240501T000000Z"),
        snapshot(6, "B", st("RECRUITING"), "20240101T000000Z"),
        snapshot(7, "B", st("COMPLETED"), "20240201T000000Z"),
    ]
    got = {(r["from_status"], r["to_status"]): (r["transitions"], r["studies"]) for r in H.status_transitions(raw_df(spark, rows)).collect()}
    assert got == {("NOT_YET_RECRUITING", "RECRUITING"): (1, 1), ("RECRUITING", "COMPLETED"): (2, 2)}


def _walk(doc):
    found = set()

    def descend(node, path):
        if isinstance(node, dict):
            for key, value in node.items():
                child = f"{path}.{key}" if path else key
                found.add(child)
                descend(value, child)
        elif isinstance(node, list):
            for item in node:
                descend(item, path + "[]")

    descend(doc, "")
    return found


def test_schema_drift_against_python_walk(spark, sf001):
    raw = raw_studies(spark, sf001)
    expected_rows, expected_first = {}, {}
    for r in raw.select("ingestion_run_id", "source_payload").collect():
        for path in _walk(json.loads(r["source_payload"])):
            expected_rows[path] = expected_rows.get(path, 0) + 1
            expected_first[path] = min(expected_first.get(path, r["ingestion_run_id"]), r["ingestion_run_id"])
    got = {r["path"]: (r["first_run"], r["rows"]) for r in H.schema_drift(raw).collect()}
    assert got == {p: (expected_first[p], expected_rows[p]) for p in expected_rows}
    assert "protocolSection.contactsLocationsModule.locations[].country" in got


def test_nested_arrays_and_scalar_arrays(spark):
    payload = {"a": [[{"k": 1}]], "tags": ["x", "y"], "o": {"p": []}}
    got = {r["path"] for r in H.schema_drift(raw_df(spark, [snapshot(1, "A", payload, "r1")])).collect()}
    assert got == {"a", "a[][].k", "tags", "o", "o.p"}


def test_update_cadence(spark):
    rows = [
        snapshot(1, "A", {}, "r1", "2024-01-01"),
        snapshot(2, "A", {}, "r2", "2024-01-01"),
        snapshot(3, "A", {}, "r3", "2024-01-11"),
        snapshot(4, "A", {}, "r4", "2024-01-21"),
        snapshot(5, "B", {}, "r1", None),
        snapshot(6, "C", {}, "r1", "2024-03"),
    ]
    got = {r["nct_id"]: (r["updates"], r["mean_gap_days"]) for r in H.update_cadence(raw_df(spark, rows)).collect()}
    assert got == {"A": (3, 10.0), "C": (1, None)}


def test_check_bronze_counts(spark):
    rows = [
        snapshot(1, "A", study("A"), "r1"),
        snapshot(1, "A", study("A"), "r1"),
        snapshot(2, "B", "[1]", "r1"),
        snapshot(3, "C", "{bad", "r1"),
        snapshot(None, "D", study("X"), "r1"),
    ]
    got = {r["rule"]: r["violations"] for r in H.check_bronze(raw_df(spark, rows)).collect()}
    assert got["record_id_not_null"] == 1
    assert got["record_id_unique"] == 1
    assert got["study_run_unique"] == 1
    assert got["payload_is_object"] == 2
    assert got["id_matches_payload"] == 3
    assert len(got) == 9


def test_versions_and_redundant_against_python(spark, sf001):
    raw = raw_studies(spark, sf001)
    by_study = {}
    for r in raw.select("record_id", "nct_id", "ingestion_run_id", "source_payload").collect():
        by_study.setdefault(r["nct_id"], []).append(r)
    redundant, versions = {}, {}
    for nct_id, rows in by_study.items():
        rows.sort(key=lambda r: (r["ingestion_run_id"], r["record_id"]))
        version = 0
        for i, r in enumerate(rows):
            same = i > 0 and json.loads(r["source_payload"]) == json.loads(rows[i - 1]["source_payload"])
            if same:
                redundant[r["record_id"]] = rows[i - 1]["record_id"]
            else:
                version += 1
            versions[(nct_id, version)] = versions.get((nct_id, version), 0) + 1
    got = {r["record_id"]: r["previous_record_id"] for r in H.redundant_snapshots(raw).collect()}
    assert got == redundant
    got_versions = {(r["nct_id"], r["version"]): r["snapshots"] for r in H.study_versions(raw).collect()}
    assert got_versions == versions


def test_status_dwell_time_counts_ended_stays(spark):
    days = [(1, "RECRUITING"), (5, "Recruiting"), (11, "COMPLETED"), (15, "RECRUITING"), (16, "COMPLETED")]
    rows = [
        snapshot(n, "A", study("A", statusModule={"overallStatus": status}), f"r{n}", extracted=dt.datetime(2024, 1, day))
        for n, (day, status) in enumerate(days)
    ]
    got = {r["overall_status"]: tuple(r)[1:] for r in H.status_dwell_time(raw_df(spark, rows)).collect()}
    assert got == {"RECRUITING": (2, 1, 5.5, 5.5), "COMPLETED": (1, 1, 4.0, 4.0)}


def test_results_lag_is_measured_from_the_first_snapshot_with_results(spark):
    rows = [
        snapshot(n, "A", {**study("A"), "hasResults": has}, f"r{n}", extracted=dt.datetime(2024, 1, 10 + n))
        for n, has in enumerate([False, True, False, True])
    ]
    silver = spark.createDataFrame([("A", "COMPLETED", dt.date(2024, 1, 1), True)], "nct_id string, overall_status string, completion_date date, has_results boolean")
    assert [tuple(r) for r in H.results_lag(raw_df(spark, rows), silver).collect()] == [
        ("A", dt.date(2024, 1, 1), dt.date(2024, 1, 11), 10, False)
    ]


def test_repaired_table_keeps_its_constraints(spark, scratch):
    from trialframe.plans import history
    from trialframe.sources.bronze import read_bronze

    good = study("A")
    rows = [
        snapshot(1, "A", good, "r1"), snapshot(2, "A", good | {"hasResults": True}, "r1"), snapshot(3, "A", good, "r2"),
        snapshot(4, "A", '{"protocolSection": {}} {}', "r1"), snapshot(5, "B", study(7), "r1"), snapshot(6, "C", "[]", "r1"),
        snapshot(0, "B", good, "r1"),
    ]
    raw_df(spark, rows).write.parquet(f"{scratch}/raw_studies.parquet")
    report = history.repair_bronze(spark, scratch, f"{scratch}/out").collect()
    assert {(r["record_id"], r["rule"], r["kept_record_id"]) for r in report} == {
        (2, "study_run_unique", 1), (4, "payload_is_object", None), (6, "payload_is_object", None),
        (5, "id_matches_payload", None), (0, "id_matches_payload", None),
    }
    kept, aside = read_bronze(spark, f"{scratch}/out/raw_studies"), spark.read.parquet(f"{scratch}/out/set_aside")
    assert sorted(map(str, kept.union(aside.select(kept.columns)).collect())) == sorted(map(str, raw_df(spark, rows).select(kept.columns).collect()))
    assert {r["violations"] for r in H.check_bronze(kept).collect()} == {0}
    assert history.R.broken_rows(kept).count() == 0

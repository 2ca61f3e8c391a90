"""Each data-quality rule fires on the rows built to break it, and only there."""

from tests.conftest import raw_df, snapshot, study
from trialframe.operators import quality as Q
from trialframe.operators import snapshots as H


def status(value=None, start=None, completion=None):
    module = {"overallStatus": value}
    if start is not None:
        module["startDateStruct"] = {"date": start}
    if completion is not None:
        module["completionDateStruct"] = {"date": completion}
    return module


def test_rules_count_their_violations(spark):
    rows = [
        snapshot(1, "NCT00000001", study("NCT00000001", statusModule=status("RECRUITING", "2020-01", "2021")), "r1", "2024-01-01"),
        snapshot(2, "nct00000002", study("x", statusModule=status("PAUSED")), "r1", "2024-13-01"),
        snapshot(3, " ", study(" ", statusModule=status(None, "2020-13", "2020-02-30")), "r1", " "),
        snapshot(4, "NCT00000004", study("NCT00000004", statusModule=status("completed", "2022-05-01", "2021-01-01")), "r1", None),
        snapshot(5, "NCT00000005", study("NCT00000005", statusModule=status("UNKNOWN", "  ", 5)), "r1", "2024"),
    ]
    docs = H.current_documents(raw_df(spark, rows))
    got = {r["rule"]: r["violations"] for r in Q.quality_report(docs).collect()}
    assert got == {
        "id_not_null": 0,
        "id_unique": 0,
        "id_pattern": 2,
        "status_accepted": 2,
        "start_parsable": 1,
        "completion_parsable": 1,
        "update_parsable": 1,
        "completion_after_start": 1,
        "child_has_parent": 0,
    }

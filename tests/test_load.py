"""The load into the raw snapshot table: outcomes, replays, record ids and the audit."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import page, pages_df, raw_df, snapshot, study
from trialframe.operators import landing as L
from trialframe.operators.indexing import ordered_index
from trialframe.plans.load import load_pages
from trialframe.sources import bronze as B

LOADED = dt.datetime(2026, 12, 1, 5, 6, 7)


def representative_pages(spark, run_id="20261005T040007Z"):
    """Four studies: one inserted, a later copy of it, one stored earlier in this run, one without an id."""
    first = study("NCT00000001", statusModule={"lastUpdatePostDateStruct": {"date": "2024-02-14"}})
    later = study("NCT00000001")
    later["protocolSection"]["identificationModule"]["briefTitle"] = "Later copy"
    rows = [
        page("p1", {"studies": [first, study("NCT00000002")]}, run_id=run_id),
        page("p2", {"studies": [later, study("")]}, run_id=run_id),
        page("p9", "not json", run_id=run_id),
    ]
    return pages_df(spark, rows)


def stored_table(spark, path, run_id="20261005T040007Z"):
    rows = [snapshot(7, "NCT00000002", study("NCT00000002"), run_id), snapshot(3, "NCT00000001", study("NCT00000001"), "20200101T000000Z")]
    B.seed_bronze(spark, raw_df(spark, rows), path)


def test_outcomes_follow_load_rules(spark, scratch):
    stored_table(spark, f"{scratch}/bronze")
    stored = B.read_bronze(spark, f"{scratch}/bronze")
    outcomes = L.load_outcomes(L.study_keys(representative_pages(spark)), stored)
    got = {(r["page_id"], r["position"]): (r["nct_id"], r["outcome"]) for r in outcomes.collect()}
    assert got == {
        ("p1", 1): ("NCT00000001", "inserted"),
        ("p1", 2): ("NCT00000002", "duplicate"),
        ("p2", 1): ("NCT00000001", "duplicate"),
        ("p2", 2): (None, "missing_id"),
    }


def test_load_appends_once_and_replay_inserts_nothing(spark, scratch):
    bronze = f"{scratch}/bronze"
    stored_table(spark, bronze)
    pages = representative_pages(spark)
    audit = load_pages(spark, pages, bronze, f"{scratch}/out1", LOADED).collect()
    assert [(r["pages"], r["rejected_pages"], r["found"], r["inserted"], r["missing_id"], r["duplicate"]) for r in audit] == [
        (3, 1, 4, 1, 1, 2)
    ]
    table = B.read_bronze(spark, bronze)
    new = table.where(F.col("record_id") > 7).collect()
    assert len(new) == 1
    row = new[0]
    assert (row["nct_id"], row["ingestion_run_id"], row["source_updated_at"]) == (
        "NCT00000001",
        "20261005T040007Z",
        "2024-02-14",
    )
    assert json.loads(row["source_payload"])["protocolSection"]["statusModule"]["lastUpdatePostDateStruct"]["date"] == "2024-02-14"
    assert row["extracted_at"] == LOADED
    # The same pages again: every usable id is now stored for this run.
    again = load_pages(spark, pages, bronze, f"{scratch}/out2", LOADED).collect()
    assert again[0]["inserted"] == 0 and again[0]["duplicate"] == 3
    assert B.read_bronze(spark, bronze).count() == 3
    # Under a new run id the same studies load again.
    renamed = representative_pages(spark, run_id="20261019T040003Z")
    third = load_pages(spark, renamed, bronze, f"{scratch}/out3", LOADED).collect()
    assert third[0]["inserted"] == 2


def test_empty_and_rejected_pages_write_nothing(spark, scratch):
    bronze = f"{scratch}/bronze"
    rows = [page("p1", {"studies": []}), page("p2", {"studies": None}), page("p3", "{", status=200)]
    audit = load_pages(spark, pages_df(spark, rows), bronze, f"{scratch}/out", LOADED).collect()
    assert [(r["pages"], r["rejected_pages"], r["found"], r["inserted"]) for r in audit] == [(3, 1, 0, 0)]
    assert B.read_bronze(spark, bronze).count() == 0


def test_record_ids_are_distinct_increasing_and_above_stored(spark, scratch):
    bronze = f"{scratch}/bronze"
    B.seed_bronze(spark, raw_df(spark, [snapshot(500, "NCT09999999", {}, "20200101T000000Z")]), bronze)
    rows = []
    for run in ["20261005T040007Z", "20261019T040003Z"]:
        for p in range(3):
            rows.append(page(f"{run}-{p:03d}", {"studies": [study(f"NCT{p:04d}{i:04d}") for i in range(4)]}, run_id=run))
    load_pages(spark, pages_df(spark, rows), bronze, f"{scratch}/out", LOADED)
    new = B.read_bronze(spark, bronze).where(F.col("record_id") > 500)
    ordered = [r["record_id"] for r in new.orderBy("ingestion_run_id", "nct_id").collect()]
    assert len(ordered) == 24 and len(set(ordered)) == 24
    assert ordered == sorted(ordered) and min(ordered) > 500


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.text("ab", min_size=1, max_size=3), st.integers(1, 9)), min_size=1, max_size=40))
def test_ordered_index_matches_sorted_enumeration(spark, keys):
    df = spark.createDataFrame(keys, "run_id string, page_id string, position int")
    got = ordered_index(df, ["run_id", "page_id", "position"], 100).collect()
    indexes = sorted(r["row_index"] for r in got)
    assert indexes == list(range(101, 101 + len(keys)))
    by_order = sorted(got, key=lambda r: (r["run_id"], r["page_id"], r["position"]))
    assert [r["row_index"] for r in by_order] == indexes


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from trialframe.sources.tables import raw_pages, raw_studies

    pages = raw_pages(spark, sf001)
    stored = raw_studies(spark, sf001)
    base = sorted(tuple(r) for r in L.load_outcomes(L.study_keys(pages), stored).collect())
    shuffled = sorted(
        tuple(r) for r in L.load_outcomes(L.study_keys(pages.repartition(13)), stored.repartition(3)).collect()
    )
    assert base == shuffled


def test_audit_invariants(spark, sf001):
    from trialframe.plans import landing

    for row in landing.load_bronze(spark, sf001, LOADED).collect():
        assert row["found"] == row["inserted"] + row["missing_id"] + row["duplicate"]


def test_stamp_run_formats_utc(spark):
    keys = spark.createDataFrame([("p1", 1)], "page_id string, position int")
    instant = dt.datetime(2026, 12, 1, 5, 6, 7, tzinfo=dt.timezone.utc)
    row = L.stamp_run(keys, instant).first()
    assert row["ingestion_run_id"] == "20261201T050607Z"
    assert L.format_run_id(dt.datetime(2026, 12, 1, 7, 6, 7, tzinfo=dt.timezone(dt.timedelta(hours=2)))) == "20261201T050607Z"


def test_registered_table_sees_loaded_runs(spark, scratch):
    bronze = f"{scratch}/bronze"
    load_pages(spark, representative_pages(spark), bronze, f"{scratch}/out", LOADED)
    B.register_bronze(spark, "snapshots_under_test", bronze)
    rows = spark.sql(
        "SELECT ingestion_run_id, count(*) AS n FROM snapshots_under_test GROUP BY ingestion_run_id"
    ).collect()
    assert [(r["ingestion_run_id"], r["n"]) for r in rows] == [("20261005T040007Z", 2)]
    spark.sql("DROP VIEW snapshots_under_test")

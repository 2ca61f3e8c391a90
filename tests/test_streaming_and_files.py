"""Streaming loads with restarts, page files, change detection, the merge and the full build."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import page, pages_df, raw_df, snapshot, study
from trialframe.operators import changes as C
from trialframe.operators import landing as L
from trialframe.operators import snapshots as H
from trialframe.plans import landing
from trialframe.plans.build import build_layers, latest_build, read_layer
from trialframe.sources import bronze as B
from trialframe.sources.page_files import land_pages, read_landed_pages
from trialframe.sources.tables import raw_pages, raw_studies
from trialframe.streaming.loader import StreamingLoader, page_stream

LOADED = dt.datetime(2026, 12, 1, 5, 6, 7)


def _split_into_files(spark, pages, folder, parts):
    """Write page rows as ``parts`` Parquet files, oldest fetch first, each with a later modification time."""
    rows = pages.withColumn("bucket", F.ntile(parts).over(Window.orderBy("fetched_at", "page_id")))
    for i in range(1, parts + 1):
        rows.where(F.col("bucket") == i).drop("bucket").coalesce(1).write.parquet(f"{folder}/staging-{i}")
        produced = [f for f in os.listdir(f"{folder}/staging-{i}") if f.endswith(".parquet")]
        os.rename(f"{folder}/staging-{i}/{produced[0]}", f"{folder}/pages/part-{i:03d}.parquet")
        os.utime(f"{folder}/pages/part-{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def test_stream_with_restart_matches_batch_load(spark, sf001, scratch):
    pages = raw_pages(spark, sf001)
    os.makedirs(f"{scratch}/pages")
    _split_into_files(spark, pages, scratch, 4)
    bronze = f"{scratch}/bronze"
    tracking = {"prior": raw_studies(spark, sf001), "track_pages": True, "track_current": True, "compact_every": 2}
    # First run reads two files, then a restart picks up the rest from the checkpoint.
    first = StreamingLoader(spark, bronze, f"{scratch}/state", **tracking)
    first.start_mark()
    query = (
        page_stream(spark, f"{scratch}/pages", max_files_per_trigger=1)
        .writeStream.foreachBatch(lambda df, epoch: first.load_batch(df, epoch, LOADED))
        .option("checkpointLocation", first.checkpoint)
        .trigger(processingTime="0 seconds")
        .start()
    )
    while query.lastProgress is None or len(os.listdir(f"{scratch}/state/pages")) < 2:
        query.awaitTermination(0.5)
    query.stop()
    second = StreamingLoader(spark, bronze, f"{scratch}/state", **tracking)
    second.run(f"{scratch}/pages", max_files_per_trigger=1)
    second.run(f"{scratch}/pages", max_files_per_trigger=1)  # nothing new: adds nothing
    assert any(name.startswith("base=") for name in os.listdir(f"{scratch}/state/current"))

    appended = {(r["nct_id"], r["ingestion_run_id"]) for r in second.appended_rows().collect()}
    assert second.appended_rows().count() == len(appended)
    batch = landing.load_outcomes(spark, sf001).where("outcome = 'inserted'")
    assert appended == {(r["nct_id"], r["run_id"]) for r in batch.collect()}

    audit = sorted(tuple(r) for r in second.run_audit().collect())
    expected = sorted(tuple(r) for r in landing.load_bronze(spark, sf001, LOADED).collect())
    assert audit == expected

    # Copies of one id within one run may arrive in different micro-batches; only there may
    # the kept copy (and so its update date) differ from the batch load's first copy.
    repeated = {r["nct_id"] for r in landing.dedupe_in_run(spark, sf001).where("copies > 1").collect()}
    streamed = {(r["nct_id"], r["ingestion_run_id"]): r["source_updated_at"] for r in second.appended_rows().collect()}
    loaded = L.study_keys(raw_pages(spark, sf001)).where("kept").select("run_id", "nct_id", "source_updated_at")
    first_copies = {(r["nct_id"], r["run_id"]): r["source_updated_at"] for r in loaded.collect()}
    for pair, updated in streamed.items():
        if pair[0] not in repeated:
            assert updated == first_copies[pair], pair

    current = {r["nct_id"]: (r["ingestion_run_id"], r["source_updated_at"]) for r in second.current_table().collect()}
    merged = {
        r["nct_id"]: (r["ingestion_run_id"], r["source_updated_at"])
        for r in landing.upsert_current_studies(spark, sf001).collect()
    }
    assert set(current) == set(merged)
    assert {k: v for k, v in current.items() if k not in repeated} == {k: v for k, v in merged.items() if k not in repeated}


def test_page_files_round_trip_and_overwrite(spark, scratch):
    body = '{\n  "studies": [{"protocolSection": {"identificationModule": {"briefTitle": "Étude — ß"}}}]\n}'
    rows = [page("p/1", body), page("p/1", body), page("p2", "<html>oops</html>", status=502)]
    root = f"{scratch}/landed"
    report = {r["page_id"]: r["chars"] for r in land_pages(pages_df(spark, rows), root).collect()}
    assert report == {"p/1": len(body), "p2": len("<html>oops</html>")}
    land_pages(pages_df(spark, rows), root)  # again: files are replaced, not added
    back = {r["page_id"]: (r["run_id"], r["body"]) for r in read_landed_pages(spark, root).collect()}
    assert back == {"p/1": ("20261005T040007Z", body), "p2": ("20261005T040007Z", "<html>oops</html>")}
    files = [f for _, _, fs in os.walk(root) for f in fs if f.endswith(".json")]
    assert len(files) == 2
    with open(f"{root}/run_id=20261005T040007Z/p%2F1.json", "rb") as handle:
        assert handle.read() == body.encode("utf-8")


def test_changed_studies_and_merge(spark):
    stored = raw_df(
        spark,
        [
            snapshot(1, "A", '{"protocolSection": {"x": 1, "y": 2}}', "20240101T000000Z", "2024-01-01"),
            snapshot(2, "B", '{"protocolSection": {"x": 1}}', "20240101T000000Z", "2024-01-01"),
            snapshot(3, "C", '{"protocolSection": {"x": 1}}', "20240101T000000Z", "2024-01-01"),
        ],
    )
    same_a = {"protocolSection": {"y": 2, "x": 1}}
    newer_b = {"protocolSection": {"x": 2, "statusModule": {"lastUpdatePostDateStruct": {"date": "2024-06-01"}}}}
    older_c = {"protocolSection": {"x": 0, "statusModule": {"lastUpdatePostDateStruct": {"date": "2023-06-01"}}}}
    same_a["protocolSection"]["identificationModule"] = {"nctId": "A"}
    newer_b["protocolSection"]["identificationModule"] = {"nctId": "B"}
    older_c["protocolSection"]["identificationModule"] = {"nctId": "C"}
    fresh = study("D")
    pages = pages_df(spark, [page("p1", {"studies": [same_a, newer_b, older_c, fresh]}, run_id="20250101T000000Z")])
    changes = {r["nct_id"]: r["change"] for r in C.changed_studies(pages, stored, "20250101T000000Z").collect()}
    assert changes == {"A": "updated", "B": "updated", "C": "updated", "D": "new"}
    merged = {r["nct_id"]: (r["ingestion_run_id"], r["action"]) for r in C.upsert_current_studies(pages, stored).collect()}
    assert merged["B"] == ("20250101T000000Z", "updated")
    assert merged["C"] == ("20240101T000000Z", "kept")  # an older version never replaces a newer one
    assert merged["D"][1] == "inserted"


def test_unchanged_when_equal_as_json(spark):
    stored = raw_df(spark, [snapshot(1, "A", '{"protocolSection":{"identificationModule":{"nctId":"A"},"x":[1,2]}}', "r0")])
    incoming = {"protocolSection": {"x": [1, 2], "identificationModule": {"nctId": "A"}}}
    pages = pages_df(spark, [page("p1", {"studies": [incoming]}, run_id="r1")])
    assert C.changed_studies(pages, stored, "r1").first()["change"] == "unchanged"


def test_build_twice_gives_same_tables(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = {r["table_name"]: r["rows"] for r in build_layers(spark, folder, folder, scratch, loaded_at=LOADED).collect()}
    first_build = latest_build(spark, scratch)["build_id"]
    appended = B.read_bronze(spark, f"{scratch}/raw_studies").count()
    silver_first = sorted(tuple(r) for r in read_layer(spark, scratch, "silver_studies").collect())
    second = {r["table_name"]: r["rows"] for r in build_layers(spark, folder, folder, scratch, loaded_at=LOADED).collect()}
    assert latest_build(spark, scratch)["build_id"] != first_build
    assert first == second and len(first) == 16
    assert B.read_bronze(spark, f"{scratch}/raw_studies").count() == appended
    assert sorted(tuple(r) for r in read_layer(spark, scratch, "silver_studies").collect()) == silver_first
    assert sorted(tuple(r) for r in read_layer(spark, scratch, "silver_studies", first_build).collect()) == silver_first
    current = H.current_studies(B.read_bronze(spark, f"{scratch}/raw_studies", raw_studies(spark, folder)))
    assert first["current_studies"] == current.count()


def test_streaming_jobs_read_tables_of_many_files(spark, data_root, scratch):
    from trialframe.plans import streams

    single = f"{data_root}/sf0.001"
    spark.read.parquet(f"{single}/raw_pages.parquet").repartition(3).write.parquet(f"{scratch}/raw_pages.parquet")
    spark.read.parquet(f"{single}/raw_studies.parquet").write.parquet(f"{scratch}/raw_studies.parquet")
    for job in (streams.incremental_load, streams.streaming_current_studies, streams.streaming_run_audit):
        expected = sorted(map(str, job(spark, single).collect()))
        assert expected and sorted(map(str, job(spark, scratch).collect())) == expected

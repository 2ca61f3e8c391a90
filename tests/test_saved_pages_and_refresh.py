"""Loads from saved files, loads that fail, look-ups in the raw table, and refreshed tables."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import page, pages_df, raw_df, snapshot, study
from trialframe.operators import landing as L
from trialframe.plans import build, landing
from trialframe.plans.load import load_saved_pages, run_load
from trialframe.sources import bronze as B
from trialframe.sources import page_files
from trialframe.sources.page_files import read_saved_pages, save_pages
from trialframe.sources.tables import raw_pages, raw_studies


def _rows(df):
    return sorted(map(str, df.collect()))


def test_saved_pages_come_back_as_fetched(spark, scratch):
    rows = [page("p/1", "{\r\n \"é\": 1}\n"), page("p2", "", status=502), page("p3", "<html>", run_id="r 2/x"), page("p2", "", status=502)]
    save_pages(pages_df(spark, rows), scratch)
    assert _rows(read_saved_pages(spark, scratch)) == _rows(pages_df(spark, rows[:3]))
    assert [row["page_id"] for row in read_saved_pages(spark, scratch, ["r 2/x"]).collect()] == ["p3"]
    save_pages(pages_df(spark, [page("p2", "[]")]), scratch)
    again = {row["page_id"]: (row["http_status"], row["body"]) for row in read_saved_pages(spark, scratch).collect()}
    assert len(again) == 3 and again["p2"] == (200, "[]")


def test_large_pages_are_written_and_read_in_small_batches(spark, scratch):
    body = F.concat(F.lit('{"a": "'), F.repeat(F.lit("é"), 2_000_000), F.lit('"}'))
    columns = [F.concat(F.lit("p"), "id").alias("page_id"), F.lit("r").alias("run_id"), body.alias("body")]
    pages = spark.range(0, 16, 1, 1).select(*columns)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    assert max(row["bytes"] for row in pages.mapInArrow(sizes, "bytes long").collect()) < 30e6
    written = page_files.write_page_files(pages.withColumn("bytes", F.octet_length("body")), scratch).toArrow()
    read = list(page_files._page_reader(scratch)(written.combine_chunks().to_batches()))
    assert max(batch.nbytes for batch in read) < 30e6
    assert [text for batch in read for text in batch["body"].to_pylist()] == ['{"a": "' + "é" * 2_000_000 + '"}'] * 16


def test_load_from_files_equals_load_from_pages(spark, sf001):
    got = landing.load_landed_files(spark, sf001)
    direct = landing.load_outcomes(spark, sf001).where("outcome = 'inserted'")
    keys = L.study_keys(raw_pages(spark, sf001)).select("page_id", "position", "source_updated_at")
    expected = direct.join(keys, ["page_id", "position"]).select(
        "nct_id", F.col("run_id").alias("ingestion_run_id"), "page_id", "position", "source_updated_at"
    )
    assert _rows(got) == _rows(expected) and got.count() > 0


def test_missing_file_fails_the_load_and_a_second_load_adds_nothing(spark, scratch):
    rows = [page(f"p{n}", {"studies": [study(f"NCT{n}")]}) for n in range(3)]
    save_pages(pages_df(spark, rows), f"{scratch}/landed")
    hidden = next(Path(scratch).rglob("p1.json"))
    hidden.rename(f"{scratch}/elsewhere")
    paths = f"{scratch}/landed", f"{scratch}/bronze", f"{scratch}/audit"
    with pytest.raises(Exception, match="p1.json"):
        load_saved_pages(spark, *paths)
    B.create_bronze(spark, f"{scratch}/bronze")
    assert B.read_bronze(spark, f"{scratch}/bronze").count() == 0
    os.rename(f"{scratch}/elsewhere", hidden)
    assert load_saved_pages(spark, *paths).inserted.count() == 3
    assert load_saved_pages(spark, *paths).inserted.count() == 0
    assert B.read_bronze(spark, f"{scratch}/bronze").count() == 3


def test_load_that_stops_before_its_commit_shows_no_row(spark, scratch, monkeypatch):
    bronze, pages = f"{scratch}/bronze", pages_df(spark, [page("p1", {"studies": [study("NCT1"), study("NCT2")]})])
    B.create_bronze(spark, bronze)
    with monkeypatch.context() as broken:
        broken.setattr(B, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_load(spark, pages, bronze, f"{scratch}/audit")
    assert list(Path(bronze).rglob("part-*.parquet")) and B.read_bronze(spark, bronze).count() == 0
    assert run_load(spark, pages, bronze, f"{scratch}/audit").inserted.count() == 2
    assert [row["record_id"] for row in B.read_bronze(spark, bronze).orderBy("record_id").collect()] == [1, 2]
    assert B.last_record_id(spark, bronze) == 2


def test_files_of_a_run_hold_separate_id_ranges(spark, scratch):
    payload = {"summary": "word " * 2000}
    rows = [snapshot(n, f"NCT{n * 7919 % 4000:08d}", payload, f"r{n % 2}") for n in range(4000)]
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    B.seed_bronze(spark, raw_df(spark, rows), f"{scratch}/bronze")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    for run in ("r0", "r1"):
        ranges = []
        for file in Path(scratch).rglob(f"ingestion_run_id={run}/*.parquet"):
            groups = pq.ParquetFile(file).metadata
            place = groups.schema.names.index("nct_id")
            stats = [groups.row_group(n).column(place).statistics for n in range(groups.num_row_groups)]
            ranges.append((min(s.min for s in stats), max(s.max for s in stats)))
        ranges.sort()
        assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_refresh_gives_the_tables_of_a_full_build(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    pages, stored = raw_pages(spark, folder), raw_studies(spark, folder)
    before = {row["table_name"]: row["rows"] for row in build.build_tables(spark, f"{scratch}/a", stored).collect()}
    report = build.refresh_layers(spark, pages, f"{scratch}/a", stored).collect()
    assert {row["table_name"] for row in report} == {"current_studies", "silver_studies", *build.S.CHILD_TABLES}
    assert all(row["rows"] == before[row["table_name"]] + row["added"] - row["removed"] for row in report)
    # A study can change without changing its phases, say, but not without a new record id.
    assert all(row["added"] > 0 and row["removed"] > 0 for row in report if row["table_name"] in ("current_studies", "silver_studies"))
    build.build_layers(spark, folder, folder, f"{scratch}/b")
    for name in before:
        assert _rows(build.read_layer(spark, f"{scratch}/a", name)) == _rows(build.read_layer(spark, f"{scratch}/b", name)), name
    again = build.refresh_layers(spark, pages, f"{scratch}/a", stored).collect()
    assert all(row["added"] == row["removed"] == 0 for row in again)
    assert {row["table_name"]: row["rows"] for row in again} == {row["table_name"]: row["rows"] for row in report}


def test_refresh_derives_cleaned_rows_only_for_changed_studies(spark, scratch, monkeypatch):
    stored = raw_df(spark, [snapshot(n, f"NCT{n}", study(f"NCT{n}"), "20260101T000000Z") for n in (1, 2)])
    build.build_tables(spark, scratch, stored)
    derived, clean = [], build.cleaned_tables
    monkeypatch.setattr(build, "cleaned_tables", lambda docs: derived.append(docs) or clean(docs))
    report = build.refresh_layers(spark, pages_df(spark, [page("p1", {"studies": [study("NCT2"), study("NCT3")]})]), scratch, stored)
    figures = {row["table_name"]: tuple(row)[1:] for row in report.collect()}
    assert figures["silver_studies"] == figures["current_studies"] == (3, 2, 1)
    assert [sorted(row["nct_id"] for row in docs.collect()) for docs in derived] == [["NCT2", "NCT3"]]

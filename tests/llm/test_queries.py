"""Jobs over whole tables: held-out accuracy, odd rows, empty tables and the pipeline."""

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trialframe.llm import queries as Q
from trialframe.llm import toxicity
from trialframe.llm.reference_sql import RANKED_DOCUMENTS

JOBS = [
    Q.shards, Q.documents_without_repeats, Q.main_texts, Q.toxic_documents, Q.document_quality, Q.document_probabilities,
    Q.near_duplicate_vectors, Q.near_duplicate_documents, Q.mixing_rates, Q.document_languages,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_odd_tables_give_one_row_for_each_row(spark, data_root, job):
    folder = f"{data_root}/odd"
    table = {Q.main_texts: "pages", Q.near_duplicate_vectors: "embeddings"}.get(job, "documents")
    assert job(spark, folder).count() == Q.table(spark, folder, table).count()


def test_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = Q.document_quality(spark, folder).where("held_out").join(Q.table(spark, folder, "labels"), "doc_id")
    right, good_lost = rows.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count_if((F.col("quality") == 1) & (F.col("predicted") == 0))).first()
    assert right > 0.97 and good_lost <= 2


def test_toxic_documents_are_told_from_clean_ones(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = Q.toxic_documents(spark, folder).join(Q.table(spark, folder, "labels").withColumnRenamed("toxic", "truth"), "doc_id")
    found, clean_flagged = rows.agg(
        F.avg(F.when(F.col("truth") == 1, F.col("toxic").cast("int"))), F.avg(F.when(F.col("truth") == 0, F.col("toxic").cast("int")))
    ).first()
    assert found > 0.85 and clean_flagged < 0.01


def test_toxic_documents_are_told_apart_when_held_out(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = Q.table(spark, folder, "documents"), Q.table(spark, folder, "labels").withColumnRenamed("toxic", "truth")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train_toxicity(docs, labels.where(~unseen), "truth")
    rows = toxicity.toxicity_scores(docs, model).join(labels.where(unseen), "doc_id")
    found, clean_flagged = rows.agg(
        F.avg(F.when(F.col("truth") == 1, F.col("toxic").cast("int"))), F.avg(F.when(F.col("truth") == 0, F.col("toxic").cast("int")))
    ).first()
    assert found > 0.85 and clean_flagged < 0.03


def test_pipeline_on_odd_and_on_empty_tables(spark, data_root, scratch):
    kept = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert kept.count() > 0 and {"doc_id", "text", "shard", "slot"} <= set(kept.columns)
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        Q.table(spark, f"{data_root}/sf0.001", name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
    for job in [*JOBS, Q.documents_with_test_items, Q.ranked_documents]:
        assert job(spark, scratch).count() == 0, job.__name__


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = Q.document_languages(spark, folder).where("held_out").join(Q.table(spark, folder, "documents"), "doc_id")
    assert rows.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.99


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ranked_documents_match_reference_sql(spark, data_root, tables):
    got = sorted(tuple(row) for row in Q.ranked_documents(spark, f"{data_root}/{tables}").collect())
    with duckdb.connect() as con:
        for name in ("documents", "benchmark"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_root}/{tables}/{name}.parquet'")
        assert got == sorted(con.execute(RANKED_DOCUMENTS).fetchall())


def test_mixing_repeats_documents_and_drops_none(spark, data_root):
    assert Q.mixing_rates(spark, f"{data_root}/sf0.01").where("copies < 1").count() == 0

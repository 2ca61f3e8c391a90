"""The termination-risk model's held-out quality, and the shape of the physical plans."""

import json
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from trialframe.operators import landing as L
from trialframe.operators import risk as RK
from trialframe.operators import snapshots as H
from trialframe.plans import current, history, landing
from trialframe.sources.tables import raw_pages, raw_studies


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_risk_model_scores_all_and_beats_chance_on_held_out(spark, data_root, scratch):
    docs = H.current_documents(raw_studies(spark, f"{data_root}/sf0.1"))
    model, features, auc = RK.fit_termination_risk(docs, f"{scratch}/model")
    labelled = features.where(F.col("label").isNotNull() & F.col("held_out"))
    positives = labelled.where("label = 1").count()
    negatives = labelled.where("label = 0").count()
    if positives >= 50 and negatives >= 50:
        assert auc is not None and auc >= 0.65, auc
    scores = RK.score(PipelineModel.load(f"{scratch}/model"), features)
    rows = scores.collect()
    assert len(rows) == docs.count()
    assert all(0.0 <= r["risk"] <= 1.0 for r in rows)
    again = {r["nct_id"]: r["risk"] for r in RK.score(model, features).collect()}
    assert all(abs(again[r["nct_id"]] - r["risk"]) < 1e-12 for r in rows)


def test_risk_metrics_are_written(spark, data_root, scratch):
    current.termination_risk_model(spark, f"{data_root}/sf0.01", model_path=f"{scratch}/m").count()
    text = "".join(open(os.path.join(f"{scratch}/m_metrics", f)).read() for f in os.listdir(f"{scratch}/m_metrics") if f.startswith("part"))
    assert "held_out_auc" in json.loads(text)


def test_no_row_at_a_time_python_in_core_jobs(spark, sf001):
    for job in [current.recruiting_count, current.silver_studies, landing.load_outcomes, history.study_versions]:
        text = plan_text(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_current_rows_prune_payload_and_aggregate_partially(spark, sf001):
    text = plan_text(H.current_studies(raw_studies(spark, sf001)))
    assert "source_payload" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "partial_max_by" in text
    assert "Window" not in text


def test_load_path_uses_aggregations_not_windows(spark, sf001):
    outcomes = L.load_outcomes(L.study_keys(raw_pages(spark, sf001)), raw_studies(spark, sf001))
    text = plan_text(outcomes)
    assert "Window" not in text
    assert "partial_min" in text


def test_top_k_keeps_k_rows_per_partition(spark, sf001):
    text = plan_text(current.top_sponsors(spark, sf001))
    assert "TakeOrderedAndProject" in text or "limit=10" in text.replace(" ", "")


def test_analytics_read_only_needed_columns(spark, sf001):
    text = plan_text(current.trial_duration(spark, sf001))
    schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "extracted_at" not in schema

"""Risk that a study ends terminated rather than completed, learned from finished studies.

A logistic regression over design features only (phases, study type,
sponsor class, intervention types, site, country and condition counts,
enrollment); never status, dates, results or the id. Studies whose id ends
in 0 or 1 are held out for evaluation and never used in fitting.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.functions import json as J
from trialframe.functions.text import clean_code
from trialframe.operators import gold as G
from trialframe.operators import silver as S

DOC = "doc"
NUMERIC_FEATURES = ["log_sites", "log_countries", "log_conditions", "log_enrollment", "enrollment_missing"]
# Tokens are hashed: every one counts, and no vocabulary is gathered.
TOKEN_FEATURES = 1 << 14


def risk_features(docs: DataFrame) -> DataFrame:
    """Per current study: nct_id, label (1 terminated, 0 completed, else NULL), held_out, tokens, numbers."""
    fields = S.silver_fields()
    empty = F.array().cast("array<string>")
    phases = F.coalesce(F.array_distinct(S.clean_strings(J.array_at(DOC, S.PHASES), clean_code)), empty)
    types = F.coalesce(G.intervention_types_of(), empty)
    tokens = F.concat(
        F.transform(phases, lambda p: F.concat(F.lit("phase="), p)),
        F.transform(types, lambda t: F.concat(F.lit("intervention="), t)),
        F.array(F.concat(F.lit("type="), F.coalesce(fields["study_type"], F.lit("NONE")))),
        F.array(F.concat(F.lit("sponsor_class="), F.coalesce(fields["lead_sponsor_class"], F.lit("NONE")))),
    )
    status = fields["overall_status"]
    label = F.when(status == "TERMINATED", 1.0).when(status == "COMPLETED", 0.0)
    enrollment = fields["enrollment"]
    return docs.select(
        "nct_id",
        label.alias("label"),
        F.substring("nct_id", -1, 1).isin("0", "1").alias("held_out"),
        tokens.alias("tokens"),
        F.log1p(J.count_at(DOC, S.LOCATIONS)).alias("log_sites"),
        F.log1p(F.coalesce(J.length(G.countries()), F.lit(0))).alias("log_countries"),
        F.log1p(F.coalesce(J.length(G.conditions()), F.lit(0))).alias("log_conditions"),
        F.log1p(F.greatest(F.coalesce(enrollment, F.lit(0)), F.lit(0))).alias("log_enrollment"),
        enrollment.isNull().cast("double").alias("enrollment_missing"),
    )


def risk_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="token_vec", binary=True, numFeatures=TOKEN_FEATURES),
            VectorAssembler(inputCols=["token_vec", *NUMERIC_FEATURES], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )


def fit_termination_risk(docs: DataFrame, model_path: str) -> tuple[PipelineModel, DataFrame, float | None]:
    """Fit on labelled, not held-out studies; save the model; return it, the features and held-out AUC."""
    features = risk_features(docs).cache()
    train = features.where(F.col("label").isNotNull() & ~F.col("held_out"))
    model = risk_pipeline().fit(train)
    model.write().save(model_path)
    held = features.where(F.col("label").isNotNull() & F.col("held_out"))
    scored = model.transform(held)
    labels = {r["label"] for r in held.select("label").distinct().collect()}
    auc = None
    if labels == {0.0, 1.0}:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    return model, features, auc


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("nct_id", vector_to_array("probability")[1].alias("risk"))


def termination_risk(docs: DataFrame, model_path: str) -> DataFrame:
    """Scores for every current study; the model and its held-out AUC are written beside ``model_path``."""
    model, features, auc = fit_termination_risk(docs, model_path)
    spark = docs.sparkSession
    spark.createDataFrame([(json.dumps({"held_out_auc": auc}),)], "metrics string").write.text(f"{model_path}_metrics")
    return score(model, features)

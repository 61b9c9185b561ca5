"""Escalation likelihood of open alerts, learned from settled ones.

Settled alerts (CLOSED or ESCALATED) are the training set: label 1 when the
alert was escalated. Features are what is known when an alert is raised (unit,
type, origin, amount, rating): reviews and the level they lead to decide the
outcome, so they would give it away in training and mislead for open alerts. A
logistic regression is fitted with Spark ML, which trains with distributed
aggregation, and every alert still in a queue gets an ``escalation_score`` that
orders review queues.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwright.operators.alerts import AWAITING, CLOSED, ESCALATED, RATINGS, dispose_alerts
from screenwright.session import job_folder
from screenwright.sources.writers import save_table

CATEGORICAL = ["business_unit", "alert_type", "origin"]
NUMERIC = ["log_amount", "rating"]


def alert_features(alerts: DataFrame, reviews: DataFrame, unit_policy: DataFrame) -> DataFrame:
    """One row per alert: disposition, label (when settled) and model features."""
    disp = dispose_alerts(alerts, reviews, unit_policy)
    rating = F.coalesce(F.array_position(F.array(*[F.lit(r) for r in RATINGS]), F.col("risk_rating")), F.lit(0))
    base = alerts.select("alert_id", *CATEGORICAL,
                         F.log1p(F.coalesce(F.col("amount"), F.lit(0.0))).alias("log_amount"),
                         rating.cast("double").alias("rating"))
    return (base.join(disp, "alert_id")
            .withColumn("label", F.when(F.col("disposition") == ESCALATED, 1.0)
                        .when(F.col("disposition") == CLOSED, 0.0)))


def escalation_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, enc, asm, lr])


def fit_escalation_model(features: DataFrame):
    """Fit on settled alerts; None when they hold fewer than two classes."""
    train = features.where(F.col("label").isNotNull())
    classes = train.agg(F.countDistinct("label")).first()[0]
    if classes < 2:
        return None
    return escalation_pipeline().fit(train)


def score_alerts(model, features: DataFrame) -> DataFrame:
    """``escalation_score`` (probability of escalation) for each row of ``features``."""
    if model is None:
        rate = features.agg(F.avg("label")).first()[0] or 0.0
        return features.withColumn("escalation_score", F.lit(float(rate)))
    scored = model.transform(features)
    return scored.withColumn("escalation_score", vector_to_array("probability")[1])


def alert_escalation_scores(alerts: DataFrame, reviews: DataFrame, unit_policy: DataFrame) -> DataFrame:
    """Escalation likelihood of every alert still awaiting review."""
    feats = save_table(alert_features(alerts, reviews, unit_policy), job_folder(alerts.sparkSession, "alert-features"))
    model = fit_escalation_model(feats)
    open_ = feats.where(F.col("disposition").isin(*AWAITING))
    return score_alerts(model, open_).select(
        "alert_id", "business_unit", F.col("level").cast("int").alias("level"),
        F.col("disposition").alias("queue"), F.col("escalation_score").cast("double"))

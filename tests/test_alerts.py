"""Alert review jobs against a plain-Python statement of the review rule, and SQL."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from screenwright.operators import escalation
from tests.oracle import assert_same, duck


def walk(alert, reviews, policy):
    """The review rule for one alert, written out step by step."""
    start, r1, r2 = policy.get(alert["business_unit"], (1, 2, 2))
    need = {1: r1, 2: r2, 3: 1}
    for level in range(min(start, 3), 4):
        at = sorted((r for r in reviews if r["level"] == level), key=lambda r: (r["reviewed_at"], r["review_id"]))
        seen, taken = set(), []
        for r in at:
            if r["reviewer_id"] not in seen:
                seen.add(r["reviewer_id"])
                taken.append(r["outcome"].strip().lower())
        first, rest = taken[:need[level]], taken[need[level]:]
        if len(first) < need[level]:
            return level, "OPEN"
        if any(o not in ("positive", "false") for o in first):
            return level, "INQUIRY"
        if all(o == "false" for o in first):
            return level, "CLOSED"
        if all(o == "positive" for o in first):
            continue
        if not rest:
            return level, "SUPERVISOR"
        if rest[0] == "false":
            return level, "CLOSED"
        if rest[0] != "positive":
            return level, "INQUIRY"
    return 3, "ESCALATED"


def test_escalation_features_are_known_when_the_alert_is_raised(spark, medium):
    t = spark.read.parquet
    alerts, reviews = t(f"{medium}/alerts.parquet"), t(f"{medium}/alert_reviews.parquet")
    policy = t(f"{medium}/unit_policy.parquet")
    inputs = ["alert_id", *escalation.CATEGORICAL, *escalation.NUMERIC]
    with_reviews = escalation.alert_features(alerts, reviews, policy).select(inputs)
    without = escalation.alert_features(alerts, reviews.limit(0), policy).select(inputs)
    assert with_reviews.exceptAll(without).isEmpty()


def test_escalation_scores_follow_the_escalation_rate(spark, medium):
    t = spark.read.parquet
    feats = escalation.alert_features(t(f"{medium}/alerts.parquet"), t(f"{medium}/alert_reviews.parquet"),
                                      t(f"{medium}/unit_policy.parquet"))
    settled = feats.where(F.col("label").isNotNull())
    scored = escalation.score_alerts(escalation.fit_escalation_model(settled), settled)
    mean, rate = scored.agg(F.avg("escalation_score"), F.avg("label")).first()
    assert abs(mean - rate) < 0.01


def _dispositions(folder):
    """Every alert with the level and disposition the plain-Python rule gives it, and the distinct reviews."""
    alerts = pq.read_table(f"{folder}/alerts.parquet").to_pylist()
    rows = pq.read_table(f"{folder}/alert_reviews.parquet").to_pylist()
    unique = list({tuple(sorted(r.items())): r for r in rows}.values())
    policy = {p["business_unit"]: (p["start_level"], p["level1_reviews"], p["level2_reviews"])
              for p in pq.read_table(f"{folder}/unit_policy.parquet").to_pylist()}
    by_alert = {}
    for r in unique:
        by_alert.setdefault(r["alert_id"], []).append(r)
    for a in alerts:
        a["level"], a["disposition"] = walk(a, by_alert.get(a["alert_id"], []), policy)
    return alerts, unique

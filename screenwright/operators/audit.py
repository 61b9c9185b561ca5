"""What became of alerts: how often their hits prove right, and everything that happened to them in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwright.operators.alerts import CLOSED, ESCALATED, dispose_alerts
from screenwright.operators.messages import latest_screened_records
from screenwright.operators.screening import RECORD_KEY

EVENTS = ["landed", "screened", "raised", "reviewed"]


def measure_hit_precision(alerts: DataFrame, reviews: DataFrame, unit_policy: DataFrame, messages: DataFrame) -> DataFrame:
    """Per match reason and watch-list entry, the settled alerts with such a hit and the share that was escalated.

    An alert counts once per value, however often its record's hits repeat it.
    """
    settled = dispose_alerts(alerts, reviews, unit_policy).where(F.col("disposition").isin(ESCALATED, CLOSED))
    linked = alerts.select("alert_id", *RECORD_KEY).join(settled.select("alert_id", "disposition"), "alert_id")
    values = F.flatten(F.transform(F.col("r")["hits"], lambda h: F.array(
        F.struct(F.lit("reason").alias("kind"), h["description"].alias("value")),
        F.struct(F.lit("entry").alias("kind"), h["matchableItemId"].alias("value")))))
    hits = latest_screened_records(messages).select(*RECORD_KEY, F.array_distinct(values).alias("values"))
    each = linked.join(hits, RECORD_KEY).select("disposition", F.inline("values")).where("value is not null")
    return (each.groupBy("kind", "value").agg(F.count_if(F.col("disposition") == ESCALATED).alias("escalated"),
                                              F.count_if(F.col("disposition") == CLOSED).alias("closed"))
            .withColumn("precision", F.col("escalated") / (F.col("escalated") + F.col("closed"))))


def trace_alert_history(alerts: DataFrame, reviews: DataFrame, request_registry: DataFrame, landing_events: DataFrame,
                        messages: DataFrame) -> DataFrame:
    """Every alert's events in order of time: file landed, record screened, alert raised, and each review.

    Files and records are reduced to their first time before they meet the alerts.
    Times are kept as recorded, also where a review precedes its alert.
    """
    seen = landing_events.groupBy("file_path").agg(F.min("observed_at").alias("at"))
    landed = request_registry.join(seen, "file_path").groupBy("request_id").agg(F.min("at").alias("at"))
    screened = latest_screened_records(messages).select(*RECORD_KEY, F.col("first_seen").alias("at"))
    known = alerts.select("alert_id", *RECORD_KEY)
    parts = [known.join(landed, "request_id").select("alert_id", F.lit(0).alias("kind"), "at"),
             known.join(screened, RECORD_KEY).select("alert_id", F.lit(1).alias("kind"), "at"),
             alerts.select("alert_id", F.lit(2).alias("kind"), F.col("created_at").alias("at")),
             reviews.distinct().join(alerts.select("alert_id"), "alert_id", "left_semi").select(
                 "alert_id", F.lit(3).alias("kind"), F.col("reviewed_at").alias("at"), "review_id",
                 F.col("reviewer_id").alias("operator_id"), "level", "outcome", "evidence")]
    events = parts[3]
    for part in parts[:3]:
        events = events.unionByName(part, allowMissingColumns=True)
    order = Window.partitionBy("alert_id").orderBy("at", "kind", "review_id")  # an alert has a few reviews per level
    name = F.array(*[F.lit(e) for e in EVENTS])[F.col("kind")]
    return events.select("alert_id", (F.row_number().over(order) - 1).alias("step"), name.alias("event"),
                         F.col("at").alias("happened_at"), "operator_id", F.col("level").cast("int").alias("level"), "outcome", "evidence")

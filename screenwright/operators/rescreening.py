"""Checks of stored screening results against what was sent and against the current risk list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwright.functions.text import map_to_raw_text
from screenwright.operators.messages import latest_screened_records
from screenwright.operators.screening import RECORD_KEY, screen_names


def reconcile_screened_records(sent: DataFrame, messages: DataFrame) -> DataFrame:
    """Sent records that never returned or came back altered, and returned ones that were never sent.

    Keeps the sent record's columns in a struct ``sent`` (null for unexpected
    records), from which lost and altered records can be published again.
    """
    returned = latest_screened_records(messages).select(
        *RECORD_KEY, map_to_raw_text(F.col("r")["fileRequest"]).alias("returned_text"), F.lit(True).alias("_returned"))
    own = sent.select(*RECORD_KEY, F.struct(*sent.columns).alias("sent"))
    both = own.join(returned, RECORD_KEY, "full_outer")
    issue = (F.when(F.col("_returned").isNull(), "missing").when(F.col("sent").isNull(), "unexpected")
             .when(~F.col("returned_text").eqNullSafe(F.col("sent")["raw_text"]), "altered"))
    return both.select(*RECORD_KEY, issue.alias("issue"), F.col("sent")["raw_text"].alias("sent_text"),
                       "returned_text", "sent").where("issue is not null")


def _listed_id(hit: Column) -> Column:
    """The risk id a hit names, when it is a number."""
    return F.when(hit["matchableItemId"].rlike(r"\A[0-9]+\z"), hit["matchableItemId"].try_cast("int"))


def rescreen_stored_records(messages: DataFrame, risk_list: DataFrame) -> DataFrame:
    """Stored records whose hits no longer agree with the risk list, with the ids to add and to withdraw.

    Keeps the stored record in ``r``. An id that is still listed is never
    withdrawn, even if the entry's name has changed.
    """
    stored = F.array_sort(F.array_distinct(F.array_compact(F.transform(F.col("r")["hits"], _listed_id))))
    records = latest_screened_records(messages).select(
        *RECORD_KEY, "r", F.coalesce(stored, F.array().cast("array<int>")).alias("stored"))
    names = records.select(*RECORD_KEY, F.array(F.lit(None), F.try_element_at(F.col("r")["fileRequest"], F.lit("1"))).alias("fields"))
    current = screen_names(names, risk_list).select(*RECORD_KEY, "hit_ids")
    gone = (records.select(*RECORD_KEY, F.explode("stored").alias("risk_id"))
            .join(risk_list.select("risk_id"), "risk_id", "left_anti")
            .groupBy(*RECORD_KEY).agg(F.array_sort(F.collect_set("risk_id")).alias("gone")))
    return (records.join(current, RECORD_KEY).join(gone, RECORD_KEY, "left")
            .select(*RECORD_KEY, F.array_except("hit_ids", "stored").alias("new_ids"),
                    F.coalesce("gone", F.array().cast("array<int>")).alias("withdrawn_ids"), "r")
            .where((F.size("new_ids") > 0) | (F.size("withdrawn_ids") > 0)))


def rescreened_messages(changes: DataFrame) -> DataFrame:
    """Record messages that carry the new hits and no longer the withdrawn ones."""
    hits = F.coalesce(F.col("r")["hits"], F.array())
    kept = F.filter(hits, lambda h: ~F.coalesce(F.array_contains("withdrawn_ids", _listed_id(h)), F.lit(False)))
    added = F.transform("new_ids", lambda i: F.struct(
        i.cast("string").alias("matchId"), F.lit(None).cast("string").alias("description"),
        i.cast("string").alias("matchableItemId"), F.lit("risk").alias("decision")))
    value = F.col("r").dropFields("ok").withField("hits", F.concat(kept, added))
    return changes.select(F.encode(F.concat_ws("-", *RECORD_KEY), "UTF-8").alias("key"),
                          F.encode(F.to_json(value, {"ignoreNullFields": "false"}), "UTF-8").alias("value"))

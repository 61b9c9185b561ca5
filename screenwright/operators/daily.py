"""Daily screening of client names: only new names, and names that a change of the watch list touches.

A name stands for all records that carry it, so the work of a day follows the
day's new names and changed entries, not the records screened so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwright.functions.times import utc_date
from screenwright.operators.screening import normalized_name

OUTCOME_TYPE = "name string, day date, reason string, hit_ids array<bigint>"


def listed_spells(changes: DataFrame) -> DataFrame:
    """The days on which each watch-list entry changed: its ``name`` from ``since`` until before ``until``.

    Several changes on one day count as the last of them. ``name`` is null
    while the entry is not listed, ``until`` while the spell lasts, and
    ``name_before`` holds the name of the spell before.
    """
    state = F.max_by(F.struct("action", "name"), F.struct("changed_at", "change_id"))
    daily = changes.groupBy("risk_id", utc_date(F.col("changed_at")).alias("since")).agg(state.alias("s"))
    daily = daily.select("risk_id", "since", F.when(F.col("s.action") != "REMOVED", normalized_name(F.col("s.name"))).alias("name"))
    entry = Window.partitionBy("risk_id").orderBy("since")
    return daily.select("*", F.lead("since").over(entry).alias("until"), F.lag("name").over(entry).alias("name_before"))


def names_to_screen(new: DataFrame, known: DataFrame, spells: DataFrame, first_day, last_day) -> DataFrame:
    """Names to screen from ``first_day`` to ``last_day``, with day and reason.

    ``new`` and ``known`` hold (name, day of its first record). A new name is
    screened on that day, and any name on later days on which an entry took it or
    gave it up.
    """
    touched = (spells.where(F.col("since").between(F.lit(first_day), F.lit(last_day)))
               .select(F.col("since").alias("day"), F.explode(F.array("name", "name_before")).alias("name"))
               .where("name is not null").distinct())
    names = known.unionByName(new).withColumnRenamed("day", "first_day")
    again = touched.join(names, "name").where("first_day < day").select("name", "day", F.lit("list_change").alias("reason"))
    return new.select("name", "day", F.lit("new_name").alias("reason")).unionByName(again)


def screen_names_on_days(names: DataFrame, spells: DataFrame) -> DataFrame:
    """Each (name, day, reason) with the ids of the entries listed under the name at the end of that day, ascending."""
    listed = spells.where("name is not null").select("name", "since", "until", F.col("risk_id").cast("bigint").alias("risk_id"))
    on_list = (F.col("since") <= F.col("day")) & (F.col("until").isNull() | (F.col("until") > F.col("day")))
    hits = names.join(listed, "name").where(on_list).groupBy("name", "day").agg(F.array_sort(F.collect_set("risk_id")).alias("hit_ids"))
    return names.join(hits, ["name", "day"], "left").select(
        "name", "day", "reason", F.coalesce("hit_ids", F.array().cast("array<bigint>")).alias("hit_ids"))


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """The hits of each name by its latest screening."""
    return outcomes.groupBy("name").agg(F.max_by("hit_ids", "day").alias("hit_ids"))

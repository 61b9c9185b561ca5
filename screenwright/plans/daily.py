"""The daily screening run over client names, with the state it keeps from run to run."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.functions.times import utc_date
from screenwright.operators import daily
from screenwright.operators.intake import named_records
from screenwright.operators.screening import normalized_name
from screenwright.session import job_output
from screenwright.sources.tables import Tables
from screenwright.sources.writers import next_batch, read_batches, write_batch

RECORD_TYPE = "request_id string, record_number bigint, name string, day date, batch_id bigint"
FILE_TYPE = "request_id string, business_id string, product_id string, file_path string, day date, batch_id bigint"
SCREENED_TYPE = ("day date, request_id string, record_number bigint, name string, reason string, hit_ids array<bigint>, "
                 "batch_id bigint")


def screen_client_names_daily(spark: SparkSession, folder: str, out: str | None = None,
                              until: datetime.date | None = None) -> DataFrame:
    """Records screened per day because their name was new or the watch list changed for it; the rows of all runs.

    A run takes the days after the last run with the same ``out``, up to
    ``until`` (by default the last day of the tables), and gives the same rows
    whether it takes them one by one or together. Without a new day it changes
    nothing. ``outcomes`` under ``out`` keeps what each name's screenings found,
    and :func:`record_outcomes` reads from it the hits of every record. A file
    registered after its day was screened counts as arrived on the next run's
    first day. ``runs`` is written last: a run that broke off is repeated under
    its old number and replaces what it had written.
    """
    t, root = Tables(spark, folder), job_output(spark, out, "daily")
    run = next_batch(spark, f"{root}/runs")
    arrivals = t.landing_events.groupBy("file_path").agg(utc_date(F.min("observed_at")).alias("day"))
    landed = arrivals.agg(F.min("day"), F.max("day")).first()
    changed = t.risk_list_changes.agg(utc_date(F.min("changed_at")), utc_date(F.max("changed_at"))).first()
    days = [d for d in (*landed, *changed) if d is not None]
    if run:
        first = read_batches(spark, f"{root}/runs").agg(F.max("last_day")).first()[0] + datetime.timedelta(days=1)
    else:
        first = min(days, default=datetime.date.max)
    last = until or max(days, default=datetime.date.min)
    if first <= last:
        day = F.greatest(F.coalesce("day", F.lit(landed[0]), F.lit(first)), F.lit(first))
        files = t.request_registry.join(arrivals, "file_path", "left").select(
            "request_id", "business_id", "product_id", "file_path", day.alias("day")).where(F.col("day") <= F.lit(last))
        if run:
            taken = read_batches(spark, f"{root}/files", FILE_TYPE).where(F.col("batch_id") < run)
            files = files.join(taken.select("request_id", "file_path"), ["request_id", "file_path"], "left_anti")
        _screen_days(t, files, root, run, first, last)
        write_batch(spark.createDataFrame([(first, last)], "first_day date, last_day date"), f"{root}/runs", run)
    elif not run:
        return spark.createDataFrame([], SCREENED_TYPE).drop("batch_id")
    return read_batches(spark, f"{root}/screened", SCREENED_TYPE).drop("batch_id")


def _screen_days(t: Tables, files: DataFrame, root: str, run: int, first: datetime.date, last: datetime.date) -> None:
    """Screen the names that need it from ``first`` to ``last``, with ``files`` as the newly arrived ones."""
    spark, current = t.spark, F.col("batch_id") == run
    write_batch(files, f"{root}/files", run)
    files = read_batches(spark, f"{root}/files", FILE_TYPE).where(current).drop("batch_id")
    records = named_records(t.file_lines, files).join(files.select("request_id", "file_path", "day"), ["request_id", "file_path"])
    write_batch(records.select("request_id", "record_number", normalized_name(F.col("fields")[1]).alias("name"), "day"),
                f"{root}/records", run)
    records = read_batches(spark, f"{root}/records", RECORD_TYPE)

    new = records.where(current).groupBy("name").agg(F.min("day").alias("day"))
    known = spark.createDataFrame([], "name string, day date")
    if run:
        earlier = read_batches(spark, f"{root}/outcomes", f"{daily.OUTCOME_TYPE}, batch_id bigint").where(F.col("batch_id") < run)
        known = earlier.where("reason = 'new_name'").select("name", "day")
        new = new.join(known, "name", "left_anti")
    spells = daily.listed_spells(t.risk_list_changes)
    names = daily.names_to_screen(new, known, spells, first, last)
    write_batch(daily.screen_names_on_days(names, spells), f"{root}/outcomes", run)
    outcomes = read_batches(spark, f"{root}/outcomes", f"{daily.OUTCOME_TYPE}, batch_id bigint").where(current).drop("batch_id")
    rows = records.select("request_id", "record_number", "name", F.col("day").alias("arrived")).join(outcomes, "name").where("arrived <= day")
    write_batch(rows.select("day", "request_id", "record_number", "name", "reason", "hit_ids"), f"{root}/screened", run)


def record_outcomes(spark: SparkSession, out: str, day: datetime.date | None = None) -> DataFrame:
    """Every record that :func:`screen_client_names_daily` has taken into ``out``, with its name's latest hits.

    With ``day``, the state at the end of that day. Records that came with a
    known name have that name's outcome, without a screening of their own.
    """
    records = read_batches(spark, f"{out}/records", RECORD_TYPE).drop("batch_id")
    outcomes = read_batches(spark, f"{out}/outcomes", f"{daily.OUTCOME_TYPE}, batch_id bigint").drop("batch_id")
    if day is not None:
        records, outcomes = records.where(F.col("day") <= F.lit(day)), outcomes.where(F.col("day") <= F.lit(day))
    return records.join(daily.latest_outcomes(outcomes), "name", "left").select("request_id", "record_number", "name", "hit_ids")


# The result of all days stated in DuckDB SQL over the same tables; the tests compare the job with it.

DAILY_SCREENINGS_SQL = r"""
WITH l AS (
  SELECT file_path, line, rank() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1 AS idx,
         count(*) OVER (PARTITION BY file_path) AS n
  FROM file_lines),
a AS (SELECT file_path, min(observed_at AT TIME ZONE 'UTC')::DATE AS day FROM landing_events GROUP BY file_path),
r AS (SELECT g.request_id, l.idx AS record_number, coalesce(a.day, (SELECT min(day) FROM a)) AS day,
             lower(trim(regexp_replace(nfc_normalize(string_split(l.line, '|')[2]), '\s+', ' ', 'g'))) AS name
      FROM request_registry g JOIN l ON l.file_path = g.file_path LEFT JOIN a ON a.file_path = g.file_path
      WHERE l.idx BETWEEN 1 AND l.n - 2 AND len(string_split(l.line, '|')) = 13),
c AS (SELECT *, (changed_at AT TIME ZONE 'UTC')::DATE AS day FROM risk_list_changes),
d AS (SELECT unnest(generate_series(least((SELECT min(day) FROM c), (SELECT min(day) FROM a)),
                                    greatest((SELECT max(day) FROM c), (SELECT max(day) FROM a)), INTERVAL 1 DAY))::DATE AS day),
s AS (SELECT d.day, c.risk_id, CASE WHEN c.action <> 'REMOVED'
               THEN lower(trim(regexp_replace(nfc_normalize(c.name), '\s+', ' ', 'g'))) END AS name
      FROM d JOIN c ON c.day <= d.day
      QUALIFY row_number() OVER (PARTITION BY d.day, c.risk_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1),
h AS (SELECT day, name, list(risk_id ORDER BY risk_id) AS ids FROM s WHERE name IS NOT NULL GROUP BY day, name),
t AS (SELECT DISTINCT c.day, s.name FROM c JOIN s ON s.risk_id = c.risk_id AND s.day IN (c.day, c.day - 1)
      WHERE s.name IS NOT NULL),
f AS (SELECT name, min(day) AS first_day FROM r GROUP BY name),
o AS (SELECT r.day, r.request_id, r.record_number, r.name, 'new_name' AS reason
      FROM r JOIN f USING (name) WHERE r.day = f.first_day
      UNION ALL
      SELECT t.day, r.request_id, r.record_number, r.name, 'list_change'
      FROM t JOIN f USING (name) JOIN r ON r.name = t.name AND r.day <= t.day WHERE f.first_day < t.day)
SELECT o.day, o.request_id, o.record_number::BIGINT AS record_number, o.name, o.reason, coalesce(h.ids, [])::BIGINT[] AS hit_ids
FROM o LEFT JOIN h ON h.day = o.day AND h.name = o.name
"""

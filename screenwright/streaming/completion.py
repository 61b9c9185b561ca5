"""Request completion stream: follow provider answers until every valid record is screened.

Per request the job keeps, across micro-batches, the first successful answer
time of every record (a state table written per batch, in buckets of requests).
After each batch it recomputes the touched requests from their buckets: the distinct count, and the
moment the running count first reached the request's total. Replays rewrite
their own batch, so no record is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screenwright.operators.ranking import rank_in_group
from screenwright.sources.writers import read_batches, write_batch
from screenwright.streaming.results import in_buckets_of, request_bucket

# Bucket width, in microseconds, for ranking a request's answers by time (one hour).
TIME_BUCKET_MICROS = 3_600 * 1_000_000
STATE_TYPE = "request_id string, record_number bigint, responded_at timestamp, bucket int, batch_id bigint"


def completion_status(signals: DataFrame, totals: DataFrame) -> DataFrame:
    """Per request: processed, total, completed and completion time.

    ``signals`` holds ``(request_id, record_number, responded_at)`` of
    successful answers (repeats allowed); ``totals`` holds ``(request_id,
    total_records)``. A record counts from its first answer; the request
    completes at the time of its ``total_records``-th first answer.
    """
    first = signals.groupBy("request_id", "record_number").agg(F.min("responded_at").alias("first_at"))
    timed = first.withColumn("_t", F.unix_micros("first_at"))
    ranked = rank_in_group(timed, ["request_id"], "_t", TIME_BUCKET_MICROS, out_col="_rank")
    with_total = ranked.join(totals, "request_id", "left")
    per = with_total.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("processed"),
        F.first("total_records").cast("bigint").alias("total_records"),
        F.max(F.when(F.col("_rank") <= F.col("total_records"), F.col("first_at"))).alias("_reach"))
    completed = F.coalesce(F.col("processed") >= F.col("total_records"), F.lit(False))
    return per.select("request_id", "total_records", "processed", completed.alias("completed"),
                      F.when(completed, F.col("_reach")).alias("completed_at"))


def completion_batch(spark: SparkSession, state: str, out: str, totals: DataFrame,
                     answers: DataFrame, batch_id: int) -> None:
    ok = answers.where(F.col("error").isNull()).select("request_id", "record_number", "responded_at")
    first = ok.groupBy("request_id", "record_number").agg(F.min("responded_at").alias("responded_at"))
    write_batch(first.withColumn("bucket", request_bucket()), state, batch_id, ["bucket"], spread=[F.col("record_number") % 16])
    touched = ok.select("request_id").distinct()
    stored = read_batches(spark, state, STATE_TYPE)
    signals = in_buckets_of(stored, touched).join(touched, "request_id", "left_semi")
    write_batch(completion_status(signals, totals), out, batch_id)


def start_completion(spark: SparkSession, answers: DataFrame, totals: DataFrame, state: str, out: str,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the completion job over a stream of provider answers."""
    totals = totals.cache()
    writer = (answers.writeStream
              .foreachBatch(lambda df, bid: completion_batch(spark, state, out, totals, df, bid))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_completion(spark: SparkSession, out: str) -> DataFrame:
    """Latest status per request."""
    rows = read_batches(spark, out)
    last = rows.groupBy("request_id").agg(F.max_by(
        F.struct("total_records", "processed", "completed", "completed_at"), "batch_id").alias("s"))
    return last.select("request_id", "s.total_records", "s.processed", "s.completed", "s.completed_at")

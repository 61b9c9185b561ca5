"""File-event stream: one create event per new, well-named landing file.

Watcher events arrive as a stream; each micro-batch keeps the first create
of every well-named path and drops paths already emitted in earlier
batches (an anti-join against the emitted-events table), so a path seen
again, even after a restart, is not emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screenwright.operators.landing import new_file_events
from screenwright.sources.writers import read_batches, table_exists, write_batch

FILE_EVENT_COLUMNS = ["business_id", "product_id", "file_path", "timestamp", "event_type"]
FILE_EVENT_VALUE = "businessId string, productId string, filePath string, timestamp string, eventType string"


def emit_batch(spark: SparkSession, out: str, events: DataFrame, batch_id: int) -> None:
    fresh = new_file_events(events)
    if table_exists(spark, out):
        # A replayed batch may find its own earlier output: only older batches count as emitted.
        earlier = _events(read_batches(spark, out).where(f"batch_id < {batch_id}")).select("file_path")
        fresh = fresh.join(earlier, "file_path", "left_anti")
    names = [field.split()[0] for field in FILE_EVENT_VALUE.split(", ")]
    value = F.to_json(F.struct(*[F.col(c).alias(n) for c, n in zip(FILE_EVENT_COLUMNS, names)]))
    write_batch(fresh.select(F.encode("event_type", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value")), out, batch_id)


def start_new_file_events(spark: SparkSession, events: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Publish one file event per new well-named path to the ``out`` table (keyed by event type)."""
    writer = (events.writeStream.foreachBatch(lambda df, bid: emit_batch(spark, out, df, bid))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _events(messages: DataFrame) -> DataFrame:
    values = messages.select(F.from_json(F.decode("value", "UTF-8"), FILE_EVENT_VALUE).alias("v")).select("v.*")
    return values.toDF(*FILE_EVENT_COLUMNS)


def read_file_events(spark: SparkSession, out: str) -> DataFrame:
    """The published events, their values taken apart."""
    return _events(read_batches(spark, out))

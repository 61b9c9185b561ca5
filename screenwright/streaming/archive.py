"""Archive of delivered screened records as JSON files that other tools can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from screenwright.operators.messages import MESSAGE_ID, dead_letters, with_record_value
from screenwright.operators.results import RESULT_COLUMNS, flatten_results
from screenwright.sources.messages import MESSAGE_TYPE
from screenwright.sources.writers import read_batches, table_exists, write_batch

ARCHIVE_COLUMNS = [*MESSAGE_ID, *[c for c in RESULT_COLUMNS if c not in ("file_name", "field_length", "post_filter_applied")]]


def archive_rows(messages: DataFrame) -> DataFrame:
    """One row per hit of every delivered message that holds a JSON object."""
    parsed = with_record_value(messages.dropDuplicates(MESSAGE_ID)).where("v.ok").withColumnRenamed("v", "r")
    return flatten_results(parsed, carry=tuple(MESSAGE_ID)).select(*ARCHIVE_COLUMNS)


def archive_schema(spark: SparkSession) -> T.StructType:
    return archive_rows(spark.createDataFrame([], MESSAGE_TYPE)).schema


def archive_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> None:
    """Write one micro-batch; a message that an earlier batch has archived is left out.

    Earlier messages are known by a small table of their ids, so the archive itself is never read here.
    """
    write_batch(dead_letters(batch), f"{out}/dead_letters", batch_id)
    rows = archive_rows(batch)
    if table_exists(spark, f"{out}/archived_ids"):
        earlier = read_batches(spark, f"{out}/archived_ids").where(F.col("batch_id") < batch_id)
        rows = rows.join(earlier.select(*MESSAGE_ID), MESSAGE_ID, "left_anti")
    write_batch(rows.select(*ARCHIVE_COLUMNS), f"{out}/archive", batch_id, fmt="json")
    write_batch(batch.select(*MESSAGE_ID).distinct(), f"{out}/archived_ids", batch_id)


def start_archive(spark: SparkSession, messages: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Append every new message to the archive under ``out``, resuming from the checkpoint there."""
    writer = (messages.writeStream.foreachBatch(lambda df, bid: archive_batch(spark, out, df, bid))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """The archived rows of all micro-batches."""
    schema = T.StructType([*archive_schema(spark).fields, T.StructField("batch_id", T.LongType())])
    return read_batches(spark, f"{out}/archive", schema, "json").select(*ARCHIVE_COLUMNS)

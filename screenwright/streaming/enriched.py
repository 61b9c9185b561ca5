"""Enriched-file stream: JSON-lines files returned by an outside party, into the result table.

Files arrive in a folder; each line is one screened record. Lines that are
not JSON objects go to a dead-letter table; the rest are post-filtered and
flattened like the screened-record topic. Every row keeps its arrival order
(micro-batch, file, line), and readers keep the latest written copy of each
record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screenwright.functions.messages import parse_json_value, routable_request, RECORD_VALUE_TYPE
from screenwright.operators.results import flatten_results
from screenwright.sources.writers import read_batches, write_batch

RECORDS_PER_FILE = 100_000
ENRICHED_COLUMNS = ["request_id", "business_id", "product_id", "record_number", "total_records", "raw_text",
                    "post_filter_applied", "hit_index", "match_id", "matchable_item_id", "decision"]


def stream_enriched_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the JSON-lines files arriving in ``folder``, with their file and position."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select("value", F.col("_metadata.file_path").alias("source_file"),
                                      F.col("_metadata.file_block_start").alias("_split"))


def enriched_batch(root: str, lines: DataFrame, batch_id: int) -> None:
    """Store one arrival batch; a line's position in its file split orders copies of a record."""
    parsed = (lines.withColumn("_row", F.monotonically_increasing_id())
              .withColumn("v", parse_json_value(F.col("value"), RECORD_VALUE_TYPE)))
    write_batch(parsed.where(~F.col("v")["ok"]).select("source_file", "value"), f"{root}/dead_letters", batch_id)
    v = F.col("v")
    kept = parsed.where(v["ok"] & routable_request(v["requestId"]) & v["recordNumber"].isNotNull()).select(
        F.col("v").alias("r"),
        F.struct(F.lit(batch_id).alias("batch"), "source_file", "_split", "_row").alias("copy_order"))
    flat = flatten_results(kept, carry=("copy_order",))
    write_batch(flat.withColumn("p_request", F.col("request_id")), f"{root}/results", batch_id, ["p_request"],
                spread=[F.floor(F.col("record_number") / RECORDS_PER_FILE)])


def start_enriched_files(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    writer = (lines.writeStream.foreachBatch(lambda df, bid: enriched_batch(root, df, bid))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_enriched_results(spark: SparkSession, root: str) -> DataFrame:
    """Result rows of the latest written copy of each record."""
    rows = read_batches(spark, f"{root}/results")
    latest = Window.partitionBy("request_id", "record_number")
    return (rows.withColumn("_latest", F.max("copy_order").over(latest))
            .where(F.col("copy_order") == F.col("_latest"))
            .select(*ENRICHED_COLUMNS).distinct())

"""Landing-folder readers: file listings and line scans of framed text files.

``scan_text_lines`` turns a folder of text files into the line table every
intake job takes, ``(file_path, byte_offset, line)``, reading many files in
one scan. Offsets are rebuilt per file split: the split's start plus the
bytes of the split's earlier lines. Within one file they increase in line
order, which is all that numbering needs, and the window that sums them is
bounded by the split size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenwright.functions.names import file_name

LANDING_EVENT_TYPE = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("observed_at", T.TimestampType()),
])


def scan_text_lines(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """Every line of the matching files under ``path`` as ``(file_path, byte_offset, line)``."""
    raw = (spark.read.option("pathGlobFilter", glob).text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_row")))
    earlier = Window.partitionBy("file_path", "_split").orderBy("_row") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("_split") + F.coalesce(F.sum(F.octet_length("line") + 1).over(earlier), F.lit(0))
    return raw.select("file_path", offset.cast("bigint").alias("byte_offset"), "line")


def list_landed_files(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """Files present in the landing folder, without reading their content."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
            .select(F.col("path").alias("file_path"), file_name(F.col("path")).alias("file_name"),
                    F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes")))


def stream_landed_files(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """New files of the landing folder as a stream of create events (each path offered once)."""
    listing = (spark.readStream.format("binaryFile").option("pathGlobFilter", glob)
               .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY").load(path))
    return listing.select(F.col("path").alias("file_path"), F.lit("ENTRY_CREATE").alias("event_type"),
                          F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"),
                          F.current_timestamp().alias("observed_at"))

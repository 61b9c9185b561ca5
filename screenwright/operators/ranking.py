"""Exact ranking inside groups of any size.

A plain ``rank().over(partitionBy(g).orderBy(o))`` sorts a whole group in
one task. Here the order key is cut into buckets of ``bucket_width``; each
(group, bucket) is ranked on its own and shifted by the row count of the
group's earlier buckets, taken from a small per-bucket table. Groups of any
size spread over many tasks and the numbers are exactly those of the
single-window form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, order_col: str, folder: str) -> DataFrame:
    """Add ``position``, counting all rows from 1 in the order of ``order_col``, without one task seeing them all.

    The rows are written to ``folder`` in ranges; a range's rows are numbered by
    themselves and follow the rows of the ranges before it.
    """
    spark = df.sparkSession
    df.repartitionByRange(order_col).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(order_col))
    return rows.join(starts, "_range").withColumn("position", F.col("_start") + inside).drop("_range", "_start")


def rank_in_group(df: DataFrame, group_cols: Sequence[str], order_col: str,
                  bucket_width: int, out_col: str = "rank",
                  group_total_col: str | None = None,
                  attach: DataFrame | None = None, attach_how: str = "inner") -> DataFrame:
    """Add ``out_col`` = 1 + number of rows of the group with a smaller ``order_col``.

    ``group_total_col``, when given, receives the group's row count.
    ``attach``, when given, is a per-group table (keyed by ``group_cols``)
    joined into the small per-bucket table: only its groups are kept and its
    columns travel to every row without a second join on the big side;
    ``attach_how="left"`` keeps groups it lacks (their columns null).
    """
    g = list(group_cols)
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width))
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    cols = [*g, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")]
    if group_total_col:
        cols.append(F.sum("_n").over(Window.partitionBy(*g)).alias(group_total_col))
    starts = counts.select(*cols)
    if attach is not None:
        starts = starts.join(attach, g, attach_how)
    in_bucket = Window.partitionBy(*g, "_bucket").orderBy(order_col)
    return (with_bucket.join(starts, [*g, "_bucket"])
            .withColumn(out_col, (F.col("_start") + F.rank().over(in_bucket)).cast("bigint"))
            .drop("_bucket", "_start"))

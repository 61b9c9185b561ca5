"""Shards of bounded size by extendible hashing.

Rows are placed by the leading bits of a hash. A directory holds one entry per
bit prefix, and only a bucket above the byte limit is split on another bit, so
shards come out between half full and full whatever the sizes of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwright.session import job_folder

SPARE_BITS = 3


def _bits(hashed: str, offset: int, count: int) -> Column:
    """``count`` bits of a 64-bit hash column from ``offset``, as a number."""
    return F.shiftrightunsigned(F.shiftleft(hashed, offset), 64 - count)


def _directory(rows: DataFrame, offset: int, max_bytes: int) -> tuple[DataFrame, int, bool]:
    """The directory over the next bits: ``slot``, ``bits`` (the shard's own prefix), ``fits``.

    Sizes are summed once per slot. Each slot then adds its bytes to all of its
    prefixes, and takes the shortest prefix whose bucket fits.
    """
    total = rows.agg(F.sum("_bytes")).first()[0] or 0
    count = min(30, 64 - offset, max(1, math.ceil(math.log2(max(1, total / max_bytes)))) + SPARE_BITS)
    cells = rows.groupBy(_bits("_hash", offset, count).alias("slot")).agg(
        F.sum("_bytes").alias("bytes"), F.count(F.lit(1)).alias("n"))
    name = F.lpad(F.bin("slot"), count, "0")
    paths = cells.select("slot", "bytes", "n", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(count)), lambda d: F.substring(name, F.lit(1), d))).alias("bits"))
    buckets = paths.groupBy("bits").agg(F.sum("bytes").alias("size"), F.sum("n").alias("rows"))
    fits = (F.col("size") <= max_bytes) | (F.col("rows") == 1)
    chosen = (paths.select("slot", "bits").join(buckets, "bits").withColumn("fits", fits)
              .where(F.col("fits") | (F.length("bits") == count))
              .groupBy("slot").agg(F.min_by(F.struct("bits", "fits"), F.length("bits")).alias("b"))
              .select("slot", "b.*"))
    folder = job_folder(rows.sparkSession, "shard-directory")
    chosen.write.parquet(folder)
    chosen = rows.sparkSession.read.parquet(folder)
    return chosen, count, not chosen.where(~F.col("fits")).isEmpty()


def _place(rows: DataFrame, offset: int, max_bytes: int) -> DataFrame:
    """Append each row's bits to ``_shard``; buckets too large for these bits go on to the next ones."""
    directory, count, oversized = _directory(rows, offset, max_bytes)
    placed = (rows.withColumn("slot", _bits("_hash", offset, count)).join(directory, "slot")
              .withColumn("_shard", F.concat("_shard", "bits")).drop("slot", "bits"))
    done = placed.where("fits").drop("fits")
    if not oversized:
        return done
    rest, offset = placed.where(~F.col("fits")).drop("fits"), offset + count
    if offset > 60:  # one key's rows exceed a shard: go on with the hash of their positions
        rest, offset = rest.withColumn("_hash", F.xxhash64("_position", F.lit(offset))), 0
    return done.unionByName(_place(rest, offset, max_bytes))


def assign_shards(rows: DataFrame, key: Column, size: Column, max_bytes: int) -> DataFrame:
    """Add ``shard`` (``s`` and the shard's bit prefix) to every row, replacing a column of that name.

    No shard holds more than ``max_bytes`` of ``size``, except one row that is
    larger by itself. Rows of one key stay together unless they exceed a shard;
    then they are split by their position in the table, so ``rows`` should come
    from stored files. Null keys are one key, null sizes count as 0, and an
    empty table has no shards.
    """
    columns = [c for c in rows.columns if c != "shard"]
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row")
    hashed = rows.select(row, F.xxhash64(key).alias("_hash"), F.coalesce(size, F.lit(0)).cast("long").alias("_bytes"),
                         F.monotonically_increasing_id().alias("_position"), F.lit("s").alias("_shard"))
    return _place(hashed, 0, max_bytes).select("_row.*", F.col("_shard").alias("shard"))


def write_shards(rows: DataFrame, key: Column, size: Column, max_bytes: int, out: str) -> DataFrame:
    """Write the rows as one Parquet folder per shard under ``out`` and return them read back.

    There are as many tasks as full shards would take twice over, so that a task writes about one shard.
    """
    placed = assign_shards(rows, key, size, max_bytes)
    tasks = math.ceil(2 * (rows.agg(F.sum(size)).first()[0] or 0) / max_bytes) + 1
    placed.repartition(tasks, "shard").write.partitionBy("shard").parquet(out)
    return rows.sparkSession.read.schema(placed.schema).parquet(out)

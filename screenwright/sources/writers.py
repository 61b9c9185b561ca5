"""Table and file sinks: replay-safe appends, CSV export batches, text parts.

Micro-batch sinks write each batch under its own ``batch_id`` partition with
dynamic partition overwrite: a replayed batch rewrites exactly its own
folders, so tables never hold a batch twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.sources.named_files import folder_value, small_file_folder, write_small_files

RECORDS_PER_FILE = 100_000
# CSV layout of exported files: header, RFC 4180 quoting, values kept byte for byte.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: Sequence[str] = (),
                fmt: str = "parquet", spread: Sequence[Column] = ()) -> None:
    """Write one micro-batch so that replaying it replaces, not duplicates, its rows.

    With ``spread``, rows are dealt to tasks by partition columns and those
    expressions, so that not every task writes a file into every folder. What is
    too much for one task is divided among several, however few partitions a
    shuffle has.
    """
    if spread:
        dealt = [f"_spread_{i}" for i in range(len(spread))]
        df = df.withColumns(dict(zip(dealt, spread))).hint("rebalance", *partition_cols, *dealt).drop(*dealt)
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, "batch_id").format(fmt).save(path))


def read_batches(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_batch` (explicit schema keeps key text as text)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def next_batch(spark: SparkSession, path: str) -> int:
    """The batch id after the last one in a table written by :func:`write_batch` (0 for a new table)."""
    last = read_batches(spark, path).agg(F.max("batch_id")).first()[0] if table_exists(spark, path) else None
    return 0 if last is None else last + 1


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its terms."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder has been written."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever storage it lies."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def export_csv_batches(rows: DataFrame, root: str) -> None:
    """Write export rows as CSV with a header, one file per (request, batch).

    ``rows`` carries ``business_id``, ``product_id``, ``request_id`` and
    ``batch_no``. The files are
    ``<root>/business=<b>/product=<p>/request=<r>/batch_no=<n>/rows.csv`` and
    hold all result columns. A batch that is exported again replaces its file.
    """
    columns = [c for c in rows.columns if c not in ("path", "batch_no")]
    keys = {"business": "business_id", "product": "product_id", "request": "request_id", "batch_no": "batch_no"}
    folder = F.concat_ws("/", *[F.concat(F.lit(f"{k}="), folder_value(F.col(c).cast("string"))) for k, c in keys.items()])
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "header"}
    lines = rows.select(folder.alias("folder"), F.lit("rows.csv").alias("file_name"), "record_number", "hit_index",
                        F.to_csv(F.struct(*columns), options).alias("line"))
    write_small_files(lines, root, ["record_number", "hit_index"], ",".join(columns))


def write_text_parts(rows: DataFrame, root: str) -> None:
    """Write the ``line`` texts of each request and part as one text file.

    ``rows`` has ``request_id``, ``part_no`` and ``line``. The files are
    ``<root>/request_id=<id>/block=<n>/part-<part_no>.txt``, a thousand in a block.
    """
    write_small_files(rows.select(small_file_folder(F.col("request_id"), F.col("part_no")).alias("folder"),
                                  F.concat(F.lit("part-"), F.col("part_no").cast("string"), F.lit(".txt")).alias("file_name"), "line"), root)


def save_table(rows: DataFrame, path: str, partition_cols: Sequence[str] = (),
               key_cols: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as a new parquet table at ``path``; return the table as read back.

    ``key_cols`` cluster the files by key (hash-partitioned, sorted inside
    each file), so a lookup by key touches few row groups. The write fails
    rather than replace anything already at ``path``. The returned table has
    the rows' own schema and column order, partition columns included.
    """
    data = rows.repartition(*key_cols).sortWithinPartitions(*key_cols) if key_cols else rows
    data.write.partitionBy(*partition_cols).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_json_results(screened: DataFrame, root: str, one_file_per_record: bool = False) -> None:
    """Write screened records as JSON Lines under one folder per request.

    ``screened`` has ``request_id``, ``record_number`` and the record's JSON
    text in ``line``. A request has one file for every ``RECORDS_PER_FILE`` record
    numbers, so the number of files follows the records, not the tasks.
    ``one_file_per_record`` writes every record as its own small file, the layout a
    per-record producer leaves for compaction.
    """
    if one_file_per_record:
        name = F.concat(F.lit("record-"), F.monotonically_increasing_id().cast("string"), F.lit(".json"))
        write_small_files(screened.select(small_file_folder(F.col("request_id"), F.col("record_number")).alias("folder"),
                                          name.alias("file_name"), "line"), root)
    else:
        tasks = int(screened.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        (screened.repartition(tasks, "request_id", F.floor(F.col("record_number") / RECORDS_PER_FILE))
         .sortWithinPartitions("request_id").select("request_id", "line").write.partitionBy("request_id").text(root))

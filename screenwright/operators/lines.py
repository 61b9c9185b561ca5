"""Landed file lines: numbering, per-file statistics and record extraction.

Input is a table of lines shaped ``(file_path, byte_offset, line)``, as a
text scan of the landing folder returns it (see
:func:`screenwright.sources.landing.scan_text_lines`). A file's line order is
its byte-offset order.

Numbering a file with one window over the whole file would put every line of
a file in one task, and a single bulk file can hold a large share of all
lines. Lines are therefore numbered per *block* of ``block_bytes`` offsets:
the rank inside a block plus the line count of the file's earlier blocks
(a small per-block table). A file of any size spreads over many tasks, and
the result does not depend on how files were split for reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwright.functions.names import business_of, file_name, product_of
from screenwright.functions.text import split_fields
from screenwright.operators.ranking import rank_in_group

# Offsets per numbering block; bounds the rows one window task sorts.
DEFAULT_BLOCK_BYTES = 1 << 25


def number_lines(lines: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES,
                 files: DataFrame | None = None) -> DataFrame:
    """Add ``line_index`` (0-based position in file order) and ``line_count``.

    ``line_index`` is the number of lines of the same file with a smaller
    byte offset. Lines are not filtered first: headers, footers, blank and
    damaged lines all count. ``files``, when given, is a per-file table keyed
    by ``file_path``: only its files are numbered and its columns are added.
    """
    ranked = rank_in_group(lines, ["file_path"], "byte_offset", block_bytes,
                           out_col="_rank", group_total_col="line_count", attach=files)
    return (ranked.withColumn("line_index", F.col("_rank") - 1)
            .drop("_rank"))


def file_stats(lines: DataFrame) -> DataFrame:
    """Per file: line count, first and last offsets, header line and footer line.

    An aggregate with partial (map-side) combine, so a huge file costs one
    small row per task before the shuffle.
    """
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("byte_offset").alias("first_offset"),
        F.max("byte_offset").alias("last_offset"),
        F.min_by("line", "byte_offset").alias("header"),
        F.max_by("line", "byte_offset").alias("footer"))


def record_lines(lines: DataFrame) -> DataFrame:
    """Record lines (every line but the first and last of its file), unnumbered.

    For jobs that need record content but not record numbers; it avoids the
    sort that numbering needs. The join against the per-file table is a
    candidate for a size-checked broadcast and otherwise for AQE skew
    splitting of the big files.
    """
    stats = file_stats(lines.select("file_path", "byte_offset", "line")) \
        .select("file_path", "first_offset", "last_offset")
    return (lines.join(stats, "file_path")
            .where((F.col("byte_offset") > F.col("first_offset"))
                   & (F.col("byte_offset") < F.col("last_offset")))
            .drop("first_offset", "last_offset"))


def numbered_records(lines: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES,
                     files: DataFrame | None = None) -> DataFrame:
    """Records with their numbers: line_index 1 .. line_count - 2 is record_number.

    Adds ``counted`` (line_count - 2, at least 0); ``files`` as in :func:`number_lines`.
    """
    numbered = number_lines(lines, block_bytes, files)
    return (numbered
            .where((F.col("line_index") >= 1) & (F.col("line_index") <= F.col("line_count") - 2))
            .withColumn("record_number", F.col("line_index"))
            .withColumn("counted", F.greatest(F.col("line_count") - 2, F.lit(0)))
            .drop("line_index"))


def with_name_parts(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add file_name, business_id and product_id parsed from the path."""
    p = F.col(path_col)
    return df.select("*", file_name(p).alias("file_name"),
                     business_of(p).alias("business_id"), product_of(p).alias("product_id"))


def declared_count(footer):
    """The footer as a count: trimmed, ASCII digits only, else null."""
    t = F.trim(footer)
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("bigint"))


def field_count(line):
    return F.size(split_fields(line))

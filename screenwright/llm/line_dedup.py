"""Removal of lines that a site repeats on many of its pages.

A line's frequency is relative to its site: the number of the site's pages that
hold the line, divided by the site's pages. Lines above a ratio are menus,
notices and banners, and are dropped from every page of that site; the same
line stays where another site uses it once. The ratio is low, as a notice may
be on a few percent of a site's pages only; a least number of pages keeps lines
that a small site repeats by chance.

Copies of a page repeat all its lines, which makes none of them boilerplate.
Pages of equal text therefore count once, and a page that consists of frequent
lines for the most part is taken for a copy of others and left whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwright.llm.words import WORD, words
from screenwright.session import job_folder


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _digest(line: Column) -> Column:
    """128 bits stand for a line, so that long lines are not shuffled."""
    return F.unhex(F.md5(line))


def frequent_lines(pages: DataFrame, host: Column, text: Column, max_ratio: float = 0.005,
                   min_pages: int = 5) -> DataFrame:
    """Digests of each site's boilerplate lines: ``host``, ``digests`` (one row per site that has any).

    A line counts once per distinct page text, and lines without words never
    count. A null host is a site of its own. A site of P pages with L lines each has at most
    L / ``max_ratio`` such lines, so a row stays small however large the site.
    """
    page = pages.select(host.alias("host"), F.xxhash64(text).alias("page"), F.array_distinct(
        F.filter(_lines(text), lambda x: x.rlike(WORD))).alias("lines"))
    totals = page.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    held = (page.select("host", "page", F.explode("lines").alias("line"))
            .groupBy("host", _digest(F.col("line")).alias("digest")).agg(F.count_distinct("page").alias("n"))
            .where(F.col("n") >= min_pages))
    return (held.join(totals.withColumnRenamed("host", "_host"), F.col("host").eqNullSafe(F.col("_host")))
            .where(F.col("n") > F.col("pages") * max_ratio)
            .groupBy("host").agg(F.sort_array(F.collect_list("digest")).alias("digests")))


def drop_frequent_lines(pages: DataFrame, host: Column, text: str = "text", max_ratio: float = 0.005,
                        min_pages: int = 5, copied_words: int = 50) -> DataFrame:
    """Remove every site's boilerplate lines from its pages.

    A page keeps all its lines if those to drop are more than half of it and have
    ``copied_words`` words or more: it is a copy of other pages then.

    Returns all rows of ``pages`` with ``text`` cleaned and a column
    ``n_dropped_lines`` added (replaced if present). Null texts stay null, and
    a page that held nothing but boilerplate keeps its row with what is left.
    Pages, lines and sites may repeat in any number.

    The list of boilerplate lines is written to the shared job folder first, so
    Spark knows its size and broadcasts it only when it is small; otherwise the
    pages are joined by site, and adaptive execution splits large sites.
    """
    spark = pages.sparkSession
    folder = job_folder(spark, "frequent-lines")
    frequent_lines(pages, host, F.col(f"`{text}`"), max_ratio, min_pages).write.parquet(folder)
    listed = spark.read.parquet(folder).select(F.col("host").alias("_host"), F.col("digests").alias("_digests"))

    columns = [c for c in pages.columns if c != "n_dropped_lines"]
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), host.alias("_site"))
    joined = rows.join(listed, F.col("_site").eqNullSafe(F.col("_host")), "left")
    raw = F.col("_row")[text]
    all_lines = F.when(F.col("_digests").isNotNull(), _lines(raw))
    joined = joined.withColumn("_lines", all_lines)
    kept = F.filter("_lines", lambda x: ~F.array_contains(F.col("_digests"), _digest(x)))
    joined = joined.withColumn("_kept", kept)
    joined = joined.withColumn("_clean", F.array_join("_kept", "\n"))
    goes = F.filter("_lines", lambda x: F.array_contains(F.col("_digests"), _digest(x)))
    copied = (2 * F.length("_clean") < F.length(raw)) & (F.length(raw) > 2 * copied_words) & (
        F.size(words(F.array_join(goes, "\n"))) >= copied_words)
    dropped = F.when(copied, F.lit(0)).otherwise(F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)))
    joined = joined.withColumn("_dropped", dropped)
    dropped = F.col("_dropped")
    cleaned = F.when(dropped > 0, F.col("_clean")).otherwise(raw)
    return joined.select(*[(cleaned if c == text else F.col("_row")[c]).alias(c) for c in columns],
                         dropped.cast("long").alias("n_dropped_lines"))

"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwright.session import job_folder
from screenwright.sources.writers import save_table


def _stored(links: DataFrame) -> DataFrame:
    return save_table(links, job_folder(links.sparkSession, "links"))


def connected(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b), a > b: every node but the smallest with its smallest as (a, b).

    Alternates two steps until nothing changes: neighbours larger than a node,
    then those smaller, are attached to the smallest neighbour. No step gathers
    a node's neighbours, so a hub of any size stays spread out. Every step is a
    written table, from which lost tasks start again. The joins are sort-merge joins,
    as a broadcast would take many times a table's size in the driver's memory.
    """
    links, before = _stored(links.distinct()), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = _stored(both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least.hint("merge"), "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = _stored(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct())

"""Persons behind client records: which records of all files describe the same one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwright.functions.text import trim_blanks
from screenwright.operators.components import connected
from screenwright.operators.screening import RECORD_KEY, normalized_name
from screenwright.session import job_folder
from screenwright.sources.writers import save_table

IDENTITY = ["name", "dob", "ssn"]
PAIRS = [("name", "dob"), ("name", "ssn"), ("dob", "ssn")]


def _both_given(pair: tuple[str, str]):
    return (F.col(pair[0]) != "") & (F.col(pair[1]) != "")


def link_client_identities(records: DataFrame) -> DataFrame:
    """The person of every record, named by the person's first record, and how many records the person has.

    Two records match when two of normalized name, date of birth and social
    security number are equal and not empty, and matches carry over. Records
    with all three equal are one node from the start. The nodes that share a
    pair of values are linked to the smallest of them only, so a value held by
    many persons costs one link per node. A record with fewer than two values
    is a person of its own.
    """
    fields = F.col("fields")
    rows = save_table(records.select(*RECORD_KEY, normalized_name(fields[1]).alias("name"), trim_blanks(fields[4]).alias("dob"),
                                     trim_blanks(fields[5]).alias("ssn")), job_folder(records.sparkSession, "identity-fields"))
    linkable = _both_given(PAIRS[0]) | _both_given(PAIRS[1]) | _both_given(PAIRS[2])
    nodes = rows.where(linkable).groupBy(*IDENTITY).agg(F.min(F.struct(*RECORD_KEY)).alias("first"), F.count(F.lit(1)).alias("records"))
    nodes = save_table(nodes.select(F.monotonically_increasing_id().alias("id"), "*"), job_folder(records.sparkSession, "identities"))

    values = [F.when(_both_given(p), F.struct(F.lit(i).alias("pair"), F.col(p[0]).alias("one"), F.col(p[1]).alias("other")))
              for i, p in enumerate(PAIRS)]
    held = nodes.select("id", F.inline(F.array_compact(F.array(*values))))
    shared = held.groupBy("pair", "one", "other").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = held.join(shared, ["pair", "one", "other"]).where("id > b").select(F.col("id").alias("a"), "b")

    rooted = nodes.join(connected(links).withColumnRenamed("a", "id"), "id", "left").withColumn("root", F.coalesce("b", "id"))
    persons = rooted.groupBy("root").agg(F.min("first").alias("person"), F.sum("records").alias("person_records"))
    known = rooted.select(*IDENTITY, "root").join(persons, "root").drop("root")
    person = F.coalesce("person", F.struct(*RECORD_KEY))
    return rows.join(known, IDENTITY, "left").select(
        *RECORD_KEY, F.concat_ws("-", person["request_id"], person["record_number"]).alias("person_id"),
        F.coalesce("person_records", F.lit(1)).cast("bigint").alias("person_records"))

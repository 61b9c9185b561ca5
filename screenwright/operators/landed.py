"""Landed files from their lines to screened result rows, all files in one plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwright.functions.names import file_name
from screenwright.functions.text import split_fields
from screenwright.operators.intake import CONFIG_KEY, file_pairs, reject_reason
from screenwright.operators.lines import declared_count, field_count, file_stats, numbered_records
from screenwright.operators.screening import normalized_name

REQUEST_COLUMNS = ["request_id", "business_id", "product_id", "file_path"]
SETTINGS = ["field_length", "configuration_split_size"]


def landed_requests(lines: DataFrame, request_registry: DataFrame, product_config: DataFrame) -> DataFrame:
    """One row per well-named file of a configured product: request, settings and footer check.

    A registered file has the registry's request id (that of the smallest row id);
    any other gets the MD5 of its name, and ``registered`` is false. Of several
    settings of a product, those with the smallest id hold.
    """
    config = product_config.groupBy(*CONFIG_KEY).agg(F.min_by(F.struct(*SETTINGS), "id").alias("s")).select(*CONFIG_KEY, "s.*")
    known = request_registry.groupBy("file_path").agg(F.min_by("request_id", "id").alias("known_id"))
    stats = file_stats(lines)
    counted = F.greatest(F.col("line_count") - 2, F.lit(0)).cast("long")
    files = stats.select("file_path", counted.alias("total_records"), declared_count(F.col("footer")).alias("declared"))
    return (file_pairs(lines).join(config, CONFIG_KEY).join(files, "file_path").join(known, "file_path", "left")
            .select(F.coalesce("known_id", F.md5(file_name(F.col("file_path")))).alias("request_id"), *CONFIG_KEY, "file_path",
                    *SETTINGS, "total_records", "declared",
                    F.coalesce(F.col("declared") == F.col("total_records"), F.lit(False)).alias("footer_ok"),
                    F.col("known_id").isNotNull().alias("registered")))


def landed_records(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Every record of the requests' files with its number and, for one of the wrong width, a ``reason``."""
    files = requests.where("field_length is not null").select(*REQUEST_COLUMNS, *SETTINGS, "total_records")
    found = field_count(F.col("line")).cast("int")
    reason = F.when(found != F.col("field_length"), reject_reason(F.col("line"), F.col("field_length"), found))
    return numbered_records(lines, files=files).select(
        *REQUEST_COLUMNS, "configuration_split_size", F.col("record_number").cast("long").alias("record_number"),
        "total_records", F.col("line").alias("raw_text"), reason.alias("reason"))


def screened_rows(records: DataFrame, risk_list: DataFrame) -> DataFrame:
    """One row per record and watch-list entry of its name, in the order of risk ids; one row of nulls without a match.

    Entries are gathered per name first, so a record meets one row at most.
    """
    entry = F.struct(F.col("risk_id").cast("int").alias("risk_id"), F.col("name").alias("risk_name"),
                     F.col("risk_score").cast("int").alias("risk_score"))
    entries = risk_list.where("name is not null").groupBy(normalized_name(F.col("name")).alias("_key")).agg(
        F.sort_array(F.collect_list(entry)).alias("_entries"))
    keyed = records.withColumn("_key", normalized_name(split_fields(F.col("raw_text"))[1]))
    return (keyed.join(entries, "_key", "left").select("*", F.posexplode_outer("_entries").alias("hit_index", "_hit"))
            .select(*REQUEST_COLUMNS, "record_number", "total_records", "raw_text", F.col("hit_index").cast("int"), "_hit.*",
                    F.when(F.col("_hit").isNotNull(), F.lit("risk")).alias("decision"), "configuration_split_size"))

"""Screened results: flat result rows, progress counts and hit analytics.

Inputs are the latest copy of each screened record
(:func:`screenwright.operators.messages.latest_screened_records`, column
``r`` holding the parsed value) or the flat result table built from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwright.functions.messages import PROGRESS_SOURCE
from screenwright.functions.times import utc_date
from screenwright.functions.text import map_to_raw_text, trim_blanks
from screenwright.operators.messages import latest_screened_records, screened_copies
from screenwright.operators.ranking import rank_in_group

RESULT_COLUMNS = ["request_id", "business_id", "product_id", "file_path", "file_name", "record_number",
                  "field_length", "total_records", "valid", "error_message", "post_filter_applied",
                  "raw_text", "hit_index", "match_id", "description", "matchable_item_id", "decision"]
REQUEST_KEY = ["business_id", "product_id", "request_id"]


def hit_count(hits: Column) -> Column:
    """Number of hits; 0 for a null list."""
    return F.coalesce(F.size(hits), F.lit(0))


def flatten_results(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per record and hit (post-filtered); a record without hits gives one row.

    ``records`` holds one parsed record value per row in column ``r``;
    ``carry`` names further columns kept on every output row.
    """
    r = F.col("r")
    exploded = records.select(r, *carry, F.posexplode_outer(r["hits"]).alias("hit_index", "hit"))
    return exploded.select(
        r["requestId"].alias("request_id"), r["businessId"].alias("business_id"),
        r["productId"].alias("product_id"), r["filePath"].alias("file_path"),
        r["fileName"].alias("file_name"), r["recordNumber"].alias("record_number"),
        r["fieldLength"].alias("field_length"), r["totalRecords"].alias("total_records"),
        r["valid"].alias("valid"), r["errorMessage"].alias("error_message"),
        F.lit(True).alias("post_filter_applied"),
        map_to_raw_text(r["fileRequest"]).alias("raw_text"),
        F.col("hit_index").cast("int").alias("hit_index"),
        F.col("hit")["matchId"].alias("match_id"), F.col("hit")["description"].alias("description"),
        F.col("hit")["matchableItemId"].alias("matchable_item_id"),
        F.when(F.col("hit_index").isNotNull(), F.lit("risk")).alias("decision"),
        *carry)


def store_screened_results(messages: DataFrame) -> DataFrame:
    """Flat result rows of the screened-record topic, one copy per record."""
    return flatten_results(latest_screened_records(messages))


def processed_per_request(messages: DataFrame) -> DataFrame:
    """Per requestId: distinct screened record numbers and the largest declared total."""
    v = F.col("v")
    per_record = (screened_copies(messages)
                  .groupBy(v["requestId"].alias("request_id"), v["recordNumber"].alias("record_number"))
                  .agg(F.max(v["totalRecords"]).alias("_total")))
    return per_record.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("processed"),
        F.max("_total").cast("bigint").alias("total_records"))


def request_progress(messages: DataFrame, request_registry: DataFrame) -> DataFrame:
    """Distinct screened records per registered request (0 when none) and completeness.

    Counts are reduced per request before the join, so the join sees one
    row per request whatever the request's size.
    """
    counts = processed_per_request(messages)
    return (request_registry.select("request_id", "business_id", "product_id")
            .join(counts, "request_id", "left")
            .select("request_id", "business_id", "product_id", "total_records",
                    F.coalesce("processed", F.lit(0)).cast("bigint").alias("processed"))
            .withColumn("complete", F.coalesce(
                F.col("total_records").isNotNull() & (F.col("processed") == F.col("total_records")),
                F.lit(False))))


def progress_events(results: DataFrame) -> DataFrame:
    """Progress per (business, product, request, total) from flat result rows.

    Groups with a null or empty key part are suppressed; hits and repeated
    deliveries of one record count once.
    """
    keyed = results
    for c in REQUEST_KEY:
        keyed = keyed.where(F.col(c).isNotNull() & (F.length(c) > 0))
    per_record = keyed.select(*REQUEST_KEY, "total_records", "record_number").distinct()
    return (per_record.groupBy(*REQUEST_KEY, "total_records")
            .agg(F.count(F.lit(1)).cast("bigint").alias("processed"))
            .select(*REQUEST_KEY, F.col("total_records").cast("bigint"), "processed",
                    F.lit(PROGRESS_SOURCE).alias("source")))


def track_request_progress(messages: DataFrame) -> DataFrame:
    """Final progress event of every request named by the screened-record topic."""
    v = F.col("v")
    rows = screened_copies(messages).select(
        v["businessId"].alias("business_id"), v["productId"].alias("product_id"),
        v["requestId"].alias("request_id"), v["totalRecords"].alias("total_records"),
        v["recordNumber"].alias("record_number"))
    return progress_events(rows)


def daily_screening_volume(messages: DataFrame) -> DataFrame:
    """Records, records with hits and hits per business, product and first-seen day."""
    r = F.col("r")
    n = hit_count(r["hits"])
    return (latest_screened_records(messages)
            .groupBy(r["businessId"].alias("business_id"), r["productId"].alias("product_id"),
                     utc_date(F.col("first_seen")).alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                 F.count_if(n > 0).cast("bigint").alias("records_with_hits"),
                 F.sum(n).cast("bigint").alias("hits"))
            .withColumn("hit_rate", (F.col("records_with_hits") / F.col("records")).cast("double")))


def record_hit_ids(records: DataFrame) -> DataFrame:
    """One row per (record, hit) whose matchableItemId is ASCII digits, as an integer ``risk_id``."""
    r = F.col("r")
    hits = records.select("request_id", "record_number", r["businessId"].alias("business_id"),
                          F.explode(r["hits"]).alias("hit"))
    item = F.col("hit")["matchableItemId"]
    return (hits.where(item.rlike(r"^[0-9]+$"))
            .select("request_id", "record_number", "business_id",
                    item.try_cast("int").alias("risk_id"))
            .where(F.col("risk_id").isNotNull()))


def risk_hit_counts(messages: DataFrame, risk_list: DataFrame) -> DataFrame:
    """Distinct records and hit occurrences per risk id, known entries first-class."""
    ids = record_hit_ids(latest_screened_records(messages))
    per_record = ids.groupBy("risk_id", "request_id", "record_number").agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_record.groupBy("risk_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_n").alias("hits"))
    known = risk_list.select("risk_id", "name", "risk_score", F.lit(True).alias("_known"))
    return (known.join(per_id, "risk_id", "full")
            .select(F.col("risk_id").cast("int"), F.coalesce("_known", F.lit(False)).alias("known"),
                    "name", F.col("risk_score").cast("int"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


def top_matched_risks(messages: DataFrame, risk_list: DataFrame, top: int = 5) -> DataFrame:
    """Per business, the ``top`` known risk ids matched against the most distinct records."""
    ids = record_hit_ids(latest_screened_records(messages)) \
        .join(risk_list.select("risk_id"), "risk_id", "left_semi")
    per = (ids.select("business_id", "risk_id", "request_id", "record_number").distinct()
           .groupBy("business_id", "risk_id").agg(F.count(F.lit(1)).cast("bigint").alias("records")))
    order = Window.partitionBy("business_id").orderBy(F.col("records").desc(), F.col("risk_id"))
    return (per.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= top)
            .select("business_id", "rank", "risk_id", "records"))


def hit_rate_by_country(messages: DataFrame) -> DataFrame:
    """Share of screened records with at least one hit, per trimmed country field."""
    r = F.col("r")
    return (latest_screened_records(messages)
            .groupBy(trim_blanks(r["fileRequest"]["10"]).alias("country"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                 F.count_if(hit_count(r["hits"]) > 0).cast("bigint").alias("records_with_hits"))
            .withColumn("hit_rate", (F.col("records_with_hits") / F.col("records")).cast("double")))


def apply_hit_rules(messages: DataFrame, risk_list: DataFrame, min_score: int = 50) -> DataFrame:
    """Drop hits on unknown or low-score risk entries; one row per record.

    Hits are exploded with their positions, checked against the risk list by
    a join (broadcast only when Spark measures the list as small), and
    regrouped per record in list order.
    """
    r = F.col("r")
    records = latest_screened_records(messages)
    hits = records.select("request_id", "record_number",
                          F.posexplode_outer(r["hits"]).alias("pos", "hit"))
    scores = risk_list.select(F.col("risk_id").alias("_rid"), F.col("risk_score").alias("_score"))
    item = F.col("hit")["matchableItemId"]
    checked = (hits.withColumn("_rid_of_hit", item.try_cast("int"))
               .join(scores, F.col("_rid_of_hit") == F.col("_rid"), "left"))
    kept = F.col("pos").isNotNull() & F.coalesce(F.col("_score") >= F.lit(min_score), F.lit(False))
    dropped = F.col("pos").isNotNull() & ~kept
    grouped = checked.groupBy("request_id", "record_number").agg(
        F.array_sort(F.collect_list(F.when(kept, F.struct(F.col("pos"), item.alias("id"))))).alias("_kept"),
        F.count_if(dropped).cast("int").alias("dropped_hits"))
    return grouped.select("request_id", "record_number",
                          F.transform("_kept", lambda e: e["id"]).alias("kept_item_ids"),
                          "dropped_hits", (F.size("_kept") > 0).alias("hit"))


def alert_screening_context(alerts: DataFrame, messages: DataFrame) -> DataFrame:
    """Each screening-linked alert with its screened record's text and hit ids."""
    r = F.col("r")
    records = latest_screened_records(messages).select(
        "request_id", "record_number", F.lit(True).alias("_found"),
        map_to_raw_text(r["fileRequest"]).alias("raw_text"),
        F.coalesce(F.transform(r["hits"], lambda h: h["matchableItemId"]),
                   F.array().cast("array<string>")).alias("hit_item_ids"))
    linked = alerts.where(F.col("request_id").isNotNull() & F.col("record_number").isNotNull()) \
        .select("alert_id", "request_id", "record_number")
    return (linked.join(records, ["request_id", "record_number"], "left")
            .select("alert_id", "request_id", "record_number",
                    F.coalesce("_found", F.lit(False)).alias("found"), "raw_text", "hit_item_ids"))


def framed_file_lines(messages: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Screened records as framed files: header, records in number order, count footer.

    One file per request, named ``<business>_<product>_<request>.txt``. Line
    positions come from :func:`rank_in_group`, so a large request is ordered
    across many tasks.
    """
    r = F.col("r")
    recs = (latest_screened_records(messages)
            .where(r["fileRequest"].isNotNull())
            .select("request_id", "record_number", r["businessId"].alias("business_id"),
                    r["productId"].alias("product_id"),
                    F.regexp_replace(map_to_raw_text(r["fileRequest"]), r"[\r\n]", "").alias("line")))
    per_file = recs.groupBy("request_id").agg(
        F.min_by("business_id", "record_number").alias("business_id"),
        F.min_by("product_id", "record_number").alias("product_id"),
        F.count(F.lit(1)).alias("_records"))
    name = F.concat_ws("_", F.coalesce("business_id", F.lit("")), F.coalesce("product_id", F.lit("")),
                       F.col("request_id"))
    files = per_file.select("request_id", F.concat(name, F.lit(".txt")).alias("file_name"),
                            "business_id", "product_id", "_records")
    ranked = rank_in_group(recs.drop("business_id", "product_id"), ["request_id"], "record_number",
                           bucket_width, out_col="line_index",
                           attach=files.select("request_id", "file_name"))
    header = files.select("file_name", F.lit(0).cast("bigint").alias("line_index"),
                          F.concat_ws(",", F.lit("BusinessName"), F.coalesce("business_id", F.lit("")),
                                      F.lit("ProductName"), F.coalesce("product_id", F.lit("")),
                                      F.lit("ref"), F.col("request_id")).alias("line"))
    footer = files.select("file_name", (F.col("_records") + 1).cast("bigint").alias("line_index"),
                          F.col("_records").cast("string").alias("line"))
    body = ranked.select("file_name", F.col("line_index").cast("bigint"), "line")
    return header.unionByName(body).unionByName(footer)

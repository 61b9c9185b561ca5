"""Message topics: decoding, routing, dedup of redeliveries and encoding.

A message table has the topic-source shape (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``, ``headers``).
A row read twice has the same (topic, partition, offset); a redelivery is a
new offset carrying the same record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenwright.functions.messages import (
    RECORD_VALUE_TYPE,
    SPLIT_SOURCE,
    STATUS_VALUE_TYPE,
    big_endian_int,
    big_endian_long,
    has_header,
    header_text,
    header_value,
    int_to_bytes,
    long_to_bytes,
    parse_json_value,
    routable_request,
    status_stage,
)
from screenwright.functions.text import fields_to_map, non_blank

MESSAGE_ID = ["topic", "partition", "offset"]
REQUEST_ONLY_TYPE = T.StructType([T.StructField("requestId", T.StringType()),
                                  T.StructField("recordNumber", T.LongType())])


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): rows read twice count once."""
    return messages.dropDuplicates(MESSAGE_ID)


def with_record_value(messages: DataFrame, schema: T.StructType = RECORD_VALUE_TYPE) -> DataFrame:
    """Add ``v``, the parsed value (with ``v.ok`` false for values that are not JSON objects)."""
    return messages.withColumn("v", parse_json_value(F.col("value"), schema))


def _snake_hits(hits: Column) -> Column:
    return F.transform(hits, lambda h: F.struct(
        h["matchId"].alias("match_id"), h["description"].alias("description"),
        h["matchableItemId"].alias("matchable_item_id"), h["decision"].alias("decision")))


def decode_record_messages(messages: DataFrame) -> DataFrame:
    """Typed record events; values that are not valid JSON objects are marked ``corrupt``."""
    v = F.col("v")
    return (with_record_value(distinct_messages(messages))
            .select("partition", "offset",
                    v["requestId"].alias("request_id"), v["businessId"].alias("business_id"),
                    v["productId"].alias("product_id"), v["filePath"].alias("file_path"),
                    v["recordNumber"].alias("record_number"), v["fieldLength"].alias("field_length"),
                    v["totalRecords"].alias("total_records"), v["valid"].alias("valid"),
                    v["fileRequest"].alias("field_map"), _snake_hits(v["hits"]).alias("hits"),
                    (~v["ok"]).alias("corrupt"),
                    F.when(~v["ok"], F.col("value").cast("string")).alias("raw_value")))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages whose value is not a valid UTF-8 JSON object, kept as they arrived."""
    return with_record_value(messages, REQUEST_ONLY_TYPE).where(~F.col("v")["ok"]).drop("v")


HEADER_KEYS = ["requestId", "recordNumber", "fileName", "fieldLength", "totalRecords", "isValidRecord"]


def header_ok(headers: Column) -> Column:
    """True when all six envelope keys are present and the numeric ones have their exact widths."""
    present = F.lit(True)
    for k in HEADER_KEYS:
        present = present & has_header(headers, k)
    numbers = (big_endian_long(header_value(headers, "recordNumber")).isNotNull()
               & big_endian_long(header_value(headers, "fieldLength")).isNotNull()
               & big_endian_int(header_value(headers, "totalRecords")).isNotNull())
    return F.coalesce(present & numbers, F.lit(False))


def decode_message_headers(messages: DataFrame) -> DataFrame:
    """Envelope columns rebuilt from binary headers, with a ``header_ok`` flag."""
    h = F.col("headers")
    valid_text = header_text(h, "isValidRecord")
    return distinct_messages(messages).select(
        "partition", "offset",
        header_text(h, "requestId").alias("request_id"),
        big_endian_long(header_value(h, "recordNumber")).alias("record_number"),
        header_text(h, "fileName").alias("file_name"),
        big_endian_long(header_value(h, "fieldLength")).alias("field_length"),
        big_endian_int(header_value(h, "totalRecords")).alias("total_records"),
        F.when(has_header(h, "isValidRecord"), F.coalesce(F.lower(valid_text) == "true", F.lit(False)))
        .alias("is_valid"),
        header_ok(h).alias("header_ok"))


def filter_routable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose requestId header names a request (not blank, not 'default')."""
    rid = header_text(F.col("headers"), "requestId")
    return (distinct_messages(messages)
            .select("partition", "offset", rid.alias("request_id"),
                    F.col("key").cast("string").alias("message_key"))
            .where(F.coalesce(non_blank(F.col("request_id")) & (F.lower("request_id") != "default"),
                              F.lit(False))))


def screened_copies(messages: DataFrame) -> DataFrame:
    """Every copy of a screened record: parsed values that name a request and a record number."""
    v = F.col("v")
    return (with_record_value(messages)
            .where(v["ok"] & routable_request(v["requestId"]) & v["recordNumber"].isNotNull()))


def latest_screened_records(messages: DataFrame) -> DataFrame:
    """One row per (requestId, recordNumber): the copy with the greatest (timestamp, partition, offset).

    ``first_seen`` is the smallest timestamp among the copies. The reduction
    is an aggregate with map-side combine, keyed by the record, so a request
    holding a large share of all records is still spread over many tasks.
    """
    v = F.col("v")
    order = F.struct("timestamp", "partition", "offset")
    return (screened_copies(messages)
            .groupBy(v["requestId"].alias("request_id"), v["recordNumber"].alias("record_number"))
            .agg(F.max_by(v, order).alias("r"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def decode_status_messages(messages: DataFrame) -> DataFrame:
    """Typed status events with a pipeline ``stage``; events without a full request key are dropped."""
    v = F.col("v")
    keyed = (filled_text(v["businessId"]) & filled_text(v["productId"])
             & filled_text(v["requestId"]))
    return (with_record_value(distinct_messages(messages), STATUS_VALUE_TYPE)
            .where(v["ok"] & keyed)
            .select("partition", "offset", "timestamp",
                    v["businessId"].alias("business_id"), v["productId"].alias("product_id"),
                    v["requestId"].alias("request_id"), v["totalRecords"].alias("total_records"),
                    v["totalRecordsProcessed"].alias("processed"), v["source"].alias("source"),
                    status_stage(v["source"]).alias("stage")))


def filled_text(c: Column) -> Column:
    """Not null and not the empty string."""
    return c.isNotNull() & (F.length(c) > 0)


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Per requestId: messages, distinct messages, replayed reads and redelivered records.

    Counted per (request, record) first, so the per-request step only sums.
    """
    v = F.col("v")
    parsed = (with_record_value(messages, REQUEST_ONLY_TYPE)
              .where(v["ok"] & v["requestId"].isNotNull() & v["recordNumber"].isNotNull())
              .select(v["requestId"].alias("request_id"), v["recordNumber"].alias("record_number"),
                      *MESSAGE_ID))
    per_record = parsed.groupBy("request_id", "record_number").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct(*MESSAGE_ID).alias("distinct_messages"))
    return (per_record.groupBy("request_id").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.sum("distinct_messages").cast("bigint").alias("distinct_messages"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_records"),
        F.count_if(F.col("distinct_messages") >= 2).cast("bigint").alias("redelivered_records"))
        .select("request_id", "messages", "distinct_messages",
                (F.col("messages") - F.col("distinct_messages")).alias("replayed_reads"),
                "distinct_records", "redelivered_records"))


def message_quality(messages: DataFrame, check_headers: bool) -> DataFrame:
    """Per topic: rows, distinct messages, corrupt values, unroutable values and bad headers.

    One aggregate per message id counts its reads and keeps one copy (the
    copies are identical); the per-topic counts are taken from that, so the
    topic is scanned and shuffled once.
    """
    kept = ["value", "headers"] if check_headers else ["value"]
    uniq = with_record_value(
        messages.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("_reads"), *[F.first(c).alias(c) for c in kept]),
        REQUEST_ONLY_TYPE)
    v = F.col("v")
    # A per-row check on the distinct messages themselves: no second pass, no join.
    bad = F.count_if(~header_ok(F.col("headers"))) if check_headers else F.lit(None)
    return uniq.groupBy("topic").agg(
        F.sum("_reads").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_messages"),
        F.count_if(~v["ok"]).cast("bigint").alias("corrupt"),
        F.count_if(v["ok"] & ~F.coalesce(routable_request(v["requestId"]), F.lit(False))).cast("bigint")
        .alias("unroutable"),
        bad.cast("bigint").alias("bad_headers"))


def encode_record_messages(records: DataFrame) -> DataFrame:
    """Keyed JSON messages with binary headers from split record events.

    Input columns are those of split record events: request_id, business_id,
    product_id, file_path, record_number, field_length, total_records, fields.
    Null fields are written, not omitted.
    """
    value = F.struct(
        fields_to_map(F.col("fields")).alias("fileRequest"),
        F.col("request_id").alias("requestId"), F.col("business_id").alias("businessId"),
        F.col("product_id").alias("productId"), F.col("file_path").alias("filePath"),
        F.col("record_number").cast("bigint").alias("recordNumber"),
        F.col("field_length").cast("int").alias("fieldLength"),
        F.col("file_path").alias("fileName"), F.lit(True).alias("valid"),
        F.lit("").alias("errorMessage"),
        F.lit(None).cast(T.ArrayType(RECORD_VALUE_TYPE["hits"].dataType.elementType)).alias("hits"),
        F.lit(False).alias("postFilterApplied"),
        F.col("total_records").cast("bigint").alias("totalRecords"),
        F.lit(None).cast("string").alias("rawText"))
    def header(k: str, b: Column) -> Column:
        return F.struct(F.lit(k).alias("key"), b.alias("value"))

    headers = F.array(
        header("requestId", F.encode(F.col("request_id"), "UTF-8")),
        header("fileName", F.encode(F.col("file_path"), "UTF-8")),
        header("recordNumber", long_to_bytes(F.col("record_number"))),
        header("fieldLength", long_to_bytes(F.col("field_length"))),
        header("totalRecords", int_to_bytes(F.col("total_records"))),
        header("isValidRecord", F.encode(F.lit("true"), "UTF-8")))
    return records.select(
        "request_id", F.col("record_number").cast("bigint").alias("record_number"),
        F.encode(F.concat_ws("-", F.col("request_id"), F.col("record_number").cast("string")),
                 "UTF-8").alias("key"),
        F.encode(F.to_json(value, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
        headers.alias("headers"))


def split_event() -> Column:
    """The split status event of a request's balance, as JSON.

    ``totalRecords`` is the number of lines counted between header and footer,
    the total that the record messages carry too; ``declaredRecords`` is the
    footer's count, and ``rejectedRecords`` tells how many of the total were not
    emitted for screening.
    """
    event = F.struct(F.col("business_id").alias("businessId"), F.col("product_id").alias("productId"),
                     F.col("request_id").alias("requestId"), F.col("counted").alias("totalRecords"),
                     F.lit(0).cast("bigint").alias("totalRecordsProcessed"), F.lit(SPLIT_SOURCE).alias("source"),
                     F.col("declared").alias("declaredRecords"), F.col("rejected").alias("rejectedRecords"))
    return F.to_json(event)


def split_status_messages(balance: DataFrame) -> DataFrame:
    """One split status event per request, keyed by request id."""
    return balance.select(F.encode("request_id", "UTF-8").alias("key"), F.encode(split_event(), "UTF-8").alias("value"))

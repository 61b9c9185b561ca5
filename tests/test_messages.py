"""Message jobs against DuckDB statements, and codec round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from screenwright.functions.messages import big_endian_int, big_endian_long, int_to_bytes, long_to_bytes
from screenwright.operators import intake
from screenwright.operators import messages as msg
from screenwright.plans import messages as plans
from tests.oracle import assert_same, duck, rows_of_duck

CASES = [
    (plans.request_progress, plans.REQUEST_PROGRESS_SQL),
    (plans.redelivery_report, plans.REDELIVERY_COUNTS_SQL),
    (plans.decode_status_messages, plans.STATUS_EVENTS_SQL),
    (plans.daily_screening_volume, plans.DAILY_VOLUME_SQL),
    (plans.hit_rate_by_country, plans.COUNTRY_HIT_RATE_SQL),
    (plans.risk_hit_counts, plans.RISK_HIT_COUNTS_SQL),
    (plans.top_matched_risks, plans.TOP_MATCHED_RISKS_SQL),
    (plans.filter_routable_messages, plans.ROUTABLE_MESSAGES_SQL),
    (plans.track_request_progress, plans.PROGRESS_EVENTS_SQL),
    (plans.apply_hit_rules, plans.HIT_RULES_SQL),
    (plans.message_quality_report, plans.MESSAGE_QUALITY_SQL),
    (plans.store_screened_results, plans.RESULT_ROWS_SQL),
    (plans.alert_screening_context, plans.ALERT_CONTEXT_SQL),
    (plans.decode_record_messages, plans.DECODED_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_result_rows_per_record(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = (plans.store_screened_results(spark, folder).groupBy("request_id", "record_number")
           .agg(F.count("*").alias("result_rows")))
    assert_same(got, duck(folder), plans.RESULT_ROW_COUNT_SQL)


def test_corrupt_values_are_dead_lettered(spark, medium):
    decoded = plans.decode_record_messages(spark, medium)
    bad = decoded.where("corrupt")
    assert bad.count() > 0
    assert bad.where(F.col("request_id").isNotNull() | F.col("raw_value").isNull()).count() == 0
    want = rows_of_duck(duck(medium), """
        SELECT count(*) FROM (SELECT DISTINCT "partition", "offset", value FROM record_messages)
        WHERE NOT coalesce(CASE WHEN json_valid(TRY(decode(value)))
                                THEN json_type(TRY(decode(value))) = 'OBJECT' END, false)""")
    assert bad.count() == want[0][0]


def test_encode_then_decode_gives_back_the_records(spark, small):
    t = spark.read.parquet
    split = intake.split_file_requests(t(f"{small}/file_lines.parquet"), t(f"{small}/request_registry.parquet"),
                                       t(f"{small}/product_config.parquet"))
    encoded = msg.encode_record_messages(split).select(
        "key", "value", "headers", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"))
    decoded = msg.decode_record_messages(encoded)
    back = decoded.select("request_id", "record_number", "field_length", "total_records",
                          F.transform(F.sort_array(F.map_entries("field_map")), lambda e: e["value"]).alias("_v"))
    heads = msg.decode_message_headers(encoded)
    assert heads.where(~F.col("header_ok")).count() == 0
    expect = split.select("request_id", "record_number", "field_length", "total_records")
    assert back.drop("_v").exceptAll(expect).count() == 0 and expect.exceptAll(back.drop("_v")).count() == 0
    assert decoded.where("corrupt").count() == 0


def test_big_endian_codecs(spark):
    df = spark.createDataFrame([(0,), (1,), (-1,), (2 ** 31 - 1,), (-(2 ** 31),)], "n bigint")
    out = df.select("n", big_endian_long(long_to_bytes(F.col("n"))).alias("l"),
                    big_endian_int(int_to_bytes(F.col("n"))).alias("i")).collect()
    assert all(r.n == r.l == r.i for r in out)
    seven = spark.createDataFrame([(bytes(7),)], "b binary").select(big_endian_long(F.col("b")).alias("x"))
    assert seven.first().x is None


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_header_decoding_matches_plain_python(spark, request, scale):
    import struct

    import pyarrow.parquet as pq

    folder = request.getfixturevalue(scale)
    want = {}
    for m in pq.read_table(f"{folder}/record_messages.parquet").to_pylist():
        first = {}
        for h in m["headers"] or []:
            first.setdefault(h["key"], h["value"])

        def text(k):
            v = first.get(k)
            return None if v is None else v.decode("utf-8", errors="replace")

        def number(k, size, fmt):
            v = first.get(k)
            return struct.unpack(fmt, v)[0] if v is not None and len(v) == size else None

        valid = text("isValidRecord")
        row = (text("requestId"), number("recordNumber", 8, ">q"), text("fileName"), number("fieldLength", 8, ">q"),
               number("totalRecords", 4, ">i"), None if valid is None else valid.lower() == "true")
        keys = ("requestId", "recordNumber", "fileName", "fieldLength", "totalRecords", "isValidRecord")
        ok = all(k in first for k in keys) and None not in (row[1], row[3], row[4])
        want[(m["partition"], m["offset"])] = (*row, ok)
    got = {(r.partition, r.offset): (r.request_id, r.record_number, r.file_name, r.field_length, r.total_records,
                                     r.is_valid, r.header_ok)
           for r in plans.decode_message_headers(spark, folder).collect()}
    assert got == want

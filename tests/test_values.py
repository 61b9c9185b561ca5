"""Single values with a known right answer: dates in UTC, strict JSON, footers and headers."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from screenwright.functions.messages import STATUS_VALUE_TYPE, parse_json_value
from screenwright.functions.times import utc_date, utc_text
from screenwright.operators.lines import declared_count
from screenwright.operators.messages import decode_message_headers


@pytest.fixture(params=["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_dates_are_utc_in_any_session(spark, zone):
    micros = [1772409599999999, 1772409600000000, 1773021600000001, -1, None]
    rows = spark.createDataFrame([(m,) for m in micros], "m long").select("m", F.timestamp_micros("m").alias("t"))
    for r in rows.select("m", utc_date(F.col("t")).alias("d"), utc_text(F.col("t")).alias("s")).collect():
        want = r.m is not None and datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=r.m)
        assert (r.d, r.s) == ((want.date(), want.strftime("%Y-%m-%dT%H:%M:%S.%fZ")) if want else (None, None))


def test_only_one_json_object_is_a_value(spark):
    good = ['{"requestId": "a"}', ' {"requestId": "a", "totalRecords": "x"} ', "{}"]
    bad = ["{'requestId': 'a'}", '{"requestId": "a"} x', '{"requestId": "a"}{"b": 1}', '["a"]', "1", "", '{"requestId"', None]
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string")
    got = {r.v: r.ok for r in rows.select("v", parse_json_value(F.col("v"), STATUS_VALUE_TYPE)["ok"].alias("ok")).collect()}
    assert got == {v: v in good for v in good + bad}


def test_footer_counts(spark):
    want = {"5": 5, " 05 ": 5, "5\r": None, "5\n": None, "٥": None, "7 records": None, "": None, None: None}
    rows = spark.createDataFrame([(v,) for v in want], "v string")
    assert {r.v: r.n for r in rows.select("v", declared_count(F.col("v")).alias("n")).collect()} == want


def test_valid_header_without_value_is_false(spark):
    headers = [[("isValidRecord", b"TRUE")], [("isValidRecord", None)], [("isValidRecord", b"no")], [], None]
    rows = spark.createDataFrame([(0, i, h) for i, h in enumerate(headers)],
                                 "partition int, offset long, headers array<struct<key:string,value:binary>>")
    rows = rows.withColumn("topic", F.lit("t")).withColumn("key", F.lit(b"")).withColumn("value", F.lit(b""))
    got = {r.offset: r.is_valid for r in decode_message_headers(rows).collect()}
    assert got == {0: True, 1: False, 2: False, 3: None, 4: None}

"""Reconciliation, rescreening and the JSON archive against plain-Python statements and their own laws."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from screenwright.operators import rescreening
from screenwright.operators.intake import split_file_requests
from screenwright.operators.messages import latest_screened_records
from screenwright.plans import rescreening as plans
from screenwright.sources.tables import Tables


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_reconciliation(spark, request, workdir, scale):
    t = Tables(spark, request.getfixturevalue(scale))
    sent = {(r.request_id, r.record_number): r.raw_text
            for r in split_file_requests(t.file_lines, t.request_registry, t.product_config).collect()}
    back = {}
    for r in latest_screened_records(t.record_messages).collect():
        fields = r.r.fileRequest
        back[r.request_id, r.record_number] = fields if fields is None else "|".join(
            fields[k] or "" for k in sorted(fields, key=int))
    want = {k: ("missing", sent[k], None) for k in sent.keys() - back.keys()}
    want |= {k: ("unexpected", None, back[k]) for k in back.keys() - sent.keys()}
    want |= {k: ("altered", sent[k], back[k]) for k in sent.keys() & back.keys() if sent[k] != back[k]}
    got = plans.reconcile_screened_records(spark, t.folder, out=f"{workdir}/o")
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == want and want
    again = spark.read.parquet(f"{workdir}/o/record_topic").count()
    assert again == sum(w[0] != "unexpected" for w in want.values())


def test_archive_holds_every_message_once_and_resumes(spark, medium, workdir):
    folder = f"{workdir}/tables/record_messages.parquet"
    source = spark.read.parquet(f"{medium}/record_messages.parquet")
    half = F.pmod(F.xxhash64("offset"), F.lit(2)) == 0
    source.where(half).write.parquet(folder)
    first = plans.stream_results_to_files(spark, f"{workdir}/tables", out=f"{workdir}/o").count()
    assert plans.stream_results_to_files(spark, f"{workdir}/tables", out=f"{workdir}/o").count() == first
    source.where(~half).unionAll(source.where(half).limit(50)).write.mode("append").parquet(folder)
    got = plans.stream_results_to_files(spark, f"{workdir}/tables", out=f"{workdir}/o")
    want = {}
    for r in source.select("topic", "partition", "offset", "value").collect():
        try:
            value = json.loads(bytes(r.value).decode())
        except (ValueError, TypeError):
            continue
        if isinstance(value, dict):
            want[r.topic, r.partition, r.offset] = value
    rows = got.collect()
    assert len(rows) == sum(max(1, len(v.get("hits") or [])) for v in want.values())
    for r in rows:
        value = want[r.topic, r.partition, r.offset]
        hit = (value.get("hits") or [{}])[r.hit_index or 0]
        assert (r.request_id, r.record_number, r.error_message) == tuple(value.get(k) for k in ("requestId", "recordNumber", "errorMessage"))
        assert (r.match_id, r.decision) == (hit.get("matchId"), "risk" if hit else None)

"""Intake jobs against DuckDB statements of the same results, at two scales and on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from screenwright.operators import intake as ops
from screenwright.operators.lines import number_lines
from screenwright.plans import intake as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.number_file_lines, plans.FILE_LINE_NUMBERS_SQL),
    (plans.parse_file_names, plans.FILE_NAME_PARTS_SQL),
    (plans.reconcile_file_footers, plans.FOOTER_RECONCILIATION_SQL),
    (plans.split_file_requests, plans.SPLIT_RECORDS_SQL),
    (plans.plan_export_batches, plans.EXPORT_BATCH_PLAN_SQL),
    (plans.quarantine_bad_records, plans.QUARANTINED_RECORDS_SQL),
    (plans.lookup_product_config, plans.PRODUCT_CONFIG_LOOKUP_SQL),
    (plans.intake_volume_by_product, plans.INTAKE_VOLUME_SQL),
    (plans.inspect_file_headers, plans.FILE_HEADERS_SQL),
    (plans.preview_records, plans.RECORD_PREVIEW_SQL),
    (plans.repeat_subjects_across_files, plans.REPEAT_SUBJECTS_SQL),
    (plans.build_lookup_snapshot, plans.LOOKUP_SNAPSHOT_SQL),
    (plans.chunk_records_for_screening, plans.SCREENING_CHUNKS_SQL),
    (plans.stage_part_files, plans.STAGED_RECORDS_SQL),
    (plans.profile_record_fields, plans.FIELD_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_numbering_does_not_depend_on_block_size(spark, medium):
    lines = spark.read.parquet(f"{medium}/file_lines.parquet")
    whole = number_lines(lines, block_bytes=1 << 40).select("file_path", "byte_offset", "line_index", "line_count")
    tiny = number_lines(lines, block_bytes=997).select("file_path", "byte_offset", "line_index", "line_count")
    assert whole.exceptAll(tiny).count() == 0 and tiny.exceptAll(whole).count() == 0


def test_edge_files(spark):
    # Invented lines for the test: a header-and-footer-only file, a bad footer,
    # a row of 12 fields, a blank row and an empty last field.
    rec = "|".join(str(i) for i in range(13))
    rows = [
        ("/in/a_b_empty.txt", 0, "BusinessName,a,ProductName,b,ref,1"), ("/in/a_b_empty.txt", 40, "0"),
        ("/in/a_b_bad.txt", 0, "BusinessName,a,ProductName,b,ref,2"), ("/in/a_b_bad.txt", 40, rec),
        ("/in/a_b_bad.txt", 80, "|".join(str(i) for i in range(12))), ("/in/a_b_bad.txt", 120, ""),
        ("/in/a_b_bad.txt", 130, rec[:-2]), ("/in/a_b_bad.txt", 170, " 7 records "),
    ]
    lines = spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string")
    config = spark.createDataFrame([(1, "a", "b", 10, 13, 10)],
                                   "id int, business_id string, product_id string, split_size int, "
                                   "field_length int, configuration_split_size int")
    got = {r.file_path: r for r in ops.reconcile_file_footers(lines, config).collect()}
    assert got["/in/a_b_empty.txt"].counted == 0 and got["/in/a_b_empty.txt"].footer_ok
    bad = got["/in/a_b_bad.txt"]
    assert (bad.counted, bad.declared, bad.footer_ok, bad.valid_records, bad.rejected_records) == (4, None, False, 2, 2)
    q = {r.record_number: r.reason for r in ops.quarantine_bad_records(lines, config).collect()}
    assert q == {2: "expected 13 fields, found 12", 3: "blank line"}
    with pytest.raises(Exception):
        ops.reconcile_file_footers(lines, config, strict=True).collect()


def test_chunks_are_full_except_last(spark, medium, workdir):
    chunks = plans.chunk_records_for_screening(spark, medium, chunk_size=7, out=workdir)
    per = chunks.groupBy("request_id", "chunk_no").agg(F.count("*").alias("n"), F.max("chunk_size").alias("s"))
    last = per.groupBy("request_id").agg(F.max("chunk_no").alias("last"))
    bad = per.join(last, "request_id").where(
        (F.col("n") != F.col("s")) | ((F.col("chunk_no") < F.col("last")) & (F.col("n") != 7)))
    assert bad.count() == 0
    # One queued call per chunk, carrying exactly the chunk's records.
    outbox = spark.read.parquet(f"{workdir}/outbox")
    assert outbox.count() == per.count() == outbox.select("request_id", "chunk_no").distinct().count()
    sent = outbox.select("request_id", "chunk_no", F.explode(F.from_json(
        "payload", "struct<records:array<struct<recordNumber:bigint>>>")["records"]).alias("r")) \
        .select("request_id", "chunk_no", F.col("r")["recordNumber"].alias("record_number"))
    assigned = chunks.select("request_id", "chunk_no", "record_number")
    assert sent.exceptAll(assigned).count() == 0 and assigned.exceptAll(sent).count() == 0


def test_duplicate_content_is_exact(spark, medium):
    dups = plans.duplicate_file_content(spark, medium).collect()
    assert all(r.group_size >= 2 for r in dups)
    lines = spark.read.parquet(f"{medium}/file_lines.parquet")
    recs = ops.numbered_records(lines).select("file_path", "record_number", "line")
    for r in dups:
        a = recs.where(F.col("file_path") == r.file_path).drop("file_path")
        b = recs.where(F.col("file_path") == r.first_path).drop("file_path")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

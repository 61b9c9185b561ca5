"""Text scans, exports and screening jobs: round trips, brute force and SQL."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from screenwright.operators.intake import reconcile_file_footers
from screenwright.operators.lines import number_lines
from screenwright.plans import screening as plans
from screenwright.sources.landing import scan_text_lines
from screenwright.sources.writers import export_csv_batches
from tests.oracle import assert_same, duck


def test_case_routing_matches_sql(spark, medium, workdir):
    routed = plans.open_screening_cases(spark, medium, out=os.path.join(workdir, "cases"))
    assert_same(routed, duck(medium), plans.CASE_ROUTING_SQL)


def test_risk_details_match_sql(spark, medium):
    assert_same(plans.resolve_risk_details(spark, medium), duck(medium), plans.RISK_DETAILS_SQL)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_exact_name_screening_matches_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(plans.screen_names_against_list(spark, folder), duck(folder), plans.NAME_SCREENING_SQL)


def test_settle_matches_sql(spark, medium):
    assert_same(plans.settle_screening_attempts(spark, medium), duck(medium), plans.SETTLED_ATTEMPTS_SQL)


def test_scan_numbers_lines_like_the_files(spark, workdir):
    # Invented framed files for the test, one of them larger than a read split.
    folder = os.path.join(workdir, "landing")
    os.makedirs(folder)
    expected = {}
    for n, records in [("acme_cards_a.txt", 3), ("acme_cards_big.txt", 4000), ("acme_cards_empty.txt", 0)]:
        body = [f"{i}|Náme {i}|x|y|1990-01-01|{i:09d}|job|1|2|3|Land|e@x|ok" for i in range(records)]
        lines = ["BusinessName,acme,ProductName,cards,ref,1", *body, str(records)]
        with open(os.path.join(folder, n), "w", encoding="utf-8") as f:
            f.write("\n".join(lines))
        expected[n] = lines
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        scanned = scan_text_lines(spark, folder)
        numbered = number_lines(scanned, block_bytes=5000).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {}
    for r in numbered:
        got.setdefault(os.path.basename(r.file_path), {})[r.line_index] = r.line
    for name, lines in expected.items():
        assert [got[name][i] for i in range(len(lines))] == lines
    config = spark.createDataFrame([(1, "acme", "cards", 10, 13, 10)],
                                   "id int, business_id string, product_id string, split_size int, "
                                   "field_length int, configuration_split_size int")
    assert all(r.footer_ok for r in reconcile_file_footers(scanned, config).collect())


def test_an_exported_batch_is_one_named_file_with_its_values_unchanged(spark, workdir):
    values = [' a,"b" ', "", None, "two\nlines", "Zoë", "back\\slash", "#x"]
    rows = spark.createDataFrame([("b", "p q", "r", n, None, v, n // 4) for n, v in enumerate(values)],
                                 "business_id string, product_id string, request_id string, record_number long, hit_index int, "
                                 "raw_text string, batch_no int")
    for _ in range(2):  # exported again, the files are replaced
        export_csv_batches(rows, workdir)
    files = sorted(glob.glob(os.path.join(workdir, "**", "*.*"), recursive=True))
    assert [os.path.relpath(f, workdir) for f in files] == [
        f"business=b/product=p%20q/request=r/batch_no={n}/rows.csv" for n in (0, 1)]
    got = [r for f in files for r in csv.DictReader(open(f, newline="", encoding="utf-8"))]
    assert [r["raw_text"] for r in got] == [v or "" for v in values] and got[0]["product_id"] == "p q"


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_screened_records_and_their_json(spark, request, workdir, scale):
    import json

    folder = request.getfixturevalue(scale)
    got = plans.screen_and_resolve_records(spark, folder, out=f"{workdir}/o")
    assert_same(got, duck(folder), plans.SCREENED_RECORDS_SQL)
    lines = spark.read.text(f"{workdir}/o/json").select("value", "request_id").collect()
    rows = {(r.request_id, r.record_number): r for r in got.collect()}
    assert len(lines) == got.count()
    for line in lines:
        value = json.loads(line.value)
        row = rows[line.request_id, value["recordNumber"]]
        assert list(value) == ["fileName", "requestId", "data", "recordNumber", "fieldLength", "risks", "hit"]
        if scale == "medium":
            assert value["data"] == row.data.asDict() and value["hit"] == row.hit

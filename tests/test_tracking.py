"""Tracking jobs against DuckDB statements of the same results."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from screenwright.plans import intake
from screenwright.plans import tracking as plans
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_status_lookup_matches_reference_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(plans.lookup_request_status(spark, folder), duck(folder), plans.REQUEST_STATUS_LOOKUP_SQL)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_admission_matches_reference_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(plans.admit_new_files(spark, folder), duck(folder), plans.NEW_FILE_EVENTS_SQL)


@pytest.mark.parametrize("job,sql", [(plans.discover_landed_files, plans.LANDED_FILES_SQL),
                                     (plans.filter_settled_files, plans.SETTLED_FILES_SQL),
                                     (plans.stuck_requests, plans.STUCK_REQUESTS_SQL),
                                     (plans.apply_status_events, plans.STATUS_FOLD_SQL),
                                     (plans.request_turnaround, plans.REQUEST_TURNAROUND_SQL),
                                     (plans.landing_file_anomalies, plans.LANDING_ANOMALIES_SQL),
                                     (plans.status_sequence_anomalies, plans.STATUS_SEQUENCE_ANOMALIES_SQL)])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_landing_folder_matches_reference_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_registration_matches_reference_sql(spark, request, scale, workdir):
    folder = request.getfixturevalue(scale)
    rows = plans.register_landed_files(spark, folder, out=workdir)
    assert_same(rows, duck(folder), plans.NEW_REQUESTS_SQL)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_registry_merge_matches_reference_sql(spark, request, scale, workdir):
    folder = request.getfixturevalue(scale)
    merged = plans.update_request_registry(spark, folder, out=workdir)
    assert_same(merged, duck(folder), plans.REGISTRY_MERGE_SQL)


def test_estimated_subjects_are_within_five_percent(spark, medium):
    exact = defaultdict(set)
    files = defaultdict(list)
    for r in spark.read.parquet(f"{medium}/file_lines.parquet").collect():
        files[r.file_path].append((r.byte_offset, r.line))
    for path, lines in files.items():
        name = re.match(r"^([^_]*)_([^_]*)_(.*)[.]txt$", path.rsplit("/", 1)[-1])
        for _, line in sorted(lines)[1:-1] if name else []:
            fields = line.split("|")
            if len(fields) >= 6 and fields[5].strip(" "):
                exact[name[1]].add(fields[5].strip(" "))
    got = {r.business_id: r.distinct_subjects for r in intake.approx_distinct_subjects(spark, medium).collect()}
    assert got.keys() == exact.keys() and got
    assert all(abs(n - len(exact[b])) <= 0.05 * len(exact[b]) for b, n in got.items())


def test_latency_percentiles_are_right_by_rank(spark, medium):
    values = defaultdict(list)
    for r in plans.request_turnaround(spark, medium).join(
            spark.read.parquet(f"{medium}/request_registry.parquet").select("request_id", F.col("business_id").alias("b")),
            "request_id").collect():
        if r.minutes_to_export is not None:
            values[r.b].append(r.minutes_to_export)
    got = plans.export_latency_percentiles(spark, medium).collect()
    assert {r.business_id: r.requests for r in got} == {b: len(v) for b, v in values.items()} and got
    for r in got:
        own = values[r.business_id]
        for q, v in ((0.5, r.p50_minutes), (0.9, r.p90_minutes), (0.99, r.p99_minutes)):
            assert v in own and abs(sum(x <= v for x in own) - q * len(own)) <= 0.01 * len(own) + 1

"""Side outputs of the batch jobs: what each job writes besides the rows it returns."""

from __future__ import annotations

import os
import pathlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from screenwright.operators import intake as ops
from screenwright.operators import landing
from screenwright.plans import intake, messages, screening, tracking
from screenwright.sources.writers import read_batches, write_batch, write_json_results, write_text_parts


def _table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_split_writes_quarantine_topics_and_a_balanced_summary(spark, request, scale, workdir):
    folder = request.getfixturevalue(scale)
    out = os.path.join(workdir, "split")
    records = intake.split_file_requests(spark, folder, out=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    summary = spark.read.parquet(f"{out}/summary")

    # Every counted record is either emitted or quarantined, per request. A product
    # configured without a field length admits no width, so its requests show up
    # as unbalanced: their records are neither kept nor rejected.
    no_width = (_table(spark, folder, "request_registry")
                .join(_table(spark, folder, "product_config"), ["business_id", "product_id"])
                .where(F.col("field_length").isNull()).select("request_id"))
    unbalanced = summary.where(~F.col("balanced")).select("request_id")
    assert unbalanced.exceptAll(no_width).count() == 0 and no_width.exceptAll(unbalanced).count() == 0
    balanced_total = summary.where("balanced").agg(F.sum("counted")).first()[0] or 0
    assert records.count() + quarantine.count() == balanced_total

    # The quarantine holds exactly the width failures of the registered files.
    registered = _table(spark, folder, "request_registry").select("file_path").distinct()
    expected = (ops.quarantine_bad_records(_table(spark, folder, "file_lines"), _table(spark, folder, "product_config"))
                .join(registered, "file_path", "left_semi")
                .select("file_path", "record_number", "reason", "line"))
    got = quarantine.select("file_path", "record_number", "reason", "line")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    # One keyed message per record and one split status event per request.
    topic = spark.read.parquet(f"{out}/record_topic")
    keys = records.select(F.encode(F.concat_ws("-", "request_id", F.col("record_number").cast("string")),
                                   "UTF-8").alias("key"))
    assert topic.select("key").exceptAll(keys).count() == 0 and keys.exceptAll(topic.select("key")).count() == 0
    status = spark.read.parquet(f"{out}/status_topic")
    assert status.count() == summary.count() == status.select("key").distinct().count()


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_split_status_events_agree_with_the_written_split(spark, request, scale, workdir):
    folder = request.getfixturevalue(scale)
    out = os.path.join(workdir, "split")
    intake.split_file_requests(spark, folder, out=out)
    cols = ["request_id", "counted", "declared", "footer_ok", "emitted", "rejected", "balanced"]
    written = spark.read.parquet(f"{out}/summary").select(*cols)
    events = intake.split_status_events(spark, folder)
    assert written.exceptAll(events.select(*cols)).count() == 0
    assert events.select(*cols).exceptAll(written).count() == 0
    parsed = events.select("counted", "rejected", *[
        F.get_json_object("event", f"$.{field}").cast("bigint").alias(name)
        for name, field in (("r", "rejectedRecords"), ("t", "totalRecords"))],
                           F.get_json_object("event", "$.source").alias("source"))
    # the total is that of the record messages: all counted records, with the rejected ones stated beside it
    assert parsed.where("t <> counted OR r <> rejected").count() == 0
    assert parsed.where((F.col("source") != "ReadAndSplitFileRequest")).count() == 0


def test_strict_split_fails_on_a_footer_mismatch(spark, odd, workdir):
    summary = intake.split_file_requests(spark, odd, out=os.path.join(workdir, "lenient"))
    assert summary.count() > 0
    written = spark.read.parquet(os.path.join(workdir, "lenient", "summary"))
    if written.where(~F.col("footer_ok")).count() == 0:
        pytest.skip("no footer mismatch in these tables")
    with pytest.raises(ValueError, match="split check failed"):
        intake.split_file_requests(spark, odd, strict=True, out=os.path.join(workdir, "strict"))
    assert not os.path.exists(os.path.join(workdir, "strict", "record_topic"))


def test_part_files_hold_at_most_the_split_size(spark, medium, workdir):
    out = os.path.join(workdir, "stage")
    manifest = intake.stage_part_files(spark, medium, out=out)
    parts = (spark.read.text(f"{out}/parts")
             .select(F.col("request_id").cast("string"), F.col("value").alias("raw_text"),
                     F.input_file_name().alias("file")))
    sizes = (_table(spark, medium, "request_registry")
             .join(_table(spark, medium, "product_config"), ["business_id", "product_id"])
             .select("request_id", "split_size"))
    per_file = parts.groupBy("request_id", "file").count().join(sizes, "request_id")
    assert per_file.where(F.col("count") > F.col("split_size")).count() == 0
    want = manifest.select("request_id", "raw_text")
    got = parts.select("request_id", "raw_text")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_framed_files_hold_their_lines_in_order(spark, medium, workdir):
    out = os.path.join(workdir, "frame")
    lines = messages.frame_records_as_files(spark, medium, out=out)
    expected = {}
    for r in lines.collect():
        expected.setdefault(r.file_name, []).append((r.line_index, r.line))
    root = os.path.join(out, "files")
    assert set(os.listdir(root)) == set(expected)
    for name in expected:
        with open(os.path.join(root, name), encoding="utf-8", newline="") as fh:
            text = fh.read()
        body = [line for _, line in sorted(expected[name])]
        assert text == "\n".join(body)
        assert body[0].startswith("BusinessName,") and body[-1] == str(len(body) - 2)


def test_a_large_group_of_a_batch_is_written_by_several_tasks(spark, workdir):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(0, 200_000, 1, 8).select("id", F.lit("r").alias("request"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    spark.conf.set(name, "1m")
    try:
        write_batch(rows, f"{workdir}/table", 0, ["request"], spread=[F.floor(F.col("id") / 1_000_000)])
    finally:
        spark.conf.unset(name)
    assert len(list(pathlib.Path(workdir, "table").rglob("*.parquet"))) > 3
    stored = read_batches(spark, f"{workdir}/table")
    assert sorted(stored.columns) == ["batch_id", "id", "request", "text"] and stored.distinct().count() == 200_000


def test_parts_are_single_files_whose_number_follows_the_records(spark, workdir):
    rows = [("r", n, n // 2, f"t{n}") for n in range(2100)] + [("s", 1, 0, "")]
    write_text_parts(spark.createDataFrame(rows, "request_id string, record_number long, part_no int, line string"), f"{workdir}/parts")
    found = {p.relative_to(f"{workdir}/parts").as_posix(): sorted(p.read_text().splitlines())
             for p in pathlib.Path(workdir, "parts").rglob("*.txt")}
    assert found == {"request_id=s/block=0/part-0.txt": [""]} | {
        f"request_id=r/block={n // 1000}/part-{n}.txt": sorted([f"t{2 * n}", f"t{2 * n + 1}"]) for n in range(1050)}


def test_screened_records_fill_one_file_for_many_records(spark, workdir):
    rows = spark.range(4000).select(F.lit("r").alias("request_id"), F.col("id").alias("record_number"), F.lit("x").alias("line"))
    write_json_results(rows, f"{workdir}/json")
    assert spark.read.text(f"{workdir}/json").count() == 4000
    assert len(list(pathlib.Path(workdir, "json", "request_id=r").glob("part-*"))) == 1


def test_cases_and_cleared_rows_are_written_apart(spark, medium, workdir):
    out = os.path.join(workdir, "cases")
    routed = screening.open_screening_cases(spark, medium, out=out)
    cases = spark.read.parquet(f"{out}/routed/route=case")
    cleared = spark.read.parquet(f"{out}/routed/route=cleared")
    assert cases.where(F.col("risk_count") < 1).count() == 0
    assert cleared.where(F.col("risk_count") != 0).count() == 0
    assert cases.count() + cleared.count() == routed.count()


def test_registration_appends_admitted_files_once(spark, medium, workdir):
    registry_path = os.path.join(workdir, "registry")
    rows = tracking.register_landed_files(spark, medium, registry=registry_path,
                                          out=os.path.join(workdir, "register"))
    registry = _table(spark, medium, "request_registry")
    admitted = rows.where(F.col("status") == "INITIALIZED")
    if admitted.count() == 0:
        pytest.skip("no new files to admit in these tables")
    added = spark.read.parquet(registry_path)
    assert added.count() == admitted.count()
    assert added.select("id").distinct().count() == added.count()
    assert added.agg(F.min("id")).first()[0] > registry.agg(F.max("id")).first()[0]
    events = spark.read.parquet(os.path.join(workdir, "register", "file_events"))
    assert events.count() == admitted.count()
    # Running again against the registry with the additions admits nothing.
    grown = registry.unionByName(added.select(*registry.columns))
    again = landing.register_landed_files(_table(spark, medium, "landing_events"), grown,
                                          _table(spark, medium, "product_config"))
    assert again.where(F.col("status") == "INITIALIZED").count() == 0


def test_registry_update_keeps_every_row(spark, medium, workdir):
    merged = tracking.update_request_registry(spark, medium, out=os.path.join(workdir, "registry"))
    registry = _table(spark, medium, "request_registry")
    assert merged.count() == registry.count()
    assert merged.select("id").exceptAll(registry.select(F.col("id").cast("bigint"))).count() == 0


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_framed_lines_match_reference_sql(spark, request, scale, workdir):
    from tests.oracle import assert_same, duck

    folder = request.getfixturevalue(scale)
    lines = messages.frame_records_as_files(spark, folder, out=os.path.join(workdir, "frame"))
    assert_same(lines, duck(folder), messages.FRAMED_LINES_SQL)

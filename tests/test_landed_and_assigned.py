"""One run over a landing folder, provider calls with retries, and locks of alerts to reviewers."""

from __future__ import annotations

import glob
import time

import numpy as np
import pytest
from screenwright.operators.provider import screen_with_retries
from screenwright.plans import landed
from tests.oracle import assert_same, duck


def test_landed_files_once(spark, medium, odd, workdir):
    for name, folder in (("medium", medium), ("odd", odd)):
        out = f"{workdir}/{name}"
        first = landed.screen_landed_files(spark, folder, out)
        assert_same(first, duck(folder), landed.LANDED_RESULTS_SQL)
        files = set(glob.glob(f"{out}/**/*.*", recursive=True))
        again = landed.screen_landed_files(spark, folder, out)
        assert_same(again, duck(folder), landed.LANDED_RESULTS_SQL)
        assert {f for f in set(glob.glob(f"{out}/**/*.*", recursive=True)) - files if "/file_report/" not in f} == set()
        exported = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{out}/export")
        assert exported.count() == first.count()
        registry = spark.read.parquet(f"{out}/registry")
        assert registry.where("status <> 'COMPLETED'").count() == 0
        assert registry.select("file_path").distinct().count() == registry.count()
        assert spark.read.parquet(f"{out}/file_report").where("not footer_ok").count() > 0
        assert spark.read.parquet(f"{out}/quarantine").where("reason is null or reason = ''").count() == 0


def test_run_that_broke_off_is_repeated(spark, small, workdir, monkeypatch):
    write = landed.write_batch

    def broken(df, path, *args, **kwargs):
        if path.endswith("/registry"):
            raise OSError("storage is gone")
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(landed, "write_batch", broken)
    with pytest.raises(OSError):
        landed.screen_landed_files(spark, small, workdir)
    monkeypatch.setattr(landed, "write_batch", write)
    assert_same(landed.screen_landed_files(spark, small, workdir), duck(small), landed.LANDED_RESULTS_SQL)


def test_provider_is_asked_again_only_for_failed_records(spark):
    def provider(records, call):  # made up for the test: some records never get an answer, one call breaks
        if call == 1 and (records["record_number"] > 90).any():
            raise TimeoutError("no answer")
        return [f"busy {call}" if n % 10 == 0 and n % 3 >= call - 1 else [n, 7, n] for n in records["record_number"].tolist()]

    records = spark.createDataFrame([("r", n, "x") for n in range(1, 101)], "request_id string, record_number long, name string")
    results = {}
    for most in (1, 2, 4):
        rows = screen_with_retries(records.coalesce(1), provider, most, 0.01, 0.02, per_call=30).collect()
        assert len(rows) == 100
        results[most] = {r.record_number: r for r in rows}
        for n, r in results[most].items():
            needed = 2 if n > 90 else 1
            if n % 10 == 0:
                needed = max(needed, n % 3 + 2)
            assert (r.outcome, r.attempts) == (("ok", needed) if needed <= most else ("failed", most))
            assert (r.risk_ids, r.error) == ((sorted({n, 7}), None) if r.outcome == "ok" else (None, r.error)) and (r.error or r.risk_ids)
    assert all(results[4][n] == r for n, r in results[2].items() if r.outcome == "ok")
    assert results[1][95].error == "TimeoutError: no answer"
    with pytest.raises(ValueError):
        screen_with_retries(records, provider, 0)


def test_waits_grow_up_to_a_limit(spark):
    records = spark.createDataFrame([("r", 1)], "request_id string, record_number long")
    start = time.time()
    row = screen_with_retries(records, lambda r, call: ["no"] * len(r), 5, 0.2, 0.5).first()  # 0.2 + 0.4 + 0.5 + 0.5 seconds
    assert 1.6 <= time.time() - start < 30 and (row.attempts, row.error) == (5, "no")
    short = screen_with_retries(records, lambda r, call: [], 1).first()
    assert (short.outcome, short.error) == ("failed", "0 answers for 1 records")

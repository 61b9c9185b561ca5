"""Daily name screening and the persons behind records, against DuckDB statements, plain Python and their laws."""

from __future__ import annotations

import datetime
import itertools
import random

import pytest
from pyspark.sql import functions as F

from screenwright.operators.daily import listed_spells
from screenwright.operators.identities import link_client_identities
from screenwright.plans import daily, screening
from screenwright.sources.tables import Tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_results_equal_their_statements(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(daily.screen_client_names_daily(spark, folder), duck(folder), daily.DAILY_SCREENINGS_SQL)
    assert_same(screening.link_client_identities(spark, folder), duck(folder), screening.CLIENT_IDENTITIES_SQL)


def test_days_in_several_runs_give_the_same_rows(spark, medium, workdir):
    whole = sorted(map(str, daily.screen_client_names_daily(spark, medium, out=f"{workdir}/whole").collect()))
    stops = [datetime.date(2026, 3, d) for d in (1, 6, 7, 7, 20)]
    for stop in [*stops, None, None]:
        parts = daily.screen_client_names_daily(spark, medium, out=f"{workdir}/parts", until=stop)
    assert sorted(map(str, parts.collect())) == whole and whole
    assert parts.select("reason").distinct().count() == 2


def test_each_record_has_the_outcome_of_screening_everything(spark, medium, workdir):
    daily.screen_client_names_daily(spark, medium, out=f"{workdir}/o")
    spells = listed_spells(Tables(spark, medium).risk_list_changes).where("name is not null").collect()
    for day in (datetime.date(2026, 3, 9), datetime.date(2026, 3, 29)):
        listed = {}
        for s in spells:
            if s.since <= day and (s.until is None or s.until > day):
                listed.setdefault(s.name, []).append(s.risk_id)
        rows = daily.record_outcomes(spark, f"{workdir}/o", day).collect()
        assert rows and all(r.hit_ids == sorted(listed.get(r.name, [])) for r in rows)


def test_a_file_registered_late_is_screened_by_the_next_run(spark, workdir):
    """Made-up files, clients and watch-list entries: one file is registered after its day, one entry comes and goes."""
    ts = datetime.datetime
    line = "1|{}|p|a|1980-01-01|s|o|1|1|1|c|e|x"
    lines = [(f, i * 100, t) for f, names in (("/in/a_b_1.txt", ["Ann  Lee", "Bo"]), ("/in/a_b_2.txt", ["ann lee", "Cy"]))
             for i, t in enumerate(["head", *map(line.format, names), "2"])]
    tables = {
        "file_lines": spark.createDataFrame(lines, "file_path string, byte_offset long, line string"),
        "landing_events": spark.createDataFrame([("/in/a_b_1.txt", ts(2026, 1, 1, 9)), ("/in/a_b_2.txt", ts(2026, 1, 1, 9)),
                                                 ("/in/other.txt", ts(2026, 1, 3))], "file_path string, observed_at timestamp"),
        "risk_list_changes": spark.createDataFrame(
            [(1, 7, "ADDED", "ANN LEE", ts(2026, 1, 2)), (2, 7, "REMOVED", None, ts(2026, 1, 3)), (3, 8, "ADDED", None, ts(2026, 1, 1))],
            "change_id long, risk_id long, action string, name string, changed_at timestamp")}
    registry = spark.createDataFrame([("r1", "a", "b", "/in/a_b_1.txt"), ("r2", "a", "b", "/in/a_b_2.txt")],
                                     "request_id string, business_id string, product_id string, file_path string")
    for name, table in tables.items():
        table.write.parquet(f"{workdir}/{name}.parquet")
    registry.where("request_id = 'r1'").write.parquet(f"{workdir}/request_registry.parquet")
    daily.screen_client_names_daily(spark, workdir, out=f"{workdir}/o", until=datetime.date(2026, 1, 2))
    registry.where("request_id = 'r2'").write.mode("append").parquet(f"{workdir}/request_registry.parquet")
    spark.catalog.refreshByPath(f"{workdir}/request_registry.parquet")
    got = daily.screen_client_names_daily(spark, workdir, out=f"{workdir}/o").collect()
    assert sorted((r.day.day, r.request_id, r.record_number, r.name, r.reason, r.hit_ids) for r in got) == [
        (1, "r1", 1, "ann lee", "new_name", []), (1, "r1", 2, "bo", "new_name", []),
        (2, "r1", 1, "ann lee", "list_change", [7]), (3, "r1", 1, "ann lee", "list_change", []),
        (3, "r2", 1, "ann lee", "list_change", []), (3, "r2", 2, "cy", "new_name", [])]


def test_no_day_and_no_record(spark, medium, workdir):
    for name in ("file_lines", "landing_events", "risk_list_changes", "request_registry"):
        spark.read.parquet(f"{medium}/{name}.parquet").where("false").write.parquet(f"{workdir}/{name}.parquet")
    assert daily.screen_client_names_daily(spark, workdir).isEmpty()
    assert screening.link_client_identities(spark, workdir).isEmpty()


def test_persons_of_random_records(spark):
    """Made-up records with few distinct values, so that matches form long chains; every pair is compared."""
    rng = random.Random(5)
    values = [(f"r{rng.randrange(3)}", i, rng.choice(["", "Zoé", "ZOÉ ", *map(str, range(40))]),
               rng.choice(["", " ", *map(str, range(40))]), rng.choice(["", *map(str, range(40))])) for i in range(300)]
    records = spark.createDataFrame(values, "request_id string, record_number long, n string, d string, s string")
    fields = F.array(F.lit("id"), "n", F.lit("phone"), F.lit("address"), "d", "s")
    got = link_client_identities(records.select("request_id", "record_number", fields.alias("fields"))).collect()

    root = {v[:2]: v[:2] for v in values}

    def top(key):
        while root[key] != key:
            key = root[key]
        return key

    plain = [(v[:2], ("zoé" if v[2].startswith("Z") else v[2], v[3].strip(), v[4])) for v in values]
    for (a, x), (b, y) in itertools.combinations(plain, 2):
        if sum(p == q != "" for p, q in zip(x, y)) >= 2:
            low, high = sorted((top(a), top(b)))
            root[high] = low
    persons = {k: top(k) for k in root}
    sizes = {p: list(persons.values()).count(p) for p in persons.values()}
    assert max(sizes.values()) > 3
    assert {(r.request_id, r.record_number): (r.person_id, r.person_records) for r in got} == {
        k: (f"{p[0]}-{p[1]}", sizes[p]) for k, p in persons.items()}

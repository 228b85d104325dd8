"""One spelling per name, revenue classes and price alerts; small rows are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from table_rows import assert_same, duck_rows, rows_of

from batchflow.functions.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from batchflow.jobs import raw_zone, warehouse as jobs
from batchflow.plans import catalog, names, revenue
from batchflow.plans.sql import reference_sql
from batchflow.streaming.alerts import PriceAlerts
from batchflow.workspace import run_dir

CLASSES = ["id", "revenue", "rank_no", "running_share", "abc_class"]


def _clean(spark, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in CLEAN_SCHEMA.fieldNames()) for r in rows], CLEAN_SCHEMA)


def test_names_meet_in_one_spelling():
    assert names.same_name(" TOYS") == names.same_name("toys\n") == names.same_name("\x00ｔｏｙｓ　") == "toys"
    assert names.same_name("Home \t\x07 Garden") == "home garden" != names.same_name("home/garden")
    assert names.same_name("") == names.same_name(" \n") == "" and names.same_name(None) is None


def test_most_frequent_spelling_stands_for_the_name(spark):
    values = ["toys", "toys", " TOYS", "toys\n", "Mugs", "mugs", "", " ", "home/garden", "home garden", None, None]
    rows = _clean(spark, [{"id": i, "category": v, "dt": "2025-01-01"} for i, v in enumerate(values)])
    found = names.main_spellings(rows, "category")
    got = {r["id"]: r["category"] for r in names.harmonise(rows, {"category": found}).collect()}
    assert [got[i] for i in range(len(values))] == [
        "toys", "toys", "toys", "toys", "Mugs", "Mugs", "", "", "home/garden", "home garden", None, None]
    assert {(r["spelling"], r["rows"]) for r in found.where("main_spelling = 'toys'").collect()} == {
        ("toys", 2), (" TOYS", 1), ("toys\n", 1)}


def test_harmonised_catalog_equals_brute_force(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/raw_product_lines.parquet")
    clean = [r.asDict() for r in catalog.clean_lines(lines).collect()]
    for column in ("category", "brand"):
        counts, by_name = Counter(r[column] for r in clean), defaultdict(list)
        for spelling in counts:
            by_name[names.same_name(spelling)].append(spelling)
        main = {s: min(group, key=lambda s: (-counts[s], s.encode())) for group in by_name.values() for s in group}
        for r in clean:
            r[column] = main[r[column]]
    stored = raw_zone.harmonise_category_and_brand(spark, sf_dir)
    assert_same(rows_of(stored), rows_of(_clean(spark, clean), CLEAN_COLUMNS), "harmonised")
    again = names.harmonise(stored, {c: names.main_spellings(stored, c) for c in names.NAMED_COLUMNS})
    assert_same(rows_of(again, CLEAN_COLUMNS), rows_of(stored), "harmonised twice")


def test_replaced_spellings_are_reported(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/raw_product_lines.parquet")
    report = run_dir(spark, "spelling_report")
    names.store_harmonised(spark, lines, run_dir(spark, "zone"), report, run_dir(spark, "scratch"))
    clean = catalog.clean_lines(lines)
    counts = {c: {r[c]: r["count"] for r in clean.groupBy(c).count().collect()} for c in names.NAMED_COLUMNS}
    for r in spark.read.parquet(f"{report}/replaced").collect():
        assert r["spelling"] != r["main_spelling"] and counts[r["column_name"]][r["spelling"]] == r["rows"]
        assert names.same_name(r["spelling"]) == names.same_name(r["main_spelling"])


def test_revenue_classes_match_reference(spark, sf_dir, duck):
    assert_same(rows_of(jobs.revenue_abc_classes(spark, sf_dir), CLASSES),
                duck_rows(duck, reference_sql("revenue_classes"), CLASSES), "revenue classes")


def test_revenue_ranks_across_ranges(spark):
    def days(i, before, after, price, second="2025-01-02"):
        return [{"id": i, "dt": "2025-01-01", "stock": before, "price": 1.0}, {"id": i, "dt": second, "stock": after, "price": price}]

    rows = (days(1, 80, 0, 1.0) + days(2, 15, 0, 1.0) + days(3, 5, 0, 1.0) + days(4, 1, 9, 5.0)
            + days(5, 9, 0, float("nan")) + days(6, 9, 0, float("inf")) + days(7, 9, 0, 1.0, "2025-01-03"))
    for load in (rows, rows + rows):  # a doubled load changes nothing
        got = [tuple(r) for r in revenue.abc_classes(_clean(spark, load), ranges=3).orderBy("rank_no").collect()]
        assert got == [(1, 80.0, 1, 0.8, "A"), (2, 15.0, 2, 0.95, "B"), (3, 5.0, 3, 1.0, "C")] + [
            (i, 0.0, i, 1.0, "C") for i in (4, 5, 6, 7)]
    nothing = revenue.abc_classes(_clean(spark, days(1, 1, 1, 1.0))).collect()
    assert [tuple(r) for r in nothing] == [(1, 0.0, 1, None, "C")]
    assert revenue.abc_classes(_clean(spark, [])).count() == 0


@pytest.fixture
def warehouse_rows(spark):
    prices = {1: 10.0, 2: 10.0, 3: 10.0, 4: 10.0, 5: float("nan"), 7: 10.0}
    old = {"id": 1, "dt": "2024-12-01", "price": 500.0}
    return _clean(spark, [old, *({"id": i, "dt": "2025-01-01", "price": p} for i, p in prices.items())])


def test_price_alerts_by_batch(spark, warehouse_rows):
    alerts = PriceAlerts(warehouse_rows, run_dir(spark, "alerts"))
    assert alerts.result(spark).count() == 0
    first = {1: 20.0, 2: 20.01, 3: 4.99, 4: float("nan"), 5: 1.0, 6: 1.0, None: 1.0}
    batch = _clean(spark, [{"id": i, "dt": "2025-01-02", "price": p} for i, p in first.items()])
    for _ in range(2):  # a replayed batch repeats no alert
        alerts(batch, 0)
    later = PriceAlerts(warehouse_rows.where(F.lit(False)), alerts.root)  # a restart keeps the prices it began with
    later(_clean(spark, [{"id": 7, "dt": "2025-01-03", "price": 100.0}]), 1)
    got = later.result(spark).select("dt", "id", "last_price", "last_dt").collect()
    assert sorted(tuple(r) for r in got) == [
        ("2025-01-02", 2, 10.0, "2025-01-01"), ("2025-01-02", 3, 10.0, "2025-01-01"),
        ("2025-01-02", 4, 10.0, "2025-01-01"), ("2025-01-03", 7, 10.0, "2025-01-01")]

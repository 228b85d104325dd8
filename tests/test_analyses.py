"""Analyses without reference SQL, checked against brute force or their stated error bounds."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from table_rows import assert_same, duck_rows, rows_of
from batchflow.jobs import raw_zone, warehouse as wh_jobs
from batchflow.plans import raw, warehouse


@pytest.fixture(scope="module")
def wh(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/warehouse_products.parquet")


@pytest.fixture(scope="module")
def current_rows(wh):
    return warehouse.current_snapshot(wh).collect()


def test_current_snapshot_matches_reference(spark, sf_dir, duck):
    from batchflow.plans.sql import reference_sql
    df = wh_jobs.current_catalog_snapshot(spark, sf_dir)
    sql = reference_sql("current_snapshot")
    assert_same(rows_of(df, ["id", "dt", "price", "stock", "title"]),
                duck_rows(duck, sql, ["id", "dt", "price", "stock", "title"]), "current")


def test_approx_distinct_within_bound(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/raw_product_lines.parquet")
    exact = {r["dt"]: r["n"] for r in raw.records_with_id(lines).where("id is not null").groupBy("dt")
             .agg(F.count_distinct("id").alias("n")).collect()}
    approx = {r["dt"]: r["approx_ids"] for r in raw_zone.approx_distinct_products_by_date(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_top_tags_within_bound(wh):
    occ = Counter(t for r in wh.select("tags").collect() for t in (r["tags"] or []) if t is not None)
    n = sum(occ.values())
    got = warehouse.approx_top_tags(wh, 20).orderBy("rank_no").collect()
    assert [r["rank_no"] for r in got] == list(range(1, min(20, len(occ)) + 1))
    assert all(abs(r["approx_count"] - occ[r["tag"]]) <= 0.001 * n for r in got)
    twentieth = sorted(occ.values(), reverse=True)[min(20, len(occ)) - 1]
    must = {t for t, c in occ.items() if c > twentieth + 0.002 * n}
    assert must <= {r["tag"] for r in got}


def test_price_quantiles_within_rank_bound(wh):
    rows = wh.distinct().where(~F.isnan("price")).select("dt", "category", "price").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r["dt"], r["category"])].append(r["price"])
    for r in warehouse.approx_price_quantiles(wh).collect():
        prices = sorted(groups[(r["dt"], r["category"])])
        n = len(prices)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in prices
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_daily_diff_matches_python(wh):
    state = {(r["dt"], r["id"]): r for r in warehouse.daily_state(wh).collect()}
    dates = sorted({r["dt"] for r in wh.select("dt").distinct().collect()})
    cols = ["brand", "category", "price", "rating", "stock", "title"]

    def same(a, b):
        return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))

    expected = set()
    for prev, cur in zip(dates, dates[1:]):
        ids_p = {i for d, i in state if d == prev}
        ids_c = {i for d, i in state if d == cur}
        for i in ids_c - ids_p:
            expected.add((cur, i, prev, "added", ()))
        for i in ids_p - ids_c:
            expected.add((cur, i, prev, "removed", ()))
        for i in ids_c & ids_p:
            diff = tuple(c for c in cols if not same(state[(cur, i)][c], state[(prev, i)][c]))
            if diff:
                expected.add((cur, i, prev, "changed", diff))
    got = {(r["dt"], r["id"], r["prev_dt"], r["change"], tuple(r["changed_columns"]))
           for r in warehouse.daily_catalog_diff(wh).collect()}
    assert got == expected


def test_stock_out_forecast_flags_zero_stock(wh):
    out = {r["id"]: r for r in warehouse_models(wh).collect()}
    cur = {r["id"]: r for r in warehouse.current_snapshot(wh).collect()}
    assert out.keys() == cur.keys()
    assert all(out[i]["will_stock_out"] for i, r in cur.items() if r["stock"] == 0 and out[i]["last_stock"] == 0)


def warehouse_models(wh):
    from batchflow.plans.models import stock_out_forecast
    return stock_out_forecast(wh)


def test_impute_category_holds_out_accuracy(wh):
    from batchflow.plans.models import impute_category
    import re

    pattern = re.compile(r"^[A-Za-z0-9_\- ]+\n?$")
    rows = impute_category(wh).collect()
    held = [r for r in rows if r["id"] % 5 == 0 and r["category"] != "misc" and pattern.search(r["category"])]
    assert held, "no held-out products"
    assert sum(r["predicted"] == r["category"] for r in held) >= 0.9 * len(held)


def test_kmeans_and_anomalies_cover_products(wh):
    from batchflow.plans.models import kmeans_dimensions, price_anomalies

    km = kmeans_dimensions(wh).collect()
    assert len({r["id"] for r in km}) == len(km) == wh.where("id IS NOT NULL").select("id").distinct().count()
    whole = [all(r[c] is not None and r[c] == r[c] for c in ("width", "height", "depth", "weight")) for r in km]
    assert any(whole) and all((r["distance"] is not None and r["distance"] >= 0) == ok for r, ok in zip(km, whole, strict=True))
    an = price_anomalies(wh).collect()
    assert len(an) == len(km)
    assert all((r["expected_price"] is not None and r["expected_price"] > 0) == (r["price"] is not None and r["price"] > 0) for r in an)


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_value_type_drift_matches_python(spark, sf):
    import json as _json

    from table_rows import data_dir
    from batchflow.functions.schemas import RAW_FIELDS

    lines = spark.read.parquet(f"{data_dir(sf)}/raw_product_lines.parquet")
    expected = Counter()
    for r in lines.select("dt", "line").collect():
        try:
            obj = _json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            expected[(r["dt"], k, _kind(v))] += 1
        for f in RAW_FIELDS:
            if f not in obj:
                expected[(r["dt"], f, "absent")] += 1
    got = Counter({(r["dt"], r["field"], r["kind"]): r["records"] for r in raw.value_type_drift(lines).collect()})
    assert got == expected

"""The clean step: reference SQL, hand-built edge cases and partitioning independence."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from table_rows import assert_same, data_dir, duck_rows, rows_of
from batchflow.functions.schemas import CLEAN_COLUMNS
from batchflow.plans import catalog
from batchflow.plans.sql import reference_sql


def _lines(spark, records, dt="2025-01-01"):
    """Raw lines from Python values; ``None`` entries become the given raw text."""
    rows = []
    for i, rec in enumerate(records):
        text = rec if isinstance(rec, str) else json.dumps(rec, ensure_ascii=False)
        rows.append((i, dt, f"products_api/dt={dt}/part-0000.json.gz", i, f"2025-01-01 00:00:{i:02d}", text))
    return spark.createDataFrame(rows, "line_id long, dt string, object_key string, line_no long, landed_at string, line string") \
        .withColumn("landed_at", F.to_timestamp("landed_at"))


def _rec(seq_id, category="toys", brand="Acme", price=1, stock=1, **extra):
    rec = {"id": seq_id, "title": "Café mug", "category": category, "brand": brand, "price": price, "rating": 4.5,
           "stock": stock, "tags": ["mug"], "warrantyInformation": "1 year warranty",
           "shippingInformation": "Ships in 2 days", "weight": 2,
           "dimensions": {"width": 1.5, "height": 2, "depth": 3}, "created_at": "2025-01-01", "source": "fixture"}
    rec.update(extra)
    return rec


# Invented edge-case batch: each row exercises one cleaning rule.
EDGE = [
    _rec(1, price=9.99, stock=5),
    _rec(2, category=None, brand=None, price=0, stock=0),
    _rec(3, price=-1, stock=5),
    _rec(3, price=10, stock=5),
    _rec(4, price=None, stock=5),
    _rec(5, price=10, stock=-1),
    _rec(6, brand="", price="12.5", stock="3.7"),
    _rec(7, price="n/a", stock=5),
    _rec(8, price=1000000, stock=1),
    _rec(9, price=1000000.01, stock=1),
    _rec(None, price=1, stock=1),
    _rec("x", price=2, stock=1),
    _rec(10, category="home/garden"),
    _rec(11, category=""),
    _rec(12, price="NaN"),
    _rec(13, stock="-0.5"),
    _rec("1", price=5, stock=1),
]


def test_edge_cases(spark):
    out = {r["id"]: r for r in catalog.clean_lines(_lines(spark, EDGE)).collect()}
    assert sorted(out, key=lambda x: (x is None, x)) == [1, 2, 6, 8, 9, 10, 11, 12, 13, None]
    assert out[2]["category"] == "misc" and out[2]["brand"] == "Unknown"
    assert out[6]["price"] == 12.5 and out[6]["stock"] == 3 and out[6]["brand"] == ""
    assert out[8]["is_price_reasonable"] is True and out[9]["is_price_reasonable"] is False
    assert out[12]["price"] != out[12]["price"] and out[12]["is_price_reasonable"] is False
    assert out[13]["stock"] == 0
    assert out[1]["title"] == "Café mug" and out[1]["width"] == 1.5


def test_edge_case_checks(spark):
    clean = catalog.clean_lines(_lines(spark, EDGE))
    report = {r["check_name"]: r for r in catalog.validate_days(clean).collect()}
    assert report["not_null"]["unexpected_count"] == 1
    assert report["unique"]["success"] and report["row_count"]["success"]
    assert (report["between"]["unexpected_count"], report["between"]["missing_count"]) == (1, 1)
    assert report["regex"]["unexpected_count"] == 2


def test_odd_records(spark):
    odd = [
        "", "   ", '{"id": 20, "title": "tru', "[1, 2]",
        _rec(21, dimensions=None), _rec(22, dimensions={"width": "2"}), _rec(23, created_at="bad"),
        _rec(24, created_at="2025-02-30"), _rec(25, category="toys\n"), _rec(26, category="toys\r"),
        _rec(27, id_=None, discountPercentage=3), {k: v for k, v in _rec(28).items() if k != "brand"},
        _rec(29, price="1e3"), _rec(30, id=5.0),
    ]
    out = {r["id"]: r for r in catalog.clean_lines(_lines(spark, odd)).collect()}
    assert out[21]["width"] is None and out[22]["width"] == 2.0 and out[22]["depth"] is None
    assert out[23]["created_at"] is None and out[24]["created_at"] is None
    assert out[28]["brand"] == "Unknown" and out[29]["price"] == 1000.0 and 5 in out
    report = {r["check_name"]: r for r in catalog.validate_days(catalog.clean_lines(_lines(spark, odd))).collect()}
    assert report["regex"]["unexpected_count"] == 1  # "toys\r" fails, "toys\n" passes


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_clean_matches_reference_sql(spark, sf):
    import duckdb

    d = data_dir(sf)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_product_lines AS SELECT * FROM read_parquet('{d}/raw_product_lines.parquet')")
    lines = spark.read.parquet(f"{d}/raw_product_lines.parquet")
    clean = catalog.clean_lines(lines)
    assert_same(rows_of(clean), duck_rows(con, reference_sql("clean_rows"), CLEAN_COLUMNS), sf)


def test_clean_ignores_partitioning(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/raw_product_lines.parquet")
    base = rows_of(catalog.clean_lines(lines))
    shuffled = lines.repartition(13, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    assert rows_of(catalog.clean_lines(shuffled)) == base


def test_clean_keys_unique(spark, sf_dir):
    clean = catalog.clean_lines(spark.read.parquet(f"{sf_dir}/raw_product_lines.parquet"))
    assert clean.groupBy("dt", "id").count().where("count > 1").count() == 0


def test_clean_plan_has_no_python(spark, sf_dir):
    clean = catalog.clean_lines(spark.read.parquet(f"{sf_dir}/raw_product_lines.parquet"))
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        clean.explain("formatted")
    plan = buf.getvalue()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_checks_of_clean_match_reference_sql(spark, sf_dir, duck):
    clean = catalog.clean_lines(spark.read.parquet(f"{sf_dir}/raw_product_lines.parquet"))
    report = catalog.validate_days(clean)
    assert_same(rows_of(report), duck_rows(duck, reference_sql("clean_checks"), report.columns), "clean checks")


def test_operator_jobs_compose_to_the_clean(spark, sf_dir):
    from batchflow.jobs import operators, raw_zone

    lines = spark.read.parquet(f"{sf_dir}/raw_product_lines.parquet")
    assert rows_of(operators.flag_rows(spark, sf_dir)) == rows_of(catalog.clean_lines(lines))
    assert operators.dedupe_by_key(spark, sf_dir).count() == raw_zone.dedupe_raw_first_arrival(spark, sf_dir).count()
    casts = {r["line_id"]: r for r in operators.cast_columns(spark, sf_dir).collect()}
    assert all(isinstance(r["id"], int) or r["id"] is None for r in casts.values())

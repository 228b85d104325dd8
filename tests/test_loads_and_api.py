"""Gate, quarantine, merges, JDBC and API ingestion against plain Python or DuckDB."""

from __future__ import annotations

import json
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from table_rows import rows_of
from batchflow import tables
from batchflow.functions.schemas import CLEAN_COLUMNS
from batchflow.jobs import api as api_jobs, zones
from batchflow.plans import catalog

PATTERN = re.compile(r"^[A-Za-z0-9_\- ]+\n?$")


def test_upsert_current_catalog(spark, sf_dir):
    from batchflow.plans.warehouse import current_snapshot

    src = tables.processed(spark, sf_dir)
    passing = [p[0] for p in catalog.gate(catalog.validate_days(src), raise_on_failure=False)[0]]
    start = current_snapshot(tables.warehouse(spark, sf_dir)).withColumn("_k", F.lit(0))
    batch = src.where(F.col("dt").isin(passing) & F.col("id").isNotNull()).withColumn("_k", F.lit(1))
    w = Window.partitionBy("id").orderBy(F.col("_k").desc(), F.col("dt").desc())
    expected = start.unionByName(batch).withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*CLEAN_COLUMNS)
    assert rows_of(zones.upsert_current_catalog(spark, sf_dir)) == rows_of(expected)


def _python_pages(spark, sf_dir):
    rows = tables.api_attempts(spark, sf_dir).collect()
    latest = {}
    for r in rows:
        k = (r["run_date"], r["page_offset"])
        if k not in latest or (r["fetched_at"], r["response_id"]) > (latest[k]["fetched_at"], latest[k]["response_id"]):
            latest[k] = r
    out = {}
    for k, r in latest.items():
        try:
            body = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            body = None
        good = 200 <= r["http_status"] <= 299 and isinstance(body, dict)
        out[k] = (good, body)
    return out


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def test_ingest_matches_python(spark, sf_dir):
    pages = _python_pages(spark, sf_dir)
    ok_runs = {d for d in {k[0] for k in pages} if all(g for (rd, _), (g, _) in pages.items() if rd == d)}
    expected = []
    for d in sorted(ok_runs):
        seq = 0
        for off in sorted(o for (rd, o) in pages if rd == d):
            for item in (pages[(d, off)][1].get("products") or []):
                expected.append((d, seq, _text(item.get("id")), item.get("title"), _text(item.get("price"))))
                seq += 1
    got = api_jobs.ingest_api_to_raw_zone(spark, sf_dir).select("dt", "seq", "id", "title", "price").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)
    assert ok_runs != {k[0] for k in pages}  # one run fails and lands nothing


def test_unnest_matches_python(spark, sf_dir):
    pages = _python_pages(spark, sf_dir)
    expected = []
    for (d, off), (good, body) in pages.items():
        if good:
            for pos, item in enumerate(body.get("products") or []):
                expected.append((d, off, pos, _text(item.get("id")), _text(item.get("stock")), item.get("brand")))
    got = api_jobs.unnest_api_pages(spark, sf_dir).select("run_date", "page_offset", "pos", "id", "stock", "brand").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_no_successful_run_lands_nothing(spark, tmp_path):
    attempts = spark.createDataFrame([("2025-01-01", 0, 500, 1, 1, "{}")], "run_date string, page_offset bigint, "
                                     "http_status int, fetched_at int, response_id bigint, body string")
    attempts.write.parquet(str(tmp_path / "api_responses.parquet"))
    assert api_jobs.ingest_api_to_raw_zone(spark, str(tmp_path)).count() == 0

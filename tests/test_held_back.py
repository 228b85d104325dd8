"""Dates held back or without clean rows; the rows are made up for the test."""

from __future__ import annotations

import json
import uuid

import pytest

from batchflow.functions.schemas import CLEAN_SCHEMA
from batchflow.plans import catalog
from batchflow.plans.processed import release_held_back
from batchflow.sinks.table import PartitionedTable
from batchflow.workspace import run_dir

SETTINGS = dict.fromkeys(("account", "user", "password", "warehouse", "database", "schema"), "made-up")


def _days(spark, rows):
    cells = [{"id": i, "price": p, "dt": d, "category": "tools"} for d, i, p in rows]
    return spark.createDataFrame([tuple(c.get(f) for f in CLEAN_SCHEMA.fieldNames()) for c in cells], CLEAN_SCHEMA)


def test_gated_load_and_release(spark):
    table = PartitionedTable(spark, run_dir(spark, "warehouse"))
    days = _days(spark, [("2025-01-01", 1, 5.0), ("2025-01-02", 1, 5.0), ("2025-01-02", 2, -1.0), ("2025-01-03", 3, -1.0)])
    assert catalog.load_passing(days, table, None)["status"] == "skipped" and not table.exists()
    done = catalog.load_passing(days, table, SETTINGS)
    assert done == {"status": "loaded", "failing": ["2025-01-02", "2025-01-03"], "rows": {"2025-01-01": 1}}
    for _ in range(2):  # a second run changes nothing
        report = release_held_back(days, table, f"{run_dir(spark, 'released')}/{uuid.uuid4().hex}")
        assert sorted(map(tuple, report.collect())) == [("2025-01-02", 1, 1, True), ("2025-01-03", 1, 0, False)]
        assert sorted((r["dt"], r["id"]) for r in table.read().collect()) == [("2025-01-01", 1), ("2025-01-02", 1)]


def test_backfill_records_a_date_without_clean_rows(spark):
    good, bad = ({"id": 1, "price": p, "stock": 1, "title": "made up"} for p in (1, -1))
    lines = spark.createDataFrame([("2025-01-01", json.dumps(good)), ("2025-01-02", json.dumps(bad))], "dt string, line string")
    lines = lines.selectExpr("1L AS line_id", "dt", "'a' AS object_key", "1L AS line_no",
                             "timestamp'2025-01-03 00:00:00' AS landed_at", "line")
    root = run_dir(spark, "backfill")
    table = PartitionedTable(spark, f"{root}/table")
    report = catalog.backfill(spark, lines, f"{root}/processed", table, f"{root}/progress")
    empty = {r["check_name"]: r["success"] for r in report if r["dt"] == "2025-01-02"}
    assert len(empty) == 5 and list(empty.values()).count(False) == 1
    assert catalog.completed_dates(spark, f"{root}/progress") == {"2025-01-01", "2025-01-02"}
    assert [r["dt"] for r in table.read().collect()] == ["2025-01-01"]


def test_run_date_must_exist():
    with pytest.raises(ValueError):
        catalog.resolve_run_date("2025-13-99", [])

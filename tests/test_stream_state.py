"""State of the streams: a batch reads and writes its own dates and buckets, however many batches came before."""

from __future__ import annotations

import json
from datetime import UTC, datetime

from pyspark.sql import functions as F

from batchflow.functions.schemas import CLEAN_SCHEMA
from batchflow.streaming.alerts import PriceAlerts
from batchflow.streaming.clean import KEY_SCHEMA, LINE_SCHEMA, MAX_PIECES, CleanStream, first_decided
from batchflow.streaming.jobs import UpsertCurrent
from batchflow.workspace import run_dir


def batch(spark, n, *items):
    """Made-up lines of one file: date, id, price."""
    landed = datetime(2025, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([(n, dt, f"f{n:03}", i, landed, json.dumps({"id": k, "price": p, "stock": 1}))
                                  for i, (dt, k, p) in enumerate(items)], LINE_SCHEMA)


def test_decided_groups_stay_in_few_pieces(spark):
    out, state, n = run_dir(spark, "out"), run_dir(spark, "state"), 2 * MAX_PIECES + 3
    most = 0
    for i in range(n):
        sink = CleanStream(out, state) if i % 5 == 0 else sink  # a restart knows no more than what is on disk
        rows = batch(spark, i, ("2025-01-01", i, 1.0), ("2025-01-01", 0, 9.0), *([("2025-01-02", 7, -1.0)] if i in (3, 12) else []))
        for _ in range(2 if i % 4 == 0 else 1):  # a replay changes nothing
            sink(rows, i)
        current = sink.decided.current(spark)
        most = max(most, len(current["2025-01-01"]))
    assert most == MAX_PIECES and len(current["2025-01-02"]) == 1
    assert sorted((r["dt"], r["id"], r["price"]) for r in sink.result(spark).collect()) == [
        ("2025-01-01", i, 1.0) for i in range(n)]
    assert sink.decided.read(spark, current).count() == n + 1


def test_a_batch_rewrites_only_its_buckets(spark):
    def clean(*rows):
        cells = [{"dt": d, "id": i, "price": p} for d, i, p in rows]
        return spark.createDataFrame([tuple(c.get(f) for f in CLEAN_SCHEMA.names) for c in cells], CLEAN_SCHEMA)

    root = run_dir(spark, "current")
    upsert = UpsertCurrent(root, buckets=16)
    upsert(clean(*[("2025-01-02", i, 1.0) for i in range(200)], ("2025-01-02", None, 1.0)), 0)
    before = upsert.table.current(spark)
    upsert = UpsertCurrent(root, buckets=16)
    for _ in range(2):
        upsert(clean(("2025-01-01", 5, 2.0), ("2025-01-02", 5, 3.0), ("2025-01-01", 5, 4.0)), 1)
    after = upsert.table.current(spark)
    assert len(before) == 16 and sum(before[b] != after[b] for b in before) == 1
    upsert(clean(), 2)
    assert upsert.table.current(spark) == after
    got = {r["id"]: r["price"] for r in upsert.result(spark).select("id", F.col("price")).collect()}
    assert got == {i: 3.0 if i == 5 else 1.0 for i in range(200)}


def test_groups_seen_before_stay_out_of_the_driver(spark, capsys):
    rows = batch(spark, 1, ("2025-01-01", 1, 1.0), ("2025-01-01", 2, 2.0), ("2025-01-01", None, 3.0), ("2025-01-02", 1, 4.0),
                 ("2025-01-02", None, 5.0), ("2025-01-01", 2, 6.0))
    seen = spark.createDataFrame([(1, "2025-01-01"), (None, "2025-01-01"), (9, "2025-01-02")], KEY_SCHEMA)
    new = first_decided(rows, seen)
    assert sorted(r["price"] for r in new.collect()) == [2.0, 4.0, 5.0]
    new.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_last_prices_stay_out_of_the_driver(spark, capsys):
    cells = [{"dt": "2025-01-01", "id": i, "price": 1.0} for i in range(3)]
    rows = spark.createDataFrame([tuple(c.get(f) for f in CLEAN_SCHEMA.names) for c in cells], CLEAN_SCHEMA)
    found = PriceAlerts(rows, run_dir(spark, "alerts")).alerts(rows.withColumn("price", F.col("id") + 1.0))
    assert [(r["id"], r["last_price"]) for r in found.collect()] == [(2, 1.0)]
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out

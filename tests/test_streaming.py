"""Streaming jobs end equal to their batch counterparts, across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from table_rows import data_dir, rows_of
from batchflow.functions.casts import to_iso_date
from batchflow.plans import catalog
from batchflow.streaming.clean import LINE_SCHEMA, stream_clean
from batchflow.streaming.jobs import CheckCounts, UpsertCurrent, category_counts_watermarked


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def lines(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/raw_product_lines.parquet")


def _objects_in_order(lines):
    rows = lines.groupBy("object_key").agg(F.min("landed_at").alias("t")).collect()
    return [r["object_key"] for r in sorted(rows, key=lambda r: (r["t"], r["object_key"]))]


def _stage(lines, keys, root, start=0):
    """Writes each object's lines as one Parquet file, file times in arrival order."""
    for i, key in enumerate(keys, start):
        folder = os.path.join(root, f"obj={i:04d}")
        lines.where(F.col("object_key") == key).coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (1_600_000_000 + i, 1_600_000_000 + i))


def _stream(spark, root, per_batch):
    schema = T.StructType(LINE_SCHEMA.fields + [T.StructField("obj", T.IntegerType())])
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_batch).parquet(root).drop("obj")


def test_stream_clean_equals_batch_across_restart(spark, lines):
    keys = _objects_in_order(lines)
    src, out, state, ckpt = _tmp(), _tmp(), _tmp(), _tmp()
    _stage(lines, keys[:10], src)
    stream_clean(_stream(spark, src, 3), out, state, ckpt)
    _stage(lines, keys[10:], src, start=10)
    sink = stream_clean(_stream(spark, src, 4), out, state, ckpt)
    assert rows_of(sink.result(spark)) == rows_of(catalog.clean_lines(lines))


def test_small_batches_take_few_tasks(spark, lines):
    src, out = _tmp(), _tmp()
    _stage(lines, _objects_in_order(lines)[:2], src)
    stream_clean(_stream(spark, src, 1), out, _tmp(), _tmp())
    for batch in range(2):  # each task that has rows writes a file
        assert len([f for f in os.listdir(f"{out}/batch_id={batch}") if f.endswith(".parquet")]) == 1


def test_stream_upsert_and_checks_equal_batch(spark, lines):
    src = _tmp()
    _stage(lines, _objects_in_order(lines), src)
    upsert, counts = UpsertCurrent(_tmp()), CheckCounts(_tmp())

    def both(clean, batch_id):
        upsert(clean, batch_id)
        counts(clean, batch_id)

    stream_clean(_stream(spark, src, 5), _tmp(), _tmp(), _tmp(), on_clean=both)
    batch = catalog.clean_lines(lines)
    latest = batch.where("id is not null").withColumn(
        "_r", F.row_number().over(Window.partitionBy("id").orderBy(F.col("dt").desc()))).where("_r = 1").drop("_r")
    assert rows_of(upsert.result(spark)) == rows_of(latest)
    assert rows_of(counts.result(spark)) == rows_of(catalog.validate_days(batch))


def test_watermarked_counts_match_definition(spark, lines):
    keys = _objects_in_order(lines)
    src, out, ckpt = _tmp(), _tmp(), _tmp()
    _stage(lines, keys[:12], src)
    category_counts_watermarked(_stream(spark, src, 1), out, ckpt)
    _stage(lines, keys[12:], src, start=12)
    sink = category_counts_watermarked(_stream(spark, src, 1), out, ckpt)
    got = {(r["event_day"], r["category"]): r["accepted"] for r in sink.result(spark).collect()}

    recs = (lines.where(F.json_object_keys("line").isNotNull())
            .select("object_key", to_iso_date(F.get_json_object("line", "$.created_at")).alias("day"),
                    F.coalesce(F.from_json("line", "category string")["category"], F.lit("misc")).alias("category"))
            .where("day is not null").collect())
    by_obj = defaultdict(list)
    for r in recs:
        by_obj[r["object_key"]].append(r)
    expected, max_seen = defaultdict(int), None
    for key in keys:
        mark = None if max_seen is None else max_seen - dt.timedelta(days=1)
        for r in by_obj[key]:
            if mark is None or r["day"] >= mark:
                expected[(r["day"], r["category"])] += 1
        days = [r["day"] for r in by_obj[key]]
        if days:
            max_seen = max(days) if max_seen is None else max(max_seen, max(days))
    diff = {k: (got.get(k), expected.get(k)) for k in set(got) | set(expected) if got.get(k) != expected.get(k)}
    assert not diff, sorted(diff.items())[:10]
    larger = category_counts_watermarked(_stream(spark, src, 10), _tmp(), _tmp())  # several objects in one batch
    assert rows_of(larger.result(spark)) == rows_of(sink.result(spark))

"""Sources and sinks: round trips, reruns, date isolation, table loads and the paged API source."""

from __future__ import annotations

import glob
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from table_rows import rows_of
from batchflow.functions.schemas import CLEAN_SCHEMA, RAW_FIELDS, RAW_SCHEMA
from batchflow.sinks.files import write_day, write_days
from batchflow.sinks.jsonl import write_jsonl_days
from batchflow.sinks.table import PartitionedTable, SchemaMismatch
from batchflow.sources.api import read_pages
from batchflow.sources.jsonl import read_jsonl
from batchflow.sources.parquet import read_zone
from batchflow.plans import catalog


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _raw(spark):
    rows = [("2025-03-01", "1", "Café  ", "toys", "", "12.50", None, "3", ["a", "a"], None, None, "1.5",
             ("1", None, "2"), "2025-03-01", "catalog-api"),
            ("2025-03-01", None, "東京 🙂 é", None, None, None, None, None, None, None, None, None, None, None, None),
            ("2025-03-02", "2", "", "x", "b", "NaN", "4.5", "-0.5", [], "w", "s", None, None, "bad", "src")]
    schema = "dt string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
    return spark.createDataFrame(rows, schema)


def test_jsonl_round_trip_keeps_text_and_nulls(spark):
    root = _scratch()
    df = _raw(spark)
    counts = write_jsonl_days(df, root)
    assert counts == {"2025-03-01": 2, "2025-03-02": 1}
    back = read_jsonl(spark, root, ["2025-03-01", "2025-03-02"])
    assert rows_of(back, ["dt", *RAW_FIELDS]) == rows_of(df, ["dt", *RAW_FIELDS])
    files = glob.glob(f"{root}/dt=2025-03-01/*.json.gz")
    text = b"".join(gzip.open(f).read() for f in files).decode("utf-8")
    assert "東京" in text and '"brand":null' in text
    write_jsonl_days(df, root)  # a rerun replaces the folders
    assert read_jsonl(spark, root, ["2025-03-01", "2025-03-02"]).count() == 3


def test_read_jsonl_missing_date_fails(spark):
    root = _scratch()
    write_jsonl_days(_raw(spark), root)
    with pytest.raises(Exception):
        read_jsonl(spark, root, ["2025-03-09"]).count()


def _clean(spark, dates=("2025-02-01", "2025-02-02")):
    rows = [(i, f"t{i}", "toys", "b", 1.0, 4.0, 1, ["x"], "w", "s", 1.0, 1.0, 1.0, 1.0, None, "src", d, True)
            for i, d in enumerate(dates)]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_write_days_replaces_only_its_dates(spark):
    root = _scratch()
    write_days(_clean(spark), root)
    write_days(_clean(spark, ["2025-02-02", "2025-02-02"]), root, ["2025-02-02", "2025-02-03"])
    got = {r["dt"]: r["count"] for r in read_zone(spark, root).groupBy("dt").count().collect()}
    assert got == {"2025-02-01": 1, "2025-02-02": 2}
    write_days(_clean(spark, ["2025-02-03"]).where("false"), root, ["2025-02-02"])  # empty: clears the date
    got = {r["dt"]: r["count"] for r in read_zone(spark, root).groupBy("dt").count().collect()}
    assert got == {"2025-02-01": 1}


def test_write_day_keeps_dt_in_files(spark):
    root = _scratch()
    assert write_day(_clean(spark, ["2025-02-05"]), root, "2025-02-05") == 1
    assert "dt" in spark.read.parquet(f"{root}/dt=2025-02-05").columns


def test_table_ensure_append_replace(spark):
    table = PartitionedTable(spark, _scratch() + "/wh")
    assert table.ensure(CLEAN_SCHEMA) is True and table.read().count() == 0
    assert table.ensure(CLEAN_SCHEMA) is False
    df = _clean(spark)
    shuffled = df.select(*reversed(df.columns))
    assert table.append(shuffled) == 2 and table.append(df) == 2
    assert table.read().count() == 4
    table.replace_dates(_clean(spark, ["2025-02-01"]))
    got = {r["dt"]: r["count"] for r in table.read().groupBy("dt").count().collect()}
    assert got == {"2025-02-01": 1, "2025-02-02": 2}
    assert [r["column_name"] for r in table.columns().orderBy("position").collect()] == CLEAN_SCHEMA.fieldNames()
    with pytest.raises(SchemaMismatch):
        table.append(df.drop("tags"))


def test_load_day_skips_without_settings(spark):
    table = PartitionedTable(spark, _scratch() + "/wh")
    assert catalog.load_day(_clean(spark), table, "2025-02-01", settings={"user": "x"}) == {"status": "skipped", "rows": 0}
    assert not table.exists()


def test_repair_removes_only_full_repeats(spark):
    table = PartitionedTable(spark, _scratch() + "/wh")
    table.create_from(_clean(spark))
    table.append(_clean(spark, ["2025-02-01"]))
    table.append(_clean(spark, ["2025-02-01"]).withColumn("price", F.lit(float("nan"))))
    table.append(_clean(spark, ["2025-02-01"]).withColumn("price", F.lit(float("nan"))))
    removed = catalog.repair_duplicates(spark, table, _scratch())
    assert removed == {"2025-02-01": 2, "2025-02-02": 0}
    assert table.read().count() == 3


def test_paged_api_scan_reads_pages_on_executors(spark):
    d = _scratch()
    bodies = {0: '{"products": [{"id": 1, "title": "Café"}]}', 100: '{"products": []}', 200: "{}"}
    for skip, body in bodies.items():
        with open(os.path.join(d, f"p-100-{skip}.json"), "w", encoding="utf-8") as fh:
            fh.write(body)
    pages = read_pages(spark, f"file://{d}/p-{{limit}}-{{skip}}.json", page_size=100, offsets=[0, 100, 200],
                       max_partitions=2)
    assert pages.rdd.getNumPartitions() == 2
    assert {r["page_offset"]: r["body"] for r in pages.collect()} == bodies
    missing = read_pages(spark, f"file://{d}/p-{{limit}}-{{skip}}.json", page_size=100, offsets=[0, 300])
    with pytest.raises(Exception):
        missing.collect()

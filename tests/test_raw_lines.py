"""Raw lines that are not one JSON object, in files and in tables alike, and rows of heavy keys."""

from __future__ import annotations

import gzip
from collections import Counter

from pyspark.sql import functions as F

from batchflow.functions.json import is_json_object, numbers_as_text, raw_records
from batchflow.operators.dedupe import attach_group_agg, mark_first
from batchflow.plans.raw import value_type_drift
from batchflow.sinks.files import write_compacted
from batchflow.sources.jsonl import read_jsonl

# Made up for the test.
OBJECTS = ['{"id": 12.50, "title": "a: 5, \\"b\\": 1", "tags": [1.0, "x"], "price": -1e3}', ' {"id":"7"} ', "{}", '{"id":5,"tags":"x","id":6}']
OTHERS = ['{"id":23} xyz', '{"id":1},{"id":2}', '[{"id":1},{"id":2}]', "[]", "{'id':1}", '{"id":1', "5", '"x"', '{"id":NaN}', '{"id":1}]',
          '{"id":1}] [{"id":2}', "null", '{"id":01}', '{"id":1},{}']


def test_lines_in_files_and_tables(spark, tmp_path):
    lines = OBJECTS + OTHERS + ["", "  "]
    (tmp_path / "dt=2025-01-01").mkdir()
    with gzip.open(tmp_path / "dt=2025-01-01/a.json.gz", "wt") as file:
        file.write("\n".join(lines))
    table = spark.createDataFrame([("2025-01-01", line) for line in lines], "dt string, line string")
    assert [r[0] for r in table.select(is_json_object("line")).collect()][:-2] == [True] * len(OBJECTS) + [False] * len(OTHERS)
    read = read_jsonl(spark, str(tmp_path), "2025-01-01").collect()
    assert read == raw_records(table, keep=["dt"], exact=True).collect() and len(read) == len(lines) - 2
    assert [r["id"] for r in read] == ["12.50", "7", None, "6"] + [None] * len(OTHERS)
    assert (read[0]["title"], read[0]["tags"], read[0]["price"]) == ('a: 5, "b": 1', ["1.0", "x"], "-1e3")


def test_a_line_is_parsed_once(spark):
    table = spark.createDataFrame([("2025-01-01", '{"id": 1}')], "dt string, line string")
    for records in (raw_records(table, keep=["dt"]), raw_records(table, keep=["dt"], exact=True), table.where(is_json_object("line"))):
        plan = records._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1


def test_numbers_in_long_texts(spark):
    text = '{"t":"' + "\\u00e9\\\"" * 200_000 + '","n":1.50}'
    got = spark.createDataFrame([(text,)], "t string").select(numbers_as_text(F.col("t"))).first()[0]
    assert got == text.replace("1.50", '"1.50"')


def test_repeated_keys_count_once(spark):
    lines = spark.createDataFrame([("d", '{"id":"x","id":5}'), ("d", '{"id":null}'), ("d", "[1]")], "dt string, line string")
    got = {(r["field"], r["kind"]): r["records"] for r in value_type_drift(lines).collect() if r["field"] in ("id", "title")}
    assert got == {("id", "number"): 1, ("id", "null"): 1, ("title", "absent"): 2}


def test_heavy_keys_are_spread(spark, monkeypatch):
    """Half of all rows share one key; others are NULL or rare, beyond the few keys that are broadcast."""
    monkeypatch.setattr("batchflow.operators.dedupe.HEAVY_KEYS", 3)
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 2 == 0, 1).when(F.col("id") % 10 == 1, None).otherwise(
        F.col("id") % 97).alias("k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = attach_group_agg(rows, ["k"], F.count(F.lit(1)), "n", "id").withColumn("task", F.spark_partition_id()).collect()
        firsts = [r["id"] for r in mark_first(rows, ["k"], ["id"], "id").where("is_first").collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    keys = [r["k"] for r in got]
    counts = Counter(keys)
    assert len(got) == 20_000 and all(r["n"] == counts[r["k"]] for r in got)
    held = [sum(r["k"] == 1 for r in got if r["task"] == t) for t in {r["task"] for r in got}]
    assert len(held) == 8 and max(held) < 2 * min(held)
    assert len(firsts) == len(set(keys)) and 0 in firsts


def test_small_dates_fill_their_files(spark, tmp_path):
    rows = spark.range(2003).select("id", F.when(F.col("id") < 3, "a").when(F.col("id") < 13, "b").otherwise("c").alias("dt"))
    write_compacted(rows, str(tmp_path / "zone"), files=4)
    found = {d: len(list((tmp_path / f"zone/dt={d}").glob("*.parquet"))) for d in "abc"}
    assert found == {"a": 3, "b": 4, "c": 4}
    assert spark.read.parquet(str(tmp_path / "zone")).distinct().count() == 2003

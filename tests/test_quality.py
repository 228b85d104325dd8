"""Quality checks on small hand-built batches."""

from __future__ import annotations

import pytest

from batchflow.operators.quality import (QualityGateError, between, gate, matches, not_null, row_count, unique,
                                         validate)
from batchflow.plans.catalog import CATEGORY_PATTERN


def _report(df, checks, by=()):
    return {r["check_name"]: r for r in validate(df, checks, by).collect()}


def test_unique_counts_every_repeated_row(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id long")
    r = _report(df, [unique("id"), not_null("id")])
    assert (r["unique"]["unexpected_count"], r["unique"]["missing_count"]) == (2, 2)
    assert r["not_null"]["unexpected_count"] == 2 and not r["unique"]["success"]


def test_regex_dollar_before_final_newline(spark):
    df = spark.createDataFrame([("toys\n",), ("toys\r",), ("",), ("home/garden",), ("Kids_and-Teens 2",), (None,)],
                               "category string")
    r = _report(df, [matches("category", CATEGORY_PATTERN)])["regex"]
    assert (r["unexpected_count"], r["missing_count"]) == (3, 1)


def test_between_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(0.0,), (1e6,), (1e6 + 0.01,), (-1.0,), (float("nan"),), (None,)], "price double")
    r = _report(df, [between("price", 0, 1e6)])["between"]
    assert (r["unexpected_count"], r["missing_count"]) == (2, 2)


def test_empty_batch_fails_only_row_count(spark):
    df = spark.createDataFrame([], "id long, price double, category string")
    checks = [not_null("id"), unique("id"), row_count(1, 10), between("price", 0, 1), matches("category", "^a$")]
    r = _report(df, checks)
    assert [k for k, v in r.items() if not v["success"]] == ["row_count"]
    assert r["row_count"]["element_count"] == 0 and r["row_count"]["missing_count"] is None


def test_gate_raises_after_all_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", None)], "dt string, id long")
    report = validate(df, [not_null("id"), unique("id")], by=["dt"])
    with pytest.raises(QualityGateError) as err:
        gate(report)
    assert sorted(err.value.failed) == [("a",), ("c",)]
    assert len(err.value.report) == 6
    assert gate(report, raise_on_failure=False)[0] == [("b",)]


def test_validate_reads_only_checked_columns(spark, sf_dir):
    import contextlib
    import io

    from batchflow.plans.catalog import validate_days

    df = spark.read.parquet(f"{sf_dir}/processed_products.parquet")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        validate_days(df).explain("formatted")
    schemas = [l for l in buf.getvalue().splitlines() if l.startswith("ReadSchema")]
    assert schemas and all("title" not in s and "tags" not in s for s in schemas)

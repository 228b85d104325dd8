"""Property tests: random raw batches cleaned by Spark equal a plain-Python statement of the rules."""

from __future__ import annotations

import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchflow.plans import catalog

PATTERN = re.compile(r"^[A-Za-z0-9_\- ]+\n?$")

# Invented raw values: numbers, numeric and non-numeric text, NaN, nulls.
ids = st.one_of(st.none(), st.integers(-3, 6), st.sampled_from(["1", "2", "x", "3.0", 4.0, "NaN"]))
prices = st.one_of(st.none(), st.integers(-2, 5), st.sampled_from([0.5, "2.5", "n/a", "NaN", "1e3", 2_000_000]))
stocks = st.one_of(st.none(), st.integers(-1, 3), st.sampled_from(["3.7", "-0.5", "x", 2.9]))
cats = st.one_of(st.none(), st.sampled_from(["toys", "", "home/garden", "toys\n", "toys\r", "Kids & Teens"]))
brands = st.one_of(st.none(), st.sampled_from(["Acme", "", "Unknown"]))
record = st.fixed_dictionaries({"id": ids, "price": prices, "stock": stocks, "category": cats, "brand": brands})
batch = st.lists(st.tuples(st.sampled_from(["2025-01-01", "2025-01-02"]), st.one_of(record, st.sampled_from(["", "{bad"]))),
                 min_size=1, max_size=25)


def _bigint(v):
    if v is None or isinstance(v, bool):
        return None
    s = v if isinstance(v, str) else json.dumps(v)
    try:
        return int(s.strip())
    except ValueError:
        pass
    try:
        f = float(s)
    except ValueError:
        return None
    return None if math.isnan(f) or math.isinf(f) else int(f)


def _double(v):
    if v is None:
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _python_clean(rows):
    first = {}
    for seq, (dt, rec) in enumerate(rows):
        if rec == "":
            continue
        r = rec if isinstance(rec, dict) else {}
        key = (dt, _bigint(r.get("id")))
        if key not in first:
            first[key] = r
    out = []
    for (dt, i), r in first.items():
        p, s = _double(r.get("price")), _bigint(r.get("stock"))
        if p is None or s is None or s < 0 or (p == p and p < 0):
            continue
        cat = r.get("category") if r.get("category") is not None else "misc"
        brand = r.get("brand") if r.get("brand") is not None else "Unknown"
        out.append((dt, i, "NaN" if p != p else p, s, cat, brand, p == p and p <= 1e6))
    return sorted(out, key=str)


def _lines(spark, rows):
    data = []
    for seq, (dt, rec) in enumerate(rows):
        text = rec if isinstance(rec, str) else json.dumps(rec)
        data.append((seq, dt, "k", seq, text))
    df = spark.createDataFrame(data, "line_id long, dt string, object_key string, line_no long, line string")
    return df.withColumn("landed_at", F.timestamp_seconds(F.lit(0)))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=batch)
def test_clean_matches_python(spark, rows):
    got = sorted(((r["dt"], r["id"], "NaN" if r["price"] != r["price"] else r["price"], r["stock"], r["category"],
                   r["brand"], r["is_price_reasonable"]) for r in catalog.clean_lines(_lines(spark, rows)).collect()),
                 key=str)
    assert got == _python_clean(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=batch)
def test_check_counts_match_python(spark, rows):
    clean = catalog.clean_lines(_lines(spark, rows))
    report = {(r["dt"], r["check_name"]): r for r in catalog.validate_days(clean).collect()}
    for dt in {r[0] for r in _python_clean(rows)}:
        mine = [r for r in _python_clean(rows) if r[0] == dt]
        assert report[(dt, "row_count")]["element_count"] == len(mine)
        assert report[(dt, "not_null")]["unexpected_count"] == sum(r[1] is None for r in mine)
        bad = sum(r[4] is not None and not PATTERN.search(r[4]) for r in mine)
        assert report[(dt, "regex")]["unexpected_count"] == bad
        out = sum(r[2] != "NaN" and not 0 <= r[2] <= 1e6 for r in mine)
        assert report[(dt, "between")]["unexpected_count"] == out
        assert report[(dt, "unique")]["unexpected_count"] == 0

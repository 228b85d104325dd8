"""Distribution drift against distances worked out by hand; the rows are made up for the test."""

from __future__ import annotations

import pytest

from batchflow.plans.drift import NUMBERS, TEXTS, distribution_drift


def test_drift_between_dates(spark):
    nan = float("nan")
    rows = [("2025-01-01", "a", 1.0), ("2025-01-01", "b", 2.0), ("2025-01-03", "a", 2.0), ("2025-01-03", "a", 3.0),
            ("2025-01-03", None, nan), ("2025-01-03", "b", 2.0), ("2025-01-04", None, nan)]
    days = spark.createDataFrame(rows, "dt string, category string, price double")
    days = days.selectExpr("*", *[f"CAST(NULL AS string) AS {c}" for c in TEXTS[1:]],
                           *[f"CAST(NULL AS double) AS {c}" for c in NUMBERS[1:]])
    got = {(r["dt"], r["column_name"]): r for r in distribution_drift(days).collect()}
    assert len(got) == 2 * 11
    text, number = got["2025-01-03", "category"], got["2025-01-03", "price"]
    assert text["prev_dt"] == "2025-01-01" and text["drift"] == pytest.approx(1 / 6) and text["missing_share"] == 0.25
    assert number["drift"] == pytest.approx(0.5) and number["prev_missing_share"] == 0
    assert got["2025-01-04", "price"]["drift"] is None and got["2025-01-04", "price"]["missing_share"] == 1
    assert got["2025-01-03", "brand"]["drift"] is None

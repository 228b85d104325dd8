"""Batches without rows fail the gate; long chains of links form one component."""

from __future__ import annotations

import pytest

from batchflow.operators.components import connected_components
from batchflow.operators.quality import QualityGateError, gate


def test_expected_date_without_rows_fails(spark):
    report = spark.createDataFrame([("2025-03-01", True)], "dt string, success boolean")
    assert gate(report, expected=[("2025-03-01",)]) == ([("2025-03-01",)], [])
    with pytest.raises(QualityGateError):
        gate(report, expected=[("2025-03-02",)])


def test_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(1, 300)] + [(900, 901), (950, 950)]
    got = connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert {r["node"]: r["component"] for r in got} == {**{i: 1 for i in range(1, 301)}, 900: 900, 901: 900, 950: 950}
    assert len(got) == 303

"""Nearest neighbours against brute force, on made-up vectors in random directions: the hardest case for trees."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from batchflow.llm.neighbours import LEAF_VECTORS, nearest_neighbours


def test_recall_against_brute_force(spark):
    vectors = np.random.default_rng(3).standard_normal((4000, 32))
    assert len(vectors) > 8 * LEAF_VECTORS  # several levels of splits
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found: dict[int, dict[int, float]] = {}
    for r in nearest_neighbours(rows, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r["query_id"], {})[r["vec_id"]] = r["score"]
    assert sorted(found) == list(range(0, 4000, 20)) and {len(f) for f in found.values()} == {20}
    hits = 0
    for q, near in found.items():
        scores = vectors @ vectors[q]
        assert np.allclose([scores[i] for i in near], list(near.values())) and q not in near
        scores[q] = -np.inf
        hits += len(near.keys() & set(np.argsort(-scores)[:20].tolist()))
    assert hits / (20 * len(found)) >= 0.9

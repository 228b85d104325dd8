"""Exact top-k search against all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from batchflow.llm import exactsearch

SCHEMA = "vec_id bigint, embedding array<float>, score string"  # an extra column named like a result


def found(rows, spark, k, every=10):
    got = exactsearch.exact_top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0, k).collect()
    return sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got)


def test_all_pairs(spark):
    """Made-up vectors in clusters, with many copies of one vector and a few huge components."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 12))
    vectors = (centres[rng.integers(0, 5, 3000)] + rng.normal(size=(3000, 12)) / 3).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[5], vectors[10] = 1e9, 3e12
    whole = [[int(np.floor(256 * float(x))) for x in v] for v in vectors]
    want = []
    for q in range(0, 3000, 250):
        if q % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(whole[q], v, strict=True)), i) for i, v in enumerate(whole) if i != q)
            want += [(q, n + 1, i, min(max(-s, -2 ** 63), 2 ** 63 - 1)) for n, (s, i) in enumerate(scores[:7])]
    got = found([(i, v.tolist(), None) for i, v in enumerate(vectors)], spark, 7, 250)
    assert got == sorted(want)


def test_few_exact_vectors_are_read(monkeypatch):
    rng = np.random.default_rng(3)
    vectors = np.floor(256 * rng.normal(size=(20_000, 16)) / 4)
    file = exactsearch.VectorFile(vectors, np.arange(20_000), np.arange(20_000))
    read = []
    plain = file.scores
    monkeypatch.setattr(file, "scores", lambda some, query: read.append(len(some)) or plain(some, query))
    for q in range(20):
        file.search(q, vectors[q], file.bounds(vectors[q:q + 1])[0], 5)
    assert sum(read) / 20 < 400  # of 20,000


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], None), (0, [1.0, 0.0], None), (0, [0.0, 1.0], None), (1, None, None), (2, [nan, 1.0], None),
            (3, [None, 1.0], None), (4, [0.0, 0.0], None), (5, [1.0], None), (6, [], None), (7, [inf, 1.0], None),
            (None, [1.0, 1.0], None), (10, [nan], None)]
    one = 256 * 256
    assert found(rows, spark, 9) == sorted(
        [(0, 1, 5, one), (0, 2, 0, 0), (0, 3, 4, 0), (0, 4, 6, 0)]  # of the first vector with id 0
        + [(0, 1, 0, 0), (0, 2, 4, 0), (0, 3, 5, 0), (0, 4, 6, 0)])  # and of the second
    assert found([], spark, 3) == [] and found([(0, [1.0], None)], spark, 3) == []

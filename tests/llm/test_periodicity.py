"""Periodic runs and their removal against a plain search of every place and period."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from batchflow.llm import periodicity


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(end - period, start) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(rng) -> str:
    """A few words at random, and stretches that repeat."""
    words = []
    while len(words) < rng.integers(0, 150):
        part = [f"w{i}" for i in rng.integers(0, rng.choice([2, 4, 1000]), rng.integers(1, 12))]
        words += (part * 9)[:int(len(part) * rng.uniform(0.5, 9))]
    return rng.choice([" ", "\n ", "\t"]).join(words)


def test_runs_match_plain_search(spark):
    rng = np.random.default_rng(4)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "a b " * 4, "a b " * 3, " a b a b a b a b a c", "é é é é é é"]
    texts += [made_up(rng) for _ in range(400)]
    texts += [texts[-1], " ".join(["x y z"] * 5000), " ".join(f"v{i}" for i in range(30_000)) + " " + "v1 " * 9]
    rows = [(i, t, "a", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, other int")
    got = {r["doc_id"]: r for r in periodicity.collapse_runs(docs).collect()}
    assert len(got) == len(texts) and got[0]["other"] == 1
    seen = 0
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if i < len(texts) - 2 else [(0, 15_000, 3)] if i == len(texts) - 2 else [(30_000, 9, 1)]
        assert [tuple(r) for r in got[i]["runs"]] == runs, text
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        seen += len(runs)
    assert seen > 300


def test_common_extensions():
    rng = np.random.default_rng(5)
    row = np.append(np.tile(rng.integers(0, 3, 70), 6), -1)
    places = rng.integers(0, len(row), (2, 2000))
    places = places[:, places[0] != places[1]]
    found = periodicity.Extensions(row).common(*places)
    for i, j, n in zip(*places, found, strict=True):
        assert (row[i:i + n] == row[j:j + n]).all() and row[i + n:i + n + 1] != row[j + n:j + n + 1] or max(i, j) + n >= len(row)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "q " + "a b " * 5 + "c c c c c c"), (2, None)], "doc_id bigint, text string")
    got = {r["doc_id"]: tuple(r)[1:6] for r in periodicity.run_digests(docs).collect()}
    assert got == {1: (2, 1, 10, 2, 5000), 2: (0, None, None, None, None)}
    assert periodicity.run_digests(docs.limit(0)).count() == 0 and len(periodicity.word_row(pa.array([], pa.string()))[2]) == 0

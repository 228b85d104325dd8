"""Exact top-k search by inner product with vector-approximation files.

Vectors are dealt to slices, each a vector-approximation file (Weber et al.,
VLDB 1998): beside the exact vectors it keeps their cells, one byte for each
component.  A query first scans all cells of a slice; each cell bounds the
score that its vector can have.  Exact vectors are then read in the order of
their bounds, the best first, until no bound left can reach the k-th best
score found.  So the result is exact, though few exact vectors are read.  The
best of all slices are merged.

Components become whole numbers, ``floor(scale * x)``, so scores are exact and
ties are true ties.  Equal vectors are stored once, with the few smallest ids
that can appear among the best.  Queries pass through a task one batch at a
time: only a slice, of bounded size, is held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a slice, at most; small tables are cut finer, one slice for each core.
SLICE_VECTORS = 1 << 18
#: A component lies in one of so many cells on either side of zero; each vector has its own cell width.
CELLS = 32
#: Queries that scan the cells together, and exact vectors read at a time.
QUERY_BATCH = 64
READ_VECTORS = 32


class VectorFile:
    """Exact vectors and their cells: component x lies in ``[width * cell, width * (cell + 1) - 1]``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, owner: np.ndarray):
        self.vectors = vectors
        self.ids, self.begin = ids, np.searchsorted(owner, np.arange(len(vectors) + 1))
        self.width = np.maximum(1, np.ceil(np.abs(vectors).max(axis=1, initial=0) / CELLS))
        self.cells = np.floor(vectors / self.width[:, None]).astype(np.int8)
        self.largest = np.abs(vectors).max(initial=0)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and vector, a score that the vector can't exceed."""
        inside = np.maximum(queries, 0).sum(axis=1)[:, None] * (self.width - 1)
        slack = 1e-9 * np.abs(queries).sum(axis=1)[:, None] * self.largest  # of rounding, for huge components
        return queries @ self.cells.T.astype(np.float64) * self.width + inside + slack

    def scores(self, some: np.ndarray, query: np.ndarray) -> np.ndarray:
        found = self.vectors[some]
        if np.abs(query).sum() * self.largest < 2 ** 53:
            return (found @ query).astype(np.int64)
        exact = [sum(int(x) * int(y) for x, y in zip(v, query, strict=True)) for v in found]
        return np.array([min(max(s, -2 ** 63), 2 ** 63 - 1) for s in exact], np.int64)

    def search(self, query_id: int, query: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best, ties by smaller id; the query's own row is none of them."""
        best_ids, best, at, ahead = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, READ_VECTORS
        order = np.argpartition(-bound, min(ahead, len(bound) - 1))[:ahead]
        order = order[np.argsort(-bound[order], kind="stable")]
        while at < len(bound) and (len(best) < k or bound[order[at]] >= best[-1]):
            some = order[at:at + READ_VECTORS]
            sizes = self.begin[some + 1] - self.begin[some]
            scores, owner = np.repeat(self.scores(some, query), sizes), np.repeat(some, sizes)
            ids = self.ids[np.repeat(self.begin[some + 1] - np.cumsum(sizes), sizes) + np.arange(len(owner))]
            own = ids == query_id
            if own.any():  # rows that share the id but not the vector are others
                own &= (self.vectors[owner] == query).all(axis=1)
            best_ids, best = np.append(best_ids, ids[~own]), np.append(best, scores[~own])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best, at = best_ids[top], best[top], at + len(some)
            if at == len(order) < len(bound):  # the first ones didn't settle it
                order = np.argsort(-bound, kind="stable")
        return best_ids, best


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id, v`` (whole numbers) of the rows that take part: those with an id and finite components only."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(key).isNotNull() & finite).select(
        F.col(key).cast("bigint").alias("id"), F.transform(x, lambda c: F.floor(c * scale)).alias("v"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; components that a vector lacks are 0."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(
        np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding",
                scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each row that ``is_query`` picks.

    Every row but the query's own is a candidate; ties go to the smaller id, and fewer candidates
    give fewer rows.  Rows without an id, NULL vectors and those with a NULL or non-finite component
    take no part; zero vectors do.  Repeated rows count once; rows that share only the id are separate
    candidates, and each is a query of its own.  Components that a shorter vector lacks count as 0.
    Components and scores beyond 64 bits stop at the largest number of 64 bits.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, key, vector, scale).distinct()
    n, width = vectors.select(F.count(F.lit(1)), F.coalesce(F.max(F.size(vector)), F.lit(0))).first()
    n_slices = max(spark.sparkContext.defaultParallelism, ceil(n / SLICE_VECTORS))

    # Only the k + 1 smallest ids of equal vectors can be among the best of any query.
    equal = Window.partitionBy("v").orderBy("id")
    stored = rows.withColumn("_n", F.row_number().over(equal)).where(F.col("_n") <= k + 1).groupBy("v").agg(
        F.collect_list("id").alias("ids"))
    stored = stored.select(F.pmod(F.xxhash64("v"), F.lit(n_slices)).alias("slice"), F.lit(0).alias("query"), F.lit(0).cast("bigint").alias("tag"), "ids", "v")
    asked = whole_vectors(vectors.where(is_query), key, vector, scale).distinct().select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_slices - 1).cast("bigint"))).alias("slice"), F.lit(1).alias("query"),
        F.xxhash64("v").alias("tag"), F.array("id").alias("ids"), "v")  # the tag tells queries with one id apart

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads a slice's vectors, then answers the queries that follow them."""
        current, held, file = None, [], None
        for batch in batches:
            place = batch.column("slice").to_numpy() * 2 + batch.column("query").to_numpy()
            cuts = np.flatnonzero(np.diff(place, prepend=-1))
            for at, to in zip(cuts, np.append(cuts[1:], len(place)), strict=True):
                part = batch.slice(at, to - at)
                if place[at] >> 1 != current:
                    current, held, file = place[at] >> 1, [], None
                if not place[at] & 1:
                    held.append(part)
                    continue
                if file is None and held:
                    ids = pa.chunked_array([p.column("ids") for p in held]).combine_chunks()
                    file = VectorFile(np.vstack([matrix(p.column("v"), width) for p in held]), ids.flatten().to_numpy(),
                                      np.repeat(np.arange(len(ids)), ids.value_lengths().to_numpy()))
                    held = []
                if file is None:
                    continue
                ids, queries = part.column("ids").flatten().to_numpy(), matrix(part.column("v"), width)
                for i in range(0, len(ids), QUERY_BATCH):
                    some = slice(i, i + QUERY_BATCH)
                    found = [file.search(q, v, bound, k) for q, v, bound in zip(
                        ids[some], queries[some], file.bounds(queries[some]), strict=True)]
                    sizes = [len(f[0]) for f in found]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(ids[some], sizes)), pa.array(np.repeat(part.column("tag").to_numpy()[some], sizes)),
                        *(pa.array(np.concatenate(x)) for x in zip(*found, strict=True))], ["query_id", "tag", "vec_id", "score"])

    found = stored.unionByName(asked).repartition(n_slices, "slice").sortWithinPartitions("slice", "query").mapInArrow(
        search, "query_id bigint, tag bigint, vec_id bigint, score bigint")
    ranked = Window.partitionBy("query_id", "tag").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth one."""
    return exact_top_k(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)

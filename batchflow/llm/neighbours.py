"""Approximate nearest neighbours by inner product: a forest of random-projection trees.

Each tree splits vectors by random directions at the median of a bounded
sample, down to leaves.  All vectors are then placed in the leaves.  A query
descends all trees through one shared priority queue: the branch whose
boundary it lies closest to comes next, whatever tree it is in, until enough
leaves are found.  Their vectors are scored exactly.

To make the largest inner product the nearest point, vectors get one more
coordinate that brings all to the same length.  Equal vectors are stored
once, with the few smallest ids that can appear among the nearest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors that shape the trees, at most, and their number in a leaf.
SAMPLE_VECTORS = 20_000
LEAF_VECTORS = 256
TREES = 8
#: Share of all leaves of the forest that a query visits, and the least number.
VISITED_SHARE = 0.2
LEAST_VISITED = 16


class Forest:
    """Trees as arrays: node i of a tree has the children 2i + 1 and 2i + 2; the last level are leaves."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        self.reach = float(np.sqrt((sample ** 2).sum(axis=1).max(initial=0.0)))
        self.depth = max(0, int(np.ceil(np.log2(max(1, len(sample)) / LEAF_VECTORS))))
        rng = np.random.default_rng(seed)
        points = self.lifted(sample)
        self.inner = (1 << self.depth) - 1
        self.normals = np.zeros((TREES, self.inner, sample.shape[1] + 1))
        self.cuts = np.zeros((TREES, self.inner))
        for tree in range(TREES):
            members = {0: np.arange(len(points))}
            for node in range(self.inner):
                inside = members.pop(node)
                normal = rng.standard_normal(points.shape[1])
                if len(inside) > 1:  # the direction between two points separates clusters
                    a, b = points[rng.choice(inside, 2, replace=False)]
                    normal = a - b if (a != b).any() else normal
                normal /= np.linalg.norm(normal)
                side = points[inside] @ normal
                self.normals[tree, node], self.cuts[tree, node] = normal, np.median(side) if len(side) else 0.0
                members[2 * node + 1] = inside[side <= self.cuts[tree, node]]
                members[2 * node + 2] = inside[side > self.cuts[tree, node]]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.reach ** 2 - (vectors ** 2).sum(axis=1), 0.0))
        return np.hstack([vectors, rest[:, None]])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, numbered through the forest."""
        points, out = self.lifted(vectors), np.zeros((len(vectors), TREES), np.int64)
        for tree in range(TREES):
            node = np.zeros(len(points), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", points, self.normals[tree, node]) > self.cuts[tree, node]
                node = 2 * node + 1 + side
            out[:, tree] = (tree << self.depth) + node - self.inner
        return out

    def search(self, query: np.ndarray) -> list[int]:
        """Leaves for one query, nearest boundary first, from a queue that all trees share."""
        many = max(LEAST_VISITED, int(VISITED_SHARE * (TREES << self.depth)))
        scaled = query / (np.linalg.norm(query) or 1.0) * self.reach
        margins = self.normals[:, :, :-1] @ scaled - self.cuts
        queue, found = [(0.0, tree, 0) for tree in range(TREES)], []
        while queue and len(found) < many:
            far, tree, node = heapq.heappop(queue)
            while node < self.inner:
                margin = margins[tree, node]
                near = 2 * node + 1 + int(margin > 0)
                heapq.heappush(queue, (max(far, abs(margin)), tree, 4 * node + 3 - near))
                node = near
            found.append((tree << self.depth) + node - self.inner)
        return found


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of the rows that take part: not NULL or zero, all components finite."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", v.alias("vector")).where(finite & F.exists(v, lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products found for each row that ``is_query`` picks.

    A query's own row is no candidate; ties go to the smaller id.  NULL and
    zero vectors and those with NULL or non-finite components take no part.
    All vectors must have one length.  Repeated ids are candidates of their own.
    """
    rows = usable(vectors)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    forest = vectors.sparkSession.sparkContext.broadcast(Forest(np.stack(sample.to_numpy(zero_copy_only=False))))

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy().reshape(len(column), -1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.value.leaves(matrix(batch.column("vector")))
                where = np.repeat(np.arange(batch.num_rows), TREES)
                yield pa.RecordBatch.from_arrays([pa.array(leaves.ravel()), batch.column("ids").take(where),
                                                  batch.column("vector").take(where)], ["leaf", "ids", "vector"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [forest.value.search(q) for q in (matrix(batch.column("vector")) if batch.num_rows else ())]
            if found:
                where = np.repeat(np.arange(batch.num_rows), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), batch.column("vec_id").take(where),
                                                  batch.column("vector").take(where)], ["leaf", "vec_id", "vector"])

    def score(base: pa.Table, queries: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "best": []}
        if base.num_rows and queries.num_rows:
            ids = base["ids"].combine_chunks()
            flat, owner = ids.flatten().to_numpy(), np.repeat(np.arange(len(ids)), ids.value_lengths().to_numpy())
            stored, asked = matrix(base["vector"].combine_chunks()), matrix(queries["vector"].combine_chunks())
            for query_id, q in zip(queries["vec_id"].to_pylist(), asked, strict=True):
                scores = (stored * q).sum(axis=1)[owner]
                keep = flat != query_id
                some, scores = flat[keep], scores[keep]
                top = np.lexsort((some, -scores))[:k]
                out["query_id"].append(query_id)
                out["best"].append([{"score": float(s), "vec_id": int(i)} for s, i in zip(scores[top], some[top], strict=True)])
        return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("best", pa.list_(pa.struct(
            [("score", pa.float64()), ("vec_id", pa.int64())])))]))

    # Only the k + 1 smallest ids of equal vectors can be among the nearest of any query.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    distinct = rows.withColumn("_n", F.row_number().over(equal)).where(F.col("_n") <= k + 1).groupBy("vector").agg(
        F.collect_list("vec_id").alias("ids"))
    base = distinct.select("ids", "vector").mapInArrow(place, "leaf bigint, ids array<bigint>, vector array<double>")
    queries = rows.where(is_query).mapInArrow(ask, "leaf bigint, vec_id bigint, vector array<double>")
    found = base.groupBy("leaf").cogroup(queries.groupBy("leaf")).applyInArrow(
        score, "query_id bigint, best array<struct<score:double,vec_id:bigint>>")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.inline("best")).distinct().withColumn("rank", F.row_number().over(ranked)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)

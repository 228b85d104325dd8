"""A current-state table keyed by id, stored as immutable versions.

Parquet has no in-place ``MERGE``, so each merge writes the next version
``<root>/version=<n>`` from the previous version and the batch, and readers
take the latest version.  Re-merging a batch rewrites from the same inputs,
so merges are idempotent; Spark's commit protocol keeps a half-written
version's files out of sight until its job commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.workspace import path_exists


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key

    def _all(self) -> DataFrame:
        schema = T.StructType(self.schema.fields + [T.StructField("version", T.LongType())])
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(f"{self.root}/version=*")

    def versions(self) -> list[int]:
        """Versions holding rows, ascending (from the folder names)."""
        if not path_exists(self.spark, f"{self.root}/version=*"):
            return []
        return sorted(r[0] for r in self._all().select("version").distinct().collect())

    def read(self, version: int | None = None) -> DataFrame:
        vs = self.versions()
        if version is None:
            version = vs[-1] if vs else None
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/version={version}")

    def write_version(self, df: DataFrame, version: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/version={version}")

    def merge(self, batch: DataFrame, order: list, version: int | None = None) -> int:
        """Upserts ``batch``: per key the row first in ``order`` wins among old and new rows.

        ``order`` may use ``_is_new`` (1 for batch rows, 0 for stored rows).
        Returns the version written.
        """
        vs = self.versions()
        base = vs[-1] if vs else None
        target = version if version is not None else (base + 1 if base is not None else 0)
        prior = [v for v in vs if v < target]
        old = self.read(prior[-1]) if prior else self.spark.createDataFrame([], self.schema)
        rows = batch.select(*self.schema.fieldNames()).withColumn("_is_new", F.lit(1)).unionByName(
            old.withColumn("_is_new", F.lit(0)))
        w = Window.partitionBy(self.key).orderBy(*order)
        merged = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_is_new")
        self.write_version(merged, target)
        return target

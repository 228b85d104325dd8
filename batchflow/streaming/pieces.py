"""State that a stream keeps in files, read and written in proportion to a batch, not to the stream's age.

Rows lie in *pieces*, folders ``batch_id=<n>/<column>=<value>``, each written
by one batch.  A *list* per batch says which pieces of every value are current
after it.  So a batch reads one list and the pieces of its own values, of
which there are few: whoever writes merges them beyond a limit.  Batch ``n``
starts from the newest list before ``n`` and rewrites only folders of its own
number, so a replayed batch does again exactly what it did before.  Pieces
that are no longer current stay on disk.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.sinks.files import observed
from batchflow.workspace import path_exists


class Pieces:
    def __init__(self, root: str, schema: T.StructType, column: str):
        self.root = root.rstrip("/")
        self.schema = schema
        self.column = column
        self._last: tuple[int, dict] | None = None  # the list that this process wrote last

    def current(self, spark: SparkSession, before: int | None = None) -> dict[str, list[int]]:
        """Per value, the batches that wrote its current pieces; ``before`` a batch, or after the last one."""
        if self._last and (before is None or self._last[0] == before - 1):
            return self._last[1]
        lists = f"{self.root}/lists"
        if before is None or not path_exists(spark, f"{lists}/batch_id={before - 1}"):
            if not path_exists(spark, f"{lists}/batch_id=*"):
                return {}
            found = spark.read.schema("value string, batch_id bigint").text(lists).select("batch_id").distinct()
            last = found.where(F.lit(before is None) | (F.col("batch_id") < (before or 0))).agg(F.max("batch_id")).first()[0]
            if last is None:
                return {}
            before = last + 1
        return json.loads(spark.read.text(f"{lists}/batch_id={before - 1}").first()["value"])

    def read(self, spark: SparkSession, current: dict[str, list[int]], values: Iterable | None = None) -> DataFrame:
        """The rows of the given values, by default of all."""
        wanted = current if values is None else [str(v) for v in values if str(v) in current]
        paths = [f"{self.root}/batch_id={n}/{self.column}={v}" for v in wanted for n in current[v]]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths).select(*self.schema.names)

    def write(self, rows: DataFrame, batch_id: int, current: dict[str, list[int]], replaced: Iterable = ()) -> None:
        """Adds a batch's rows as new pieces, which for ``replaced`` values take the place of the earlier ones."""
        seen = Observation()
        (rows.select(*self.schema.names).observe(seen, F.collect_set(F.col(self.column).cast("string")).alias("values"))
         .repartition(self.column).write.mode("overwrite").partitionBy(self.column).parquet(f"{self.root}/batch_id={batch_id}"))
        written, replaced = observed(seen, "values", []), {str(v) for v in replaced}
        new = {v: n for v, n in current.items() if v not in replaced}
        new |= {v: [*new.get(v, []), batch_id] for v in written}
        rows.sparkSession.createDataFrame([(json.dumps(new),)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{self.root}/lists/batch_id={batch_id}")
        self._last = (batch_id, new)

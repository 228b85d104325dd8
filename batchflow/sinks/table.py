"""A warehouse table: Parquet partitioned by ``dt`` at a path, with a fixed DDL.

The table's declared columns (its DDL, in table order) sit beside the data in
``_table.json``; the rows live in ``dt=<date>`` folders.  Loads are

* ``append``: by column name, no deduplication, as the daily load does;
* ``replace_dates``: the given dates' folders are replaced through a dynamic
  partition overwrite, so a rerun never duplicates a date;
* ``replace_all``: the whole content is replaced (used to repair the table).

``NamedTable`` is the same table, registered in the session's catalog: SQL
finds it by name, and its whole content can be switched in one step.

A load needs a configured target: ``load_if_configured`` skips without
error, loading nothing, unless every connection setting is non-empty.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.functions.schemas import WAREHOUSE_SCHEMA
from batchflow.sinks.files import observed
from batchflow.workspace import path_exists


class SchemaMismatch(ValueError):
    pass


class PartitionedTable:
    def __init__(self, spark: SparkSession, path: str, partition: str = "dt"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition = partition

    # -- metadata -----------------------------------------------------------------
    @property
    def _ddl_path(self) -> str:
        return f"{self.path}/_table.json"

    def exists(self) -> bool:
        return path_exists(self.spark, self._ddl_path)

    def schema(self) -> T.StructType:
        text = "\n".join(r.value for r in self.spark.read.text(self._ddl_path).collect())
        return T.StructType.fromJson(json.loads(text))

    def _write_ddl(self, schema: T.StructType) -> None:
        ddl = self.spark.createDataFrame([(schema.json(),)], "value string")
        ddl.coalesce(1).write.mode("overwrite").text(self._ddl_path)

    def ensure(self, schema: T.StructType = WAREHOUSE_SCHEMA) -> bool:
        """Creates the empty table when absent; returns True if it was created.

        An existing table is left exactly as it is: no schema evolution.
        """
        if self.exists():
            return False
        self._write_ddl(schema)
        return True

    def columns(self) -> DataFrame:
        """One row per column of the table, in table order."""
        rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(self.schema().fields)]
        return self.spark.createDataFrame(rows, "position int, column_name string, data_type string")

    # -- reads -------------------------------------------------------------------------
    def read(self) -> DataFrame:
        schema = self.schema()
        if not path_exists(self.spark, f"{self.path}/{self.partition}=*"):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).option("basePath", self.path).parquet(f"{self.path}/{self.partition}=*")
        return df.select(*schema.fieldNames())

    def refresh(self) -> None:
        """Called after every write."""

    # -- writes ------------------------------------------------------------------------
    def _by_name(self, df: DataFrame) -> DataFrame:
        schema = self.schema()
        want = schema.fieldNames()
        extra = set(df.columns) - set(want)
        absent = set(want) - set(df.columns)
        if extra or absent:
            raise SchemaMismatch(f"columns differ from the table: extra {sorted(extra)}, missing {sorted(absent)}")
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def append(self, df: DataFrame) -> int:
        """Appends by column name; returns the number of rows appended."""
        obs = Observation()
        data = self._by_name(df).observe(obs, F.count(F.lit(1)).alias("rows"))
        data.hint("rebalance", self.partition).write.mode("append").partitionBy(self.partition).parquet(self.path)
        self.refresh()
        return int(observed(obs, "rows", 0))

    def replace_dates(self, df: DataFrame) -> int:
        """Replaces every date present in ``df`` with its rows; other dates stay."""
        obs = Observation()
        data = self._by_name(df).observe(obs, F.count(F.lit(1)).alias("rows"))
        (data.hint("rebalance", self.partition).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.partition).parquet(self.path))
        self.refresh()
        return int(observed(obs, "rows", 0))

    def replace_all(self, df: DataFrame, path: str) -> None:
        """Replaces the whole content by ``df``, which may read this table.

        The rows are written to a new folder below ``path`` first.  Dates are then swapped one by
        one, so a reader may see some old and some new ones.
        """
        path = f"{path}/{uuid.uuid4().hex}"
        self._by_name(df).write.parquet(path)
        staged = self.spark.read.schema(self.schema()).parquet(path)
        gone = self.read().select(self.partition).distinct().join(staged, self.partition, "left_anti").collect()
        self.replace_dates(staged)
        for row in gone:
            staged.limit(0).drop(self.partition).write.mode("overwrite").parquet(f"{self.path}/{self.partition}={row[0]}")

    def create_from(self, df: DataFrame) -> int:
        """Creates the table with ``df``'s columns as its DDL and loads ``df``."""
        self._write_ddl(df.schema)
        return self.append(df)


class NamedTable(PartitionedTable):
    """A partitioned Parquet table in the session's catalog, which SQL finds by ``name``.

    A new table keeps its rows under ``path``; an existing one stays where it
    is.  The catalog lists the dates from the table's folder instead of
    tracking them, so that one change of its location switches all of them.
    SQL shows the partition column last; ``read`` and ``columns`` keep the
    declared order, which is a property of the table.
    """

    def __init__(self, spark: SparkSession, name: str, path: str | None = None, partition: str = "dt"):
        self.name = name
        super().__init__(spark, path or "", partition)

    @property
    def path(self) -> str:
        if not self.exists():
            return self._new_path
        found = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location'").first()
        return found["data_type"].rstrip("/")

    @path.setter
    def path(self, path: str) -> None:
        self._new_path = path

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def schema(self) -> T.StructType:
        found = self.spark.table(self.name).schema
        declared = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").where("key = 'columns'").first()
        first = [c for c in json.loads(declared["value"]) if c in found.names] if declared else []
        return T.StructType([found[c] for c in [*first, *(c for c in found.names if c not in first)]])

    def _write_ddl(self, schema: T.StructType) -> None:
        if not self._new_path:
            raise ValueError(f"{self.name} is a new table and needs a path")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        session = self.spark.newSession()  # shares the catalog, while its settings are its own
        session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        session.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet PARTITIONED BY (`{self.partition}`) "
                    f"LOCATION '{self._new_path}' TBLPROPERTIES ('columns' = '{json.dumps(schema.names)}')")

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.schema().names)

    def refresh(self) -> None:
        self.spark.catalog.refreshTable(self.name)

    def replace_all(self, df: DataFrame, path: str) -> None:
        """Writes ``df`` to the new folder ``path`` and makes it the table's location.

        A reader sees the old or the new table, never a mix.  The old folder stays
        for readers that have begun with it.
        """
        self._by_name(df).hint("rebalance", self.partition).write.partitionBy(self.partition).parquet(path)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{path}'")
        self.refresh()

    def add_columns(self, schema: T.StructType) -> list[str]:
        """Adds the columns that the table lacks, NULL in all its rows; returns their names."""
        new = [f for f in schema.fields if f.name not in self.schema().names]
        if new:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns})")
        return [f.name for f in new]


def create_table_like(spark: SparkSession, path: str, df: DataFrame) -> PartitionedTable:
    """A new table at ``path`` whose DDL and rows are those of ``df``."""
    table = PartitionedTable(spark, path)
    table.create_from(df)
    return table


CONNECTION_SETTINGS = ("account", "user", "password", "warehouse", "database", "schema")


def is_configured(settings: Mapping[str, str] | None, required: Sequence[str] = CONNECTION_SETTINGS) -> bool:
    return bool(settings) and all(settings.get(k) for k in required)

"""Reading the processed zone and partitioned tables: Parquet under ``<root>/dt=<date>/``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.functions.schemas import CLEAN_SCHEMA


def read_zone(spark: SparkSession, root: str, schema: T.StructType = CLEAN_SCHEMA,
              dates: Sequence[str] | None = None) -> DataFrame:
    """All (or the given) dates of a zone, columns in the declared order.

    The schema is declared so that ``dt`` stays a string instead of being
    inferred as a date; a filter on ``dt`` prunes folders at planning time.
    """
    root = root.rstrip("/")
    df = spark.read.schema(schema).option("basePath", root).parquet(root)
    if dates is not None:
        df = df.where(F.col("dt").isin(list(dates)))
    return df.select(*schema.fieldNames())


def read_day(spark: SparkSession, root: str, ds: str, schema: T.StructType = CLEAN_SCHEMA) -> DataFrame:
    """One date folder; ``dt`` is taken from the folder name."""
    return read_zone(spark, root, schema, [ds])

"""Checks and profiles of the processed zone, one batch per ``dt``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.functions.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from batchflow.operators.quality import gate, row_reasons, unexpected
from batchflow.plans.catalog import MAX_ROWS, catalog_checks, validate_days
from batchflow.sinks.table import PartitionedTable

ROW_CHECK_NAMES = {"not_null": "null_id", "unique": "duplicate_id", "between": "price_out_of_range",
                   "regex": "bad_category"}


def row_level_checks():
    """The four row-level catalog checks, named as quarantine reasons."""
    from dataclasses import replace
    return [replace(c, name=ROW_CHECK_NAMES[c.kind]) for c in catalog_checks() if c.kind in ROW_CHECK_NAMES]


def quarantine(processed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with their ascending check names in ``reasons``)."""
    annotated = row_reasons(processed, row_level_checks(), by=["dt"])
    failing = annotated.where(F.size("reasons") > 0)
    passing = annotated.where(F.size("reasons") == 0).drop("reasons")
    return passing, failing


def release_held_back(processed: DataFrame, table: PartitionedTable, out_root: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """Loads the dates that the gate holds back, without their bad rows.

    Rows that fail a check go to ``<out_root>/quarantine`` with their reasons,
    the others to ``<out_root>/clean``.  A date whose remaining rows pass all
    checks replaces its warehouse rows; every other date stays as it was.
    Returns, per held-back date, the rows set aside and remaining, and whether it was released.
    """
    spark = processed.sparkSession
    _, failing = gate(validate_days(processed, max_rows), raise_on_failure=False)
    rest, bad = quarantine(processed.where(F.col("dt").isin([f[0] for f in failing])))
    bad.write.parquet(f"{out_root}/quarantine")
    rest.select(*CLEAN_COLUMNS).write.parquet(f"{out_root}/clean")
    rest = spark.read.parquet(f"{out_root}/clean")
    passing, _ = gate(validate_days(rest, max_rows), raise_on_failure=False)
    released = F.col("dt").isin([p[0] for p in passing])
    if passing:
        table.replace_dates(rest.where(released))
    rows = rest.select("dt", F.lit(0).alias("bad")).unionByName(
        spark.read.parquet(f"{out_root}/quarantine").select("dt", F.lit(1).alias("bad")))
    return rows.groupBy("dt").agg(F.sum("bad").alias("set_aside"), F.sum(1 - F.col("bad")).alias("remaining")).withColumn(
        "released", released)


def unexpected_values(processed: DataFrame) -> DataFrame:
    """Per dt, failing check and distinct offending value: the rows carrying it."""
    checks = {c.kind: c for c in catalog_checks()}
    nulls = processed.where(F.col("id").isNull()).groupBy("dt").agg(F.count(F.lit(1)).alias("value_rows")) \
        .select("dt", F.lit("not_null").alias("check_name"), F.lit(None).cast("string").alias("bad_value"),
                "value_rows")
    dup = processed.where(F.col("id").isNotNull()).groupBy("dt", "id").agg(F.count(F.lit(1)).alias("value_rows")) \
        .where("value_rows > 1").select("dt", F.lit("unique").alias("check_name"),
                                        F.col("id").cast("string").alias("bad_value"), "value_rows")
    price = processed.where(unexpected(processed, checks["between"])).groupBy(
        "dt", F.format_string("%.2f", F.col("price")).alias("bad_value")).agg(F.count(F.lit(1)).alias("value_rows")) \
        .select("dt", F.lit("between").alias("check_name"), "bad_value", "value_rows")
    cat = processed.where(unexpected(processed, checks["regex"])).groupBy(
        "dt", F.col("category").alias("bad_value")).agg(F.count(F.lit(1)).alias("value_rows")) \
        .select("dt", F.lit("regex").alias("check_name"), "bad_value", "value_rows")
    out = nulls.unionByName(dup).unionByName(price).unionByName(cat)
    return out.select("dt", "check_name", "bad_value", F.col("value_rows").cast("bigint"))


def column_profile(processed: DataFrame, schema: T.StructType = CLEAN_SCHEMA) -> DataFrame:
    """Per dt and column: rows, nulls (NaN counts as null), distinct non-null values and numeric range.

    The columns are unpivoted into one long frame (a key text per value), so
    all distinct counts come from one two-phase aggregation instead of one
    aggregation per column.
    """
    cells = []
    for f in schema.fields:
        c = F.col(f.name)
        floating = isinstance(f.dataType, T.DoubleType)
        numeric = isinstance(f.dataType, (T.DoubleType, T.LongType, T.IntegerType))
        is_null = (c.isNull() | F.isnan(c)) if floating else c.isNull()
        key = F.to_json(c) if isinstance(f.dataType, T.ArrayType) else c.cast("string")
        num = c.cast("double") if numeric else F.lit(None).cast("double")
        cells.append(F.struct(F.lit(f.name).alias("column_name"), is_null.alias("_null"),
                              F.when(~is_null, key).alias("_key"), F.when(~is_null, num).alias("_num")))
    long = processed.select("dt", F.inline(F.array(*cells)))
    return long.groupBy("dt", "column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_if("_null").cast("bigint").alias("null_count"),
        F.count_distinct("_key").cast("bigint").alias("distinct_count"),
        F.min("_num").alias("min_value"), F.max("_num").alias("max_value"))

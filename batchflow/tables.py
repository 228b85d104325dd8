"""The input tables of the catalog jobs: one Parquet dataset per table in a folder.

``<tables_dir>/<name>.parquet`` holds each of ``api_responses`` (logged API
page attempts), ``raw_product_lines`` (the raw zone, one row per text line),
``processed_products`` (the processed zone) and ``warehouse_products`` (the
warehouse table's rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchflow.functions.schemas import CLEAN_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_lines(spark, tables_dir):
    return read_table(spark, tables_dir, "raw_product_lines")


def api_attempts(spark, tables_dir):
    return read_table(spark, tables_dir, "api_responses")


def processed(spark, tables_dir):
    return read_table(spark, tables_dir, "processed_products").select(*CLEAN_COLUMNS)


def warehouse(spark, tables_dir):
    return read_table(spark, tables_dir, "warehouse_products").select(*CLEAN_COLUMNS)

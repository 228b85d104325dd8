"""Jobs over the logged API page attempts (``api_responses``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow import tables
from batchflow.functions.schemas import RAW_FIELDS, RAW_SCHEMA
from batchflow.plans import api
from batchflow.sinks.jsonl import write_jsonl_days
from batchflow.sources.jsonl import read_jsonl
from batchflow.workspace import run_dir

logger = logging.getLogger(__name__)


def api_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: attempts, retries, errors, empty pages, products and whether it can succeed."""
    return api.fetch_health(tables.api_attempts(spark, tables_dir))


def api_field_drift(spark, tables_dir):
    """Per run and product key: how many products carry it."""
    return api.field_drift(tables.api_attempts(spark, tables_dir))


def unnest_api_pages(spark, tables_dir):
    """One row per product of every usable page, with its position."""
    items = api.unnest_good_pages(tables.api_attempts(spark, tables_dir))
    return items.select("run_date", "page_offset", F.col("pos").cast("int"), *RAW_FIELDS[:12],
                        F.lit(None).cast("string").alias("created_at"), F.lit(None).cast("string").alias("source"))


def ingest_api_to_raw_zone(spark, tables_dir, raw_root: str | None = None):
    """Lands the records of every successful run as gzipped JSON Lines; returns them read back.

    Failed runs land nothing.  The landed files carry ``seq`` so arrival order
    survives the raw zone.
    """
    records = api.ingest_records(tables.api_attempts(spark, tables_dir))
    root = raw_root or run_dir(spark, "raw_zone")
    landed = write_jsonl_days(records, root)
    logger.info("records landed per run date: %s", landed)
    schema = T.StructType([T.StructField("seq", T.StringType()), *RAW_SCHEMA.fields])
    return read_jsonl(spark, root, sorted(landed), schema=schema).select("dt", F.col("seq").cast("bigint"), *RAW_FIELDS)


def trace_api_products(spark, tables_dir):
    """Every product that the API sent, and what became of it."""
    return api.trace_products(tables.api_attempts(spark, tables_dir))


def api_catalog_coverage(spark, tables_dir):
    """Ids of the latest successful run against the warehouse's ids."""
    return api.catalog_coverage(tables.api_attempts(spark, tables_dir), tables.warehouse(spark, tables_dir))

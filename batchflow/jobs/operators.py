"""One job per pipeline operator, each applied to the input tables on its own.

These expose the individual steps of ingest and clean (projection, stamps,
flattening, casts, dates, defaults, ordered deduplication, the filter and the
flag), so each step's output can be inspected and tested by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow import tables
from batchflow.functions.schemas import API_PRODUCT_SCHEMA, CLEAN_COLUMNS, DIMENSION_FIELDS
from batchflow.operators.dedupe import dedupe_by_key as first_arrival
from batchflow.operators.transforms import (cast_columns as cast_op, fill_defaults as fill_op,
                                            filter_rows as filter_op, flag_rows as flag_op,
                                            flatten_struct as flatten_op, parse_date as parse_op,
                                            project_fields as project_op)
from batchflow.plans import api, catalog
from batchflow.plans.raw import LINE_KEYS

_KEYS = ["line_id", "dt"]


def _records(spark, tables_dir):
    return catalog.line_records(tables.raw_lines(spark, tables_dir), keep=LINE_KEYS)


def project_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products of every good API page, projected to the 12 extracted fields (others dropped)."""
    items = api.unnest_good_pages(tables.api_attempts(spark, tables_dir))
    return items.select("run_date", "page_offset", F.col("pos").cast("int"),
                        *project_op(items, API_PRODUCT_SCHEMA).columns)


def stamp_metadata(spark, tables_dir):
    """Records of successful API runs stamped with dt, created_at and source."""
    return api.ingest_records(tables.api_attempts(spark, tables_dir))


def flatten_struct(spark, tables_dir):
    """Per raw record: dimensions lifted to width, height and depth doubles."""
    rec = _records(spark, tables_dir).select(*_KEYS, "dimensions")
    return flatten_op(rec, "dimensions", DIMENSION_FIELDS)


def cast_columns(spark, tables_dir):
    """Per raw record: id and stock as bigint, price, rating and weight as double (lenient)."""
    rec = _records(spark, tables_dir).select(*_KEYS, *catalog.NUMERIC_TYPES)
    return cast_op(rec, catalog.NUMERIC_TYPES)


def parse_date(spark, tables_dir):
    """Per raw record: created_at parsed as a YYYY-MM-DD date, else NULL."""
    return parse_op(_records(spark, tables_dir).select(*_KEYS, "created_at"), "created_at")


def fill_defaults(spark, tables_dir):
    """Per raw record: NULL brand -> 'Unknown', NULL category -> 'misc'."""
    return fill_op(_records(spark, tables_dir).select(*_KEYS, "brand", "category"), catalog.DEFAULTS)


def _dedupe(typed: DataFrame) -> DataFrame:
    return first_arrival(typed, ["dt", "id"], catalog.ARRIVAL_ORDER).drop(*catalog.ARRIVAL_ORDER, "line_id")


def dedupe_by_key(spark, tables_dir):
    """The first-arriving typed record of every (dt, id), before the filter."""
    return _dedupe(catalog.type_records(_records(spark, tables_dir)))


def filter_rows(spark, tables_dir):
    """First arrivals with a present, non-negative price and stock."""
    survivors = _dedupe(catalog.type_records(_records(spark, tables_dir)))
    return filter_op(survivors, (F.col("price") >= 0) & (F.col("stock") >= 0))


def flag_rows(spark, tables_dir):
    """Clean rows with is_price_reasonable = price <= 1,000,000."""
    kept = filter_rows(spark, tables_dir)
    return flag_op(kept, {"is_price_reasonable": F.col("price") <= catalog.PRICE_LIMIT}).select(*CLEAN_COLUMNS)

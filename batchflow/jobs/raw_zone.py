"""Jobs over the raw zone (``raw_product_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchflow import tables
from batchflow.plans import catalog, names, raw
from batchflow.sources.parquet import read_zone
from batchflow.workspace import run_dir


def dedupe_raw_first_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (dt, id): the first-arriving line and the number of records (hot id included)."""
    return raw.first_arrivals(tables.raw_lines(spark, tables_dir))


def harmonise_category_and_brand(spark, tables_dir):
    """Clean rows of all dates with one spelling per category and brand, stored and read back."""
    return names.store_harmonised(spark, tables.raw_lines(spark, tables_dir), run_dir(spark, "harmonised_zone"),
                                  run_dir(spark, "spelling_report"), run_dir(spark, "clean_scratch"))


def cast_failure_profile(spark, tables_dir):
    """Per dt and typed field: present values and those the clean casts turn to NULL."""
    return raw.cast_failures(tables.raw_lines(spark, tables_dir))


def clean_rejections_by_reason(spark, tables_dir):
    """Every raw line the clean step drops, with the first reason."""
    return raw.rejections(tables.raw_lines(spark, tables_dir))


def clean_funnel_by_date(spark, tables_dir):
    """Per dt: lines through each cleaning stage and the defaults applied."""
    return raw.clean_funnel(tables.raw_lines(spark, tables_dir))


def check_id_not_null(spark, tables_dir):
    """Raw check per dt: records without an id."""
    return raw.raw_checks(tables.raw_lines(spark, tables_dir), raw.RAW_CHECKS["not_null"])


def check_id_unique_raw(spark, tables_dir):
    """Raw check per dt: records of ids that repeat."""
    return raw.raw_checks(tables.raw_lines(spark, tables_dir), raw.RAW_CHECKS["unique"])


def check_row_count_range(spark, tables_dir):
    """Raw check per dt: 1 to 1,000,000 records."""
    return raw.raw_checks(tables.raw_lines(spark, tables_dir), raw.RAW_CHECKS["row_count"])


def check_price_range(spark, tables_dir):
    """Raw check per dt: prices within [0, 1,000,000]."""
    return raw.raw_checks(tables.raw_lines(spark, tables_dir), raw.RAW_CHECKS["between"])


def check_category_pattern(spark, tables_dir):
    """Raw check per dt: categories of letters, digits, underscore, hyphen and space."""
    return raw.raw_checks(tables.raw_lines(spark, tables_dir), raw.RAW_CHECKS["regex"])


def raw_value_type_drift(spark, tables_dir):
    """Per dt, field and JSON kind: how many records carry such a value."""
    return raw.value_type_drift(tables.raw_lines(spark, tables_dir))


def late_arriving_lines(spark, tables_dir):
    """Per dt: records of earlier days, late-landed lines and the longest delay."""
    return raw.late_lines(tables.raw_lines(spark, tables_dir))


def top_repeated_ids_by_date(spark, tables_dir):
    """Per dt: the ten ids with the most records."""
    return raw.top_repeated_ids(tables.raw_lines(spark, tables_dir), 10)


def conflicting_duplicates_raw(spark, tables_dir):
    """Ids sent more than once on a date with differing content."""
    return raw.conflicting_duplicates(tables.raw_lines(spark, tables_dir))


def approx_distinct_products_by_date(spark, tables_dir):
    """HyperLogLog++ estimate of distinct ids per dt."""
    return raw.approx_distinct_ids(tables.raw_lines(spark, tables_dir))


def new_product_detection(spark, tables_dir):
    """Ids first seen on their least raw date and unknown to the warehouse."""
    return raw.new_products(tables.raw_lines(spark, tables_dir), tables.warehouse(spark, tables_dir))


def clean_raw_zone_to_processed(spark, tables_dir, processed_root: str | None = None):
    """Cleans every raw date and replaces its processed-zone folder; returns the zone read back."""
    lines = tables.raw_lines(spark, tables_dir)
    root = processed_root or run_dir(spark, "processed_zone")
    dates = catalog.dates_of(lines)
    catalog.store_processed(catalog.clean_lines(lines), root, dates)
    return read_zone(spark, root, dates=dates)

"""Jobs that compare or combine the zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow import tables
from batchflow.functions.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from batchflow.plans import catalog
from batchflow.plans.warehouse import current_snapshot
from batchflow.sinks.keyed import KeyedTable
from batchflow.workspace import run_dir


def missing_run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar day of the covered span, and which zones hold it."""
    zones = {
        "in_api": tables.api_attempts(spark, tables_dir).select(F.col("run_date").alias("d")),
        "in_raw": tables.raw_lines(spark, tables_dir).select(F.col("dt").alias("d")),
        "in_processed": tables.processed(spark, tables_dir).select(F.col("dt").alias("d")),
        "in_warehouse": tables.warehouse(spark, tables_dir).select(F.col("dt").alias("d")),
    }
    days = {k: v.distinct().select(F.to_date("d").alias("calendar_day"), F.lit(True).alias(k))
            for k, v in zones.items()}
    span = None
    for k, v in days.items():
        span = v.select("calendar_day") if span is None else span.unionByName(v.select("calendar_day"))
    bounds = span.agg(F.min("calendar_day").alias("lo"), F.max("calendar_day").alias("hi"))
    # One row per calendar day of the span: sized by the calendar, not the data.
    cal = bounds.where("lo is not null").select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("calendar_day"))
    out = cal
    for k, v in days.items():
        out = out.join(F.broadcast(v), "calendar_day", "left")
    copies = tables.warehouse(spark, tables_dir).groupBy("dt", "id").agg(F.count(F.lit(1)).alias("_c")) \
        .groupBy(F.to_date("dt").alias("calendar_day")).agg(F.max("_c").cast("bigint").alias("warehouse_copies"))
    out = out.join(copies, "calendar_day", "left")
    return out.select("calendar_day", *[F.coalesce(F.col(k), F.lit(False)).alias(k) for k in days],
                      "warehouse_copies")


def _row_key():
    # Rows compare on all 18 columns, NULL equal to NULL and NaN to NaN: the
    # canonical JSON text of the row is that comparison as a single key.
    return F.to_json(F.struct(*[F.col(c) for c in CLEAN_COLUMNS]))


def reconcile_processed_vs_warehouse(spark, tables_dir):
    """Per date: processed vs warehouse rows as multisets: match, duplicated, differs, not loaded."""
    p = tables.processed(spark, tables_dir).groupBy("dt", _row_key().alias("_k")).agg(F.count(F.lit(1)).alias("_p"))
    w = tables.warehouse(spark, tables_dir).groupBy("dt", _row_key().alias("_k")).agg(F.count(F.lit(1)).alias("_w"))
    j = p.join(w, ["dt", "_k"], "full").fillna(0, ["_p", "_w"])
    per = j.groupBy("dt").agg(
        F.sum("_p").cast("bigint").alias("processed_rows"),
        F.sum("_w").cast("bigint").alias("warehouse_rows"),
        F.count_if(F.col("_w") > 0).cast("bigint").alias("warehouse_distinct"),
        F.bool_and(F.col("_p") == F.col("_w")).alias("_same"),
        F.bool_and((F.col("_p") > 0) == (F.col("_w") > 0)).alias("_same_set"))
    status = (F.when(F.col("processed_rows") == 0, "warehouse_only")
              .when(F.col("warehouse_rows") == 0, "not_loaded")
              .when(F.col("_same"), "match")
              .when(F.col("_same_set"), "duplicated")
              .otherwise("differs"))
    return per.select("dt", "processed_rows", "warehouse_rows", "warehouse_distinct", status.alias("status"))


def upsert_current_catalog(spark, tables_dir, root: str | None = None):
    """Merges the passing processed dates into a current catalog keyed by id; returns it.

    The start state is the warehouse's current snapshot.  Passing dates are
    merged in one pass: for every id, the row of the latest passing date
    that holds it replaces the stored row, which equals merging the dates
    one by one in ascending order.
    """
    table = KeyedTable(spark, root or run_dir(spark, "current_catalog"), CLEAN_SCHEMA)
    table.write_version(current_snapshot(tables.warehouse(spark, tables_dir)), 0)
    src = tables.processed(spark, tables_dir)
    passing, _ = catalog.gate(catalog.validate_days(src), raise_on_failure=False)
    batch = src.where(F.col("dt").isin([p[0] for p in passing]) & F.col("id").isNotNull())
    table.merge(batch, [F.col("_is_new").desc(), F.col("dt").desc()], version=1)
    return table.read()

"""The product catalog: its cleaning rules, its five checks and its loads.

clean     raw lines -> records -> flatten -> casts -> date -> defaults
          -> first arrival per (dt, id) -> price/stock filter -> dt -> flag
store     every cleaned date replaces its processed-zone folder
validate  five checks per date, as one aggregation plus one for uniqueness
load      dates that pass every check go to the warehouse table
restate   dates that received late lines go through all of this again

Three orderings are part of the semantics: casts come before deduplication
(``1`` and ``"1"`` are one key), deduplication before the filter (an invalid
first arrival removes its id), and storing before validating (a failing date
stays in the processed zone; only its load is held back).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.functions.json import raw_records
from batchflow.functions.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, DIMENSION_FIELDS
from batchflow.operators.dedupe import dedupe_by_key
from batchflow.operators.quality import QualityGateError, between, gate, matches, not_null, row_count, unique, validate
from batchflow.operators.transforms import (cast_columns, fill_defaults, filter_rows, flag_rows,
                                            flatten_struct, parse_date)
from batchflow.sinks.files import write_day, write_days
from batchflow.sinks.table import NamedTable, PartitionedTable, is_configured
from batchflow.sources.parquet import read_zone

# Allowed category text: ASCII letters, digits, underscore, hyphen and space.
CATEGORY_PATTERN = r"^[A-Za-z0-9_\- ]+$"
MAX_ROWS = 1_000_000
PRICE_LIMIT = 1_000_000.0
DEFAULTS = {"brand": "Unknown", "category": "misc"}
NUMERIC_TYPES = {"id": "bigint", "price": "double", "rating": "double", "stock": "bigint", "weight": "double"}
# Arrival order of raw lines: when the file landed, which file, which line.
ARRIVAL_ORDER = ["landed_at", "object_key", "line_no"]
SOURCE = "catalog-api"


def catalog_checks(max_rows: int = MAX_ROWS):
    return [not_null("id"), unique("id"), row_count(1, max_rows),
            between("price", 0, PRICE_LIMIT), matches("category", CATEGORY_PATTERN)]


def type_records(records: DataFrame) -> DataFrame:
    """Raw text fields -> typed fields with defaults, one row per record."""
    df = flatten_struct(records, "dimensions", DIMENSION_FIELDS)
    df = cast_columns(df, NUMERIC_TYPES)
    df = parse_date(df, "created_at")
    return fill_defaults(df, DEFAULTS)


def days_late() -> Column:
    """Days from a raw line's date to the UTC day on which it landed, whatever the session's time zone."""
    landed = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000)).cast("int"))
    return F.datediff(landed, F.to_date("dt"))


def keep_valid(df: DataFrame) -> DataFrame:
    """Drops NULL or negative price or stock; a NaN price passes (NaN >= 0 in Spark)."""
    return filter_rows(df, (F.col("price") >= 0) & (F.col("stock") >= 0))


def with_fields(schema: T.StructType, names: Sequence[str], kind: T.DataType) -> T.StructType:
    return T.StructType([*schema.fields, *(T.StructField(n, kind) for n in names)])


def clean_records(records: DataFrame, order_by: Sequence, by: Sequence[str] = ("dt",), extra: Sequence[str] = ()) -> DataFrame:
    """Typed records -> the 18 clean columns: first arrival per (dt, id), filtered, flagged.

    ``extra`` fields follow them as doubles; they decide nothing about the rows.
    """
    survivors = dedupe_by_key(cast_columns(type_records(records), dict.fromkeys(extra, "double")), [*by, "id"], order_by)
    flagged = flag_rows(keep_valid(survivors), {"is_price_reasonable": F.col("price") <= PRICE_LIMIT})
    return flagged.select(*CLEAN_COLUMNS, *extra)


def line_records(lines: DataFrame, keep: Sequence[str] = ("dt", *ARRIVAL_ORDER)) -> DataFrame:
    """Non-blank raw lines as records with the 14 raw text fields."""
    return raw_records(lines, "line", keep=list(keep))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Raw zone lines (``dt``, arrival columns, ``line``) -> clean rows of every date."""
    return clean_records(line_records(lines), ARRIVAL_ORDER)


def validate_days(processed: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """The five checks per date: ``dt`` plus the report columns."""
    return validate(processed, catalog_checks(max_rows), by=["dt"])


def gate_report(report: DataFrame) -> DataFrame:
    """Per date: passed, and the ascending names of the failed checks."""
    return report.groupBy("dt").agg(
        F.bool_and("success").alias("passed"),
        F.array_sort(F.filter(F.collect_list(F.when(~F.col("success"), F.col("check_name"))),
                              lambda x: x.isNotNull())).alias("failed_checks"))


def store_processed(clean: DataFrame, root: str, dates: Sequence[str]) -> None:
    """Replaces each date's folder; a date without clean rows is cleared."""
    write_days(clean, root, dates)


def dates_of(df: DataFrame) -> list[str]:
    return sorted(r["dt"] for r in df.select("dt").distinct().collect())


def load_passing(processed: DataFrame, table: PartitionedTable, settings: Mapping[str, str] | None,
                 max_rows: int = MAX_ROWS, mode: str = "append") -> dict:
    """Loads every date of ``processed`` that passes all five checks.

    Skips without error, loading nothing, unless every connection setting is present.

    ``mode="append"`` appends (a date loaded before then appears twice, as in
    the daily load); ``mode="replace"`` replaces the passing dates' rows.
    Returns the status, the failing dates, and the rows loaded of each passing date.
    """
    if not is_configured(settings):
        return {"status": "skipped", "failing": [], "rows": {}}
    table.ensure(CLEAN_SCHEMA)
    report = validate_days(processed, max_rows).collect()
    failing = {r["dt"] for r in report if not r["success"]}
    rows = {r["dt"]: r["element_count"] for r in sorted(report, key=lambda r: r["dt"]) if r["dt"] not in failing}
    if rows:
        batch = processed.where(F.col("dt").isin(list(rows)))
        table.append(batch) if mode == "append" else table.replace_dates(batch)
    return {"status": "loaded", "failing": sorted(failing), "rows": rows}


# -- backfill with restart ------------------------------------------------------

def completed_dates(spark: SparkSession, progress_root: str) -> set[str]:
    from batchflow.workspace import path_exists
    if not path_exists(spark, f"{progress_root}/dt=*"):
        return set()
    done = spark.read.schema("check_name string, success boolean, dt string").option(
        "basePath", progress_root).parquet(f"{progress_root}/dt=*")
    return {r["dt"] for r in done.select("dt").distinct().collect()}


def backfill(spark: SparkSession, lines: DataFrame, processed_root: str, table: PartitionedTable,
             progress_root: str, max_rows: int = MAX_ROWS, dates_per_batch: int | None = None,
             on_step: Callable[[str, list], None] | None = None) -> list:
    """Clean, store, check and load every date of the raw zone, in date order.

    Dates are processed in batches (all pending dates at once by default):
    a batch is cleaned in one job, stored, checked in one aggregation, and
    its passing dates replace their warehouse partitions.  Each date's
    completion, with its check report, is then recorded durably under
    ``progress_root``.  After a stop, completed dates are skipped and the
    rest are redone from scratch; every step overwrites whole date folders,
    so a half-written or half-loaded date leaves nothing behind.

    Returns the collected check report rows of the dates processed by this call.
    """
    step = on_step or (lambda name, dates: None)
    table.ensure(CLEAN_SCHEMA)
    dates = dates_of(lines)
    done = completed_dates(spark, progress_root)
    pending = [d for d in dates if d not in done]
    size = dates_per_batch or max(1, len(pending))
    reports = []
    for i in range(0, len(pending), size):
        batch = pending[i:i + size]
        step("clean", batch)
        clean = clean_lines(lines.where(F.col("dt").isin(batch)))
        store_processed(clean, processed_root, batch)
        step("stored", batch)
        processed = read_zone(spark, processed_root, dates=batch)
        report = validate_days(processed, max_rows)
        rows = report.collect()
        empty = sorted(set(batch) - {r["dt"] for r in rows})
        if empty:  # a date without clean rows has a report too, and fails its row count
            none = validate(processed.where(F.lit(False)), catalog_checks(max_rows)).collect()
            rows += [Row(dt=d, **r.asDict()) for d in empty for r in none]
        passing = sorted({r["dt"] for r in rows} - {r["dt"] for r in rows if not r["success"]})
        step("checked", batch)
        if passing:
            table.replace_dates(processed.where(F.col("dt").isin(passing)))
        step("loaded", batch)
        marks = spark.createDataFrame([(r["check_name"], r["success"], r["dt"]) for r in rows],
                                      "check_name string, success boolean, dt string")
        (marks.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt").parquet(progress_root))
        step("recorded", batch)
        reports.extend(rows)
    return reports


# -- the daily job -------------------------------------------------------------------

DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def resolve_run_date(ds: str | None = None, available: Sequence[str] = ()) -> str:
    """The run date, resolved once: the given one, else the latest available, else today in UTC."""
    if ds is None:
        ds = max(available, default=datetime.now(UTC).date().isoformat())
    if not DATE_RE.match(ds):
        raise ValueError(f"run date must be YYYY-MM-DD, got {ds!r}")
    date.fromisoformat(ds)  # refuses days that no calendar has
    return ds


def run_daily(spark: SparkSession, attempts: DataFrame, ds: str, raw_root: str, processed_root: str,
              table: PartitionedTable | None, max_rows: int = MAX_ROWS, extra: Sequence[str] = ()) -> dict:
    """Ingest, land, clean, store, check and load one run date.

    ``attempts`` are the API page fetches of the run (``run_date``,
    ``page_offset``, ``http_status``, ``fetched_at``, ``response_id``,
    ``body``).  Raises ``IngestError`` when a page failed (nothing is landed)
    and ``QualityGateError`` when a check fails (the processed date is stored,
    the warehouse is unchanged).  A rerun gives the same table.

    Returns the date, the records landed, the check report and the rows
    loaded; without a table the load is skipped.  ``extra`` names numeric
    product fields to carry along, which the table must have as columns.
    """
    from batchflow.functions.schemas import RAW_SCHEMA
    from batchflow.plans.api import IngestError, ingest_records, run_outcomes
    from batchflow.sinks.jsonl import write_jsonl
    from batchflow.sources.jsonl import read_jsonl

    run = attempts.where(F.col("run_date") == ds)
    outcome = {r["run_date"]: r["run_ok"] for r in run_outcomes(run).collect()}
    if not outcome.get(ds, False):
        raise IngestError(f"run {ds} has a failed page or does not exist")
    landed = write_jsonl(ingest_records(run, extra=extra).drop("dt"), raw_root, ds)
    raw = read_jsonl(spark, raw_root, ds, schema=with_fields(RAW_SCHEMA, ["seq", *extra], T.StringType()))
    write_day(clean_records(raw, [F.col("seq").cast("bigint")], extra=extra), processed_root, ds)
    schema = with_fields(CLEAN_SCHEMA, extra, T.DoubleType())
    processed = read_zone(spark, processed_root, schema, dates=[ds])
    report = validate_days(processed, max_rows).collect()
    gate(report, raise_on_failure=True, expected=[(ds,)])
    loaded = None
    if table is not None:
        table.ensure(schema)
        loaded = table.replace_dates(processed)
    return {"ds": ds, "landed": landed, "checks": report, "loaded": loaded,
            "status": "skipped" if table is None else "loaded"}


def run_from_api(spark: SparkSession, url_template: str, root: str, table: PartitionedTable,
                 settings: Mapping[str, str] | None, ds: str | None = None, offsets: Sequence[int] | None = None,
                 total: int | None = None, page_size: int = 100, timeout: float = 30, max_rows: int = MAX_ROWS) -> dict:
    """The scheduled job: requests the API's pages for one date, by default today in UTC, and runs ``run_daily`` on them.

    Each page is requested once and kept under ``<root>/pages``; the raw and
    the processed zone lie beside it.  The load is skipped unless every
    connection setting is present.  Fails as ``run_daily`` does, and with
    ``IngestError`` when a request fails; the date's warehouse rows then stay.
    """
    from batchflow.plans.api import fetch_run

    ds = resolve_run_date(ds)
    pages = fetch_run(spark, url_template, ds, f"{root}/pages/dt={ds}/{uuid.uuid4().hex}", offsets, total, page_size, timeout)
    return run_daily(spark, pages, ds, f"{root}/raw", f"{root}/processed", table if is_configured(settings) else None, max_rows)


def add_product_fields(spark: SparkSession, attempts: DataFrame, fields: Sequence[str], root: str, table: NamedTable,
                       max_rows: int = MAX_ROWS) -> dict[str, int | None]:
    """Extends the warehouse by numeric product fields that the extract discards, and fills them from all API runs.

    The table gets the columns that it lacks, NULL in all its rows.  Then
    every run goes through ``run_daily`` with the fields in all zones, and
    replaces its date.  Returns the rows loaded per run date, None where the
    run or a check fails: such a date keeps its rows.
    """
    from batchflow.plans.api import IngestError

    schema = with_fields(CLEAN_SCHEMA, fields, T.DoubleType())
    table.ensure(schema)
    table.add_columns(schema)
    loaded: dict[str, int | None] = {}
    for ds in sorted(r[0] for r in attempts.select("run_date").distinct().collect()):
        try:
            loaded[ds] = run_daily(spark, attempts, ds, f"{root}/raw", f"{root}/processed", table, max_rows, fields)["loaded"]
        except (IngestError, QualityGateError):
            loaded[ds] = None
    return loaded


# -- late files -----------------------------------------------------------------------

def day_outcomes(spark: SparkSession, processed_root: str, dates: Sequence[str], max_rows: int = MAX_ROWS) -> dict:
    """Per date of the processed zone that has rows: their number, and whether all checks pass."""
    from batchflow.workspace import path_exists

    if not path_exists(spark, processed_root):
        return {}
    report = validate_days(read_zone(spark, processed_root, dates=dates), max_rows).collect()
    passing = {p[0] for p in gate(report, raise_on_failure=False)[0]}
    return {r["dt"]: (r["element_count"], r["dt"] in passing) for r in report}


def restate_late_days(spark: SparkSession, lines: DataFrame, processed_root: str, table: PartitionedTable,
                      max_rows: int = MAX_ROWS) -> DataFrame:
    """Cleans, stores and checks again every raw date that received lines after its day was over.

    Only these dates are read in full and rewritten.  Those that pass replace
    their warehouse rows; a date that fails keeps the rows it had.  Returns one
    row per late date: its late lines, the clean rows and the verdict before
    and after, and the rows that the warehouse now holds.
    """
    late = {r["dt"]: r["n"] for r in lines.where(days_late() > 0).groupBy("dt").agg(F.count(F.lit(1)).alias("n")).collect()}
    dates = sorted(late)
    schema = ("dt string, late_lines bigint, rows_on_time bigint, rows_final bigint, passed_on_time boolean, "
              "passed_final boolean, warehouse_rows bigint")
    if not dates:
        return spark.createDataFrame([], schema)
    before = day_outcomes(spark, processed_root, dates, max_rows)
    store_processed(clean_lines(lines.where(F.col("dt").isin(dates))), processed_root, dates)
    after = day_outcomes(spark, processed_root, dates, max_rows)
    passing = [d for d in dates if after.get(d, (0, False))[1]]
    table.ensure(CLEAN_SCHEMA)
    if passing:
        table.replace_dates(read_zone(spark, processed_root, dates=passing))
    held = {r["dt"]: r["count"] for r in table.read().where(F.col("dt").isin(dates)).groupBy("dt").count().collect()}
    rows = []
    for d in dates:
        (rows_before, ok_before), (rows_after, ok_after) = before.get(d, (0, False)), after.get(d, (0, False))
        rows.append((d, late[d], rows_before, rows_after, ok_before, ok_after, held.get(d, 0)))
    return spark.createDataFrame(rows, schema)


# -- maintenance of the processed zone and the warehouse --------------------------

def rewrite_day(spark: SparkSession, root: str, ds: str, keep, scratch: str) -> int:
    """Rewrites ``<root>/dt=<ds>`` with only its rows where ``keep`` holds; other dates stay.

    A folder cannot be overwritten while it is being read, so the kept rows
    are first written to ``scratch`` (a folder of the caller's choosing in
    shared storage), then copied over the date.  ``dt`` stays in the files.
    Returns the rows kept.
    """
    day = read_zone(spark, root, dates=[ds])
    day.where(keep).write.mode("overwrite").parquet(scratch)
    return write_day(spark.read.schema(CLEAN_SCHEMA).parquet(scratch), root, ds)


def repair_duplicates(spark: SparkSession, table: PartitionedTable, path: str) -> dict[str, int]:
    """Rewrites the table so each fully repeated row remains once; returns rows removed per date.

    Distinct rows compare on every column (NULL equals NULL, NaN equals
    NaN).  They are written to the new folder ``path``; a table that the
    catalog knows by name is then switched to it in one step.
    """
    def rows() -> dict[str, int]:
        return {r["dt"]: r["count"] for r in table.read().groupBy("dt").count().collect()}

    before = rows()
    table.replace_all(table.read().distinct(), path)
    after = rows()
    return {d: before[d] - after.get(d, 0) for d in sorted(before)}


def load_day(processed_root_or_df, table: PartitionedTable, ds: str, settings=None, spark=None) -> dict:
    """The daily load: appends one processed date by column name, without checks or deduplication.

    Skips without error, loading nothing, unless every connection setting
    is present.  Returns the status and the number of rows appended.
    """
    if not is_configured(settings):
        return {"status": "skipped", "rows": 0}
    df = processed_root_or_df
    if isinstance(df, str):
        df = read_zone(spark, df, dates=[ds])
    else:
        df = df.where(F.col("dt") == ds)
    table.ensure(CLEAN_SCHEMA)
    return {"status": "loaded", "rows": table.append(df)}

"""API runs: from logged page attempts to raw-zone records, and run health.

An attempt is one HTTP fetch of one page (``run_date``, ``page_offset``).
A page is represented by its latest attempt (greatest ``fetched_at``, then
``response_id``); it is *good* when that attempt has a 2xx status and a body
that is a JSON object.  A run succeeds only when all of its pages are good.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.functions.casts import to_bigint
from batchflow.functions.json import is_json_object
from batchflow.functions.schemas import API_PRODUCT_SCHEMA, RAW_SCHEMA
from batchflow.operators.dedupe import dedupe_by_key, mark_first
from batchflow.operators.transforms import project_fields, stamp, unnest_pages
from batchflow.plans.catalog import MAX_ROWS, gate_report, keep_valid, type_records, validate_days
from batchflow.sources.api import read_pages

PAGE_KEYS = ["run_date", "page_offset"]


class IngestError(RuntimeError):
    pass


def is_2xx(status) -> F.Column:
    status = F.col(status) if isinstance(status, str) else status
    return status.between(200, 299)


def page_verdicts(attempts: DataFrame) -> DataFrame:
    """Of every page's latest attempt: its keys, ``response_id``, ``good`` and the number of its products.

    Bodies are judged as they are read; only these few columns are compared.
    """
    judged = attempts.select(
        *PAGE_KEYS, "fetched_at", "response_id", _item_count("body").alias("products"),
        (is_2xx("http_status") & F.coalesce(is_json_object("body"), F.lit(False))).alias("good"))
    return dedupe_by_key(judged, PAGE_KEYS, [F.col("fetched_at").desc(), F.col("response_id").desc()])


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """One row per page: its latest attempt, with a ``good`` flag."""
    return attempts.join(page_verdicts(attempts).select("response_id", "good"), "response_id").select(*attempts.columns, "good")


def run_outcomes(attempts: DataFrame) -> DataFrame:
    """``run_date, run_ok``: a run succeeds when every page's latest attempt is good."""
    return page_verdicts(attempts).groupBy("run_date").agg(F.bool_and("good").alias("run_ok"))


def _item_count(body) -> F.Column:
    arr = F.from_json(body, "products array<string>")["products"]
    return F.when(arr.isNotNull(), F.size(arr)).otherwise(F.lit(0))


def unnest_good_pages(attempts: DataFrame) -> DataFrame:
    """One row per product of every good page: ``run_date, page_offset, pos`` and the 12 fields as text."""
    pages = latest_attempts(attempts).where("good")
    return unnest_pages(pages, "body", "products", API_PRODUCT_SCHEMA, keep=PAGE_KEYS, exact=True)


def ingest_records(attempts: DataFrame, source: str = "catalog-api", extra: Sequence[str] = ()) -> DataFrame:
    """Raw-zone records of every successful run, stamped with the run date.

    ``seq`` is the 0-based position in (page_offset, array position) order
    within the run.  It is computed without ordering a whole run in one
    task: each page's start is the running sum of earlier pages' sizes (one
    row per page), joined to the page's body.  ``extra`` names product fields
    to keep as text beside the usual ones.
    """
    run = Window.partitionBy("run_date")
    before = run.orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)
    pages = page_verdicts(attempts).withColumns({
        "_run_ok": F.bool_and("good").over(run),
        "_start": F.coalesce(F.sum("products").over(before), F.lit(0))}).where("_run_ok").select("response_id", "_start")
    more = [T.StructField(c, T.StringType()) for c in extra]
    items = unnest_pages(attempts.join(pages, "response_id"), "body", "products",
                         T.StructType(API_PRODUCT_SCHEMA.fields + more), keep=["run_date", "_start"], exact=True)
    records = stamp(items, dt=F.col("run_date"), seq=F.col("_start") + F.col("pos"), created_at=F.col("run_date"), source=source)
    return project_fields(records, T.StructType([
        T.StructField("dt", T.StringType()), T.StructField("seq", T.LongType()), *RAW_SCHEMA.fields, *more]))


def trace_products(attempts: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """What became of every product of every good page: ``run_date, page_offset, pos, id, fate``.

    The fate is the first that applies: ``run_failed``, ``duplicate`` (not the
    first record of its id in the run), the reason for which cleaning drops
    it, ``held_back`` by a failed check of its run, or ``loaded``.
    """
    items = stamp(unnest_good_pages(attempts), dt=F.col("run_date"), created_at=None, source=None)
    typed = type_records(items).withColumn("_place", F.struct("page_offset", "pos"))
    marked = mark_first(typed, ["run_date", "id"], ["page_offset", "pos"], "_place")
    kept = keep_valid(marked.where("is_first"))
    verdicts = gate_report(validate_days(kept, max_rows)).select(F.col("dt").alias("run_date"), "passed")
    # One row per run date on either side: small by the calendar.
    found = marked.join(F.broadcast(run_outcomes(attempts)), "run_date").join(F.broadcast(verdicts), "run_date", "left")
    price, stock = F.col("price"), F.col("stock")
    fate = (F.when(~F.col("run_ok"), "run_failed").when(~F.col("is_first"), "duplicate")
            .when(price.isNull(), "null_price").when(price < 0, "negative_price")
            .when(stock.isNull(), "null_stock").when(stock < 0, "negative_stock")
            .when(~F.col("passed"), "held_back").otherwise("loaded"))
    return found.select("run_date", "page_offset", F.col("pos").cast("int").alias("pos"), "id", fate.alias("fate"))


def fetch_run(spark: SparkSession, url_template: str, ds: str, path: str, offsets: Sequence[int] | None = None,
              total: int | None = None, page_size: int = 100, timeout: float = 30) -> DataFrame:
    """Requests the pages of one run, each once, and keeps them under ``path`` as attempts.

    ``url_template`` may hold ``{run_date}`` beside ``{limit}`` and ``{skip}``.
    Raises ``IngestError`` if a request fails; ``path`` then holds nothing to read.
    """
    url = url_template.replace("{run_date}", ds)
    try:
        read_pages(spark, url, page_size, total, offsets, timeout).write.parquet(path)
    except PySparkException as error:  # a failed request fails the job
        raise IngestError(f"run {ds}: a page could not be fetched") from error
    return spark.read.parquet(path).select(
        F.lit(ds).alias("run_date"), "page_offset", F.lit(200).alias("http_status"), F.lit(0).alias("fetched_at"),
        F.col("page_offset").alias("response_id"), "body")


def fetch_health(attempts: DataFrame) -> DataFrame:
    """Per run: attempts, retries, errors, empty pages, products and whether it can succeed."""
    per_page = attempts.groupBy(*PAGE_KEYS).agg(F.count(F.lit(1)).alias("_tries"))
    tries = per_page.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("_tries") > 1).alias("retried_pages"))
    totals = attempts.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~is_2xx("http_status")).alias("failed_attempts"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    latest = page_verdicts(attempts).withColumn("_n", F.when(F.col("good"), F.col("products")))
    pages = latest.groupBy("run_date").agg(
        F.count_if(~F.col("good")).alias("bad_pages"),
        F.count_if(F.col("good") & (F.col("_n") == 0)).alias("empty_pages"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("products"))
    out = totals.join(tries, "run_date").join(pages, "run_date")
    return out.select(
        "run_date", F.col("attempts").cast("bigint"), F.col("pages").cast("bigint"),
        F.col("failed_attempts").cast("bigint"), F.col("retried_pages").cast("bigint"),
        F.col("bad_pages").cast("bigint"), F.col("empty_pages").cast("bigint"),
        F.col("products").cast("bigint"), "first_fetch", "last_fetch",
        (F.col("bad_pages") == 0).alias("run_ok"))


def field_drift(attempts: DataFrame) -> DataFrame:
    """Per run and top-level product key: products holding it and their share."""
    pages = latest_attempts(attempts).where("good")
    items = pages.select("run_date", F.explode(
        F.from_json("body", "products array<map<string,string>>")["products"]).alias("_m"))
    totals = items.groupBy("run_date").agg(F.count(F.lit(1)).alias("_all"))
    keys = items.select("run_date", F.explode(F.map_keys("_m")).alias("field"))
    counts = keys.groupBy("run_date", "field").agg(F.count(F.lit(1)).alias("products"))
    return counts.join(totals, "run_date").select(
        "run_date", "field", F.col("products").cast("bigint"),
        (F.col("products") / F.col("_all")).cast("double").alias("share"))


def catalog_coverage(attempts: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Ids of the latest successful run vs. the warehouse's ids: both, api_only, catalog_only."""
    best = run_outcomes(attempts).where("run_ok").agg(F.max("run_date").alias("d")).first()["d"]
    if best is None:
        return warehouse.sparkSession.createDataFrame([], "id bigint, status string, run_date string")
    api = ingest_records(attempts.where(F.col("run_date") == best)).select(
        to_bigint("id").alias("id")).where("id is not null").distinct().withColumn("_a", F.lit(True))
    cat = warehouse.select("id").where("id is not null").distinct().withColumn("_c", F.lit(True))
    both = api.join(cat, "id", "full")
    status = (F.when(F.col("_a") & F.col("_c"), "both").when(F.col("_a"), "api_only")
              .otherwise("catalog_only"))
    return both.select("id", status.alias("status"), F.lit(best).alias("run_date"))

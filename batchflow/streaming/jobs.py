"""Streaming jobs built on ``CleanStream`` and on Spark's watermarked aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.functions.casts import to_iso_date
from batchflow.functions.json import is_json_object
from batchflow.functions.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from batchflow.operators.dedupe import dedupe_by_key
from batchflow.operators.quality import REPORT_SCHEMA, search
from batchflow.plans.catalog import CATEGORY_PATTERN, MAX_ROWS, PRICE_LIMIT
from batchflow.streaming.clean import run_batches
from batchflow.streaming.pieces import Pieces
from batchflow.workspace import path_exists


# -- current catalog kept up to date from the stream -------------------------------

class UpsertCurrent:
    """Merges each batch's clean rows into a current-state table keyed by id.

    A row replaces the stored one only when its dt is greater than or equal
    to the stored dt, so late data for an older date never wins.  The table
    lies in ``buckets`` by a hash of the id, each one piece of ``Pieces``: a
    batch rewrites the buckets of its own ids and leaves the others alone.
    """

    def __init__(self, root: str, buckets: int = 64):
        self.buckets = buckets
        self.table = Pieces(root, T.StructType([*CLEAN_SCHEMA.fields, T.StructField("bucket", T.IntegerType())]), "bucket")

    def __call__(self, clean: DataFrame, batch_id: int) -> None:
        spark = clean.sparkSession
        current = self.table.current(spark, before=batch_id)
        incoming = clean.where(F.col("id").isNotNull()).withColumn(
            "bucket", F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int"))
        touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
        merged = incoming.withColumn("_rank", F.lit(1)).unionByName(
            self.table.read(spark, current, touched).withColumn("_rank", F.lit(0)))
        newest = dedupe_by_key(merged, ["id"], [F.col("dt").desc(), F.col("_rank").desc()])
        self.table.write(newest, batch_id, current, replaced=touched)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark, self.table.current(spark)).select(*CLEAN_COLUMNS)


# -- incremental check counts ---------------------------------------------------------

PARTIAL_SCHEMA = ("dt string, rows bigint, missing_id bigint, missing_price bigint, bad_price bigint, "
                  "missing_category bigint, bad_category bigint, batch_id bigint")
ID_COUNT_SCHEMA = "dt string, id bigint, n bigint, batch_id bigint"


class CheckCounts:
    """Keeps the five catalog checks per date from additive per-batch counts.

    Row, missing and range counts add up across batches; uniqueness adds up
    per (dt, id) count.  Each batch writes its own partial counts, so replays
    overwrite rather than double them.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, clean: DataFrame, batch_id: int) -> None:
        price, cat = F.col("price"), F.col("category")
        part = clean.groupBy("dt").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("id").isNull()).alias("missing_id"),
            F.count_if(price.isNull() | F.isnan(price)).alias("missing_price"),
            F.count_if(~(price.isNull() | F.isnan(price)) & ~price.between(0, PRICE_LIMIT)).alias("bad_price"),
            F.count_if(cat.isNull()).alias("missing_category"),
            F.count_if(cat.isNotNull() & ~search(cat, CATEGORY_PATTERN)).alias("bad_category"))
        part.write.mode("overwrite").parquet(f"{self.root}/partials/batch_id={batch_id}")
        ids = clean.where(F.col("id").isNotNull()).groupBy("dt", "id").agg(F.count(F.lit(1)).alias("n"))
        ids.write.mode("overwrite").parquet(f"{self.root}/ids/batch_id={batch_id}")

    def result(self, spark: SparkSession, max_rows: int = MAX_ROWS) -> DataFrame:
        if not path_exists(spark, f"{self.root}/partials/batch_id=*"):
            return spark.createDataFrame([], T.StructType([T.StructField("dt", T.StringType())] + REPORT_SCHEMA.fields))
        parts = spark.read.schema(PARTIAL_SCHEMA).option("basePath", f"{self.root}/partials").parquet(
            f"{self.root}/partials/batch_id=*")
        tot = parts.groupBy("dt").agg(*[F.sum(c).cast("bigint").alias(c) for c in
                                        ["rows", "missing_id", "missing_price", "bad_price",
                                         "missing_category", "bad_category"]])
        ids = spark.read.schema(ID_COUNT_SCHEMA).option("basePath", f"{self.root}/ids").parquet(
            f"{self.root}/ids/batch_id=*")
        dup = ids.groupBy("dt", "id").agg(F.sum("n").alias("n")).groupBy("dt").agg(
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("dup"))
        j = tot.join(dup, "dt", "left").withColumn("dup", F.coalesce("dup", F.lit(0).cast("bigint")))
        n = F.col("rows")
        null = F.lit(None).cast("bigint")

        def row(name, column, miss, unexp, ok):
            return F.struct(F.lit(name).alias("check_name"), F.lit(column).cast("string").alias("column_name"),
                            n.alias("element_count"), miss.alias("missing_count"),
                            unexp.alias("unexpected_count"), ok.alias("success"))
        rows = [row("not_null", "id", F.col("missing_id"), F.col("missing_id"), F.col("missing_id") == 0),
                row("unique", "id", F.col("missing_id"), F.col("dup"), F.col("dup") == 0),
                row("row_count", None, null, null, n.between(1, max_rows)),
                row("between", "price", F.col("missing_price"), F.col("bad_price"), F.col("bad_price") == 0),
                row("regex", "category", F.col("missing_category"), F.col("bad_category"),
                    F.col("bad_category") == 0)]
        return j.select("dt", F.inline(F.array(*rows)))


# -- watermarked counts per event day -----------------------------------------------

def event_counts(lines: DataFrame) -> DataFrame:
    """``object_key, event_day, category, accepted, landed``: records per landed object, and when its first such line landed.

    Records are JSON-object lines with a valid created_at (NULL category -> misc); other lines have no event_day.
    """
    day = F.when(is_json_object("line"), to_iso_date(F.from_json("line", "created_at string")["created_at"]))
    category = F.coalesce(F.from_json("line", "category string")["category"], F.lit("misc"))
    return lines.groupBy("object_key", day.alias("event_day"), category.alias("category")).agg(
        F.count(F.lit(1)).alias("accepted"), F.min("landed_at").alias("landed"))


class WatermarkedCounts:
    """Counts records per event day and category, dropping records older than the watermark.

    Before each landed object the watermark is the greatest event time of all
    earlier objects minus ``delay_days``; records with an earlier event time
    are dropped, exactly and deterministically.  A micro-batch may hold any
    number of whole objects, so a long backlog takes few batches.  Spark's own
    ``withWatermark`` only promises that such rows *may* be dropped (it
    still aggregates them while their group's state is alive), so the
    watermark is kept here as the one value of state: each batch records
    the running maximum event day under ``state/batch_id=<n>`` and its
    accepted counts under ``counts/batch_id=<n>``.  Replays rewrite both.
    """

    def __init__(self, root: str, delay_days: int = 1):
        self.root = root.rstrip("/")
        self.delay_days = delay_days
        self._max: dict = {}  # the running maximum this process wrote last

    def _previous_max(self, spark, batch_id: int):
        if not path_exists(spark, f"{self.root}/state/batch_id=*"):
            return None
        st = spark.read.schema("max_day date, batch_id bigint").option("basePath", f"{self.root}/state").parquet(
            f"{self.root}/state/batch_id=*").where(F.col("batch_id") < batch_id)
        row = st.orderBy(F.col("batch_id").desc()).limit(1).collect()
        return row[0]["max_day"] if row else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = self._max.get(batch_id - 1) if batch_id - 1 in self._max else self._previous_max(spark, batch_id)
        counts = event_counts(batch).persist()
        try:
            objects = counts.groupBy("object_key").agg(F.min("landed").alias("landed"), F.max("event_day").alias("max_day"))
            earlier = Window.orderBy("landed", "object_key").rowsBetween(Window.unboundedPreceding, -1)
            seen = objects.select("object_key", F.greatest(F.max("max_day").over(earlier), F.lit(prev).cast("date")).alias("seen"))
            kept = counts.join(seen, "object_key").where(F.col("event_day").isNotNull() & (
                F.col("seen").isNull() | (F.col("event_day") >= F.date_sub("seen", self.delay_days))))
            kept.groupBy("event_day", "category").agg(F.sum("accepted").alias("accepted")).write.mode("overwrite").parquet(
                f"{self.root}/counts/batch_id={batch_id}")
            cur = counts.agg(F.max("event_day")).first()[0]
        finally:
            counts.unpersist()
        new = max([d for d in (prev, cur) if d is not None], default=None)
        spark.createDataFrame([(new,)], "max_day date").write.mode("overwrite").parquet(
            f"{self.root}/state/batch_id={batch_id}")
        self._max = {batch_id: new}

    def result(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, f"{self.root}/counts/batch_id=*"):
            return spark.createDataFrame([], "event_day date, category string, accepted bigint")
        df = spark.read.schema("event_day date, category string, accepted bigint, batch_id bigint").option(
            "basePath", f"{self.root}/counts").parquet(f"{self.root}/counts/batch_id=*")
        return df.groupBy("event_day", "category").agg(F.sum("accepted").cast("bigint").alias("accepted"))


def category_counts_watermarked(lines: DataFrame, root: str, checkpoint: str, delay_days: int = 1) -> WatermarkedCounts:
    """Runs ``WatermarkedCounts`` over a stream of raw lines until no input is left."""
    sink = WatermarkedCounts(root, delay_days)
    run_batches(lines, sink, checkpoint)
    return sink

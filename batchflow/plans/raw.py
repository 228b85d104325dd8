"""Profiles of the raw zone: duplicates, hot keys, cast failures, type drift, lateness.

Input is the raw zone as lines: ``line_id, dt, object_key, line_no,
landed_at, line``.  Records are the non-blank lines; a line that is not a
JSON object is a record whose fields are all NULL.  Per-key work is done with
partial aggregation, so a key holding a large share of the lines (the
promoted product) ships one row per map task instead of all of its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchflow.functions.casts import to_bigint, to_double, to_iso_date
from batchflow.functions.json import is_blank, is_json_object
from batchflow.functions.schemas import RAW_FIELDS
from batchflow.operators.dedupe import first_per_key, mark_first
from batchflow.operators.quality import (Check, between, matches, not_null, row_count, unique, validate)
from batchflow.plans.catalog import (ARRIVAL_ORDER, CATEGORY_PATTERN, MAX_ROWS, PRICE_LIMIT, days_late, keep_valid,
                                     line_records, type_records)

LINE_KEYS = ("line_id", "dt", *ARRIVAL_ORDER)


def records_with_id(lines: DataFrame) -> DataFrame:
    """Records with the cast id (NULL when absent or not castable)."""
    rec = line_records(lines, keep=LINE_KEYS)
    return rec.withColumn("id", to_bigint("id"))


def first_arrivals(lines: DataFrame) -> DataFrame:
    """Per (dt, id): the line_id of its first record in arrival order, and its record count."""
    rec = records_with_id(lines).select("dt", "id", "line_id", *ARRIVAL_ORDER)
    out = first_per_key(rec, ["dt", "id"], ARRIVAL_ORDER, "line_id", value_alias="first_line_id")
    return out.select("dt", "id", "first_line_id", F.col("copies").cast("bigint"))


def top_repeated_ids(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per dt, the ``k`` ids with the most records (ties: smaller id)."""
    counts = records_with_id(lines).where("id is not null").groupBy("dt", "id").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"))
    w = Window.partitionBy("dt").orderBy(F.col("records").desc(), F.col("id"))
    ranked = counts.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= k)
    return ranked.select("dt", F.col("rank_no").cast("int"), "id", "records")


def conflicting_duplicates(lines: DataFrame) -> DataFrame:
    """Ids sent more than once on a date with differing content, and their version count."""
    raw = line_records(lines, keep=LINE_KEYS)
    rec = raw.withColumn("id_cast", to_bigint("id")).where("id_cast is not null")
    version = F.struct(*[F.col(f) for f in RAW_FIELDS])
    out = rec.groupBy("dt", F.col("id_cast").alias("id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_distinct(version).cast("bigint").alias("versions"),
        F.min_by("line_id", F.struct(*ARRIVAL_ORDER)).alias("first_line_id"))
    return out.where("versions >= 2").select("dt", "id", "records", "versions", "first_line_id")


def approx_distinct_ids(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ids per dt (fixed memory per date)."""
    rec = records_with_id(lines).where("id is not null")
    return rec.groupBy("dt").agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("approx_ids"))


def new_products(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Ids whose least raw date is their first sighting, absent from the warehouse."""
    # The least date as DATE (fixed width) keeps the per-id minimum a hash aggregation.
    first = records_with_id(lines).where("id is not null").groupBy("id").agg(
        F.date_format(F.min(F.to_date("dt")), "yyyy-MM-dd").alias("first_dt"))
    known = warehouse.select("id").where("id is not null").distinct()
    return first.join(known, "id", "left_anti").select("id", "first_dt")


def raw_checks(lines: DataFrame, check: Check, max_rows: int = MAX_ROWS) -> DataFrame:
    """One catalog check per raw date, on raw records (ids cast; price read as a double)."""
    rec = line_records(lines, keep=("dt",)).select(
        "dt", to_bigint("id").alias("id"), to_double("price").alias("price"), "category")
    report = validate(rec, [check], by=["dt"])
    if check.kind == "row_count":
        return report.select("dt", "element_count", "success")
    return report.select("dt", "element_count", "missing_count", "unexpected_count", "success")


RAW_CHECKS = {
    "not_null": not_null("id"),
    "unique": unique("id"),
    "row_count": row_count(1, MAX_ROWS),
    "between": between("price", 0, PRICE_LIMIT),
    "regex": matches("category", CATEGORY_PATTERN),
}

# Typed fields of a raw record and the clean type each must convert to.
TYPED_FIELDS = [("id", "bigint"), ("stock", "bigint"), ("price", "double"), ("rating", "double"),
                ("weight", "double"), ("width", "double"), ("height", "double"), ("depth", "double"),
                ("created_at", "date")]
_CAST = {"bigint": to_bigint, "double": to_double, "date": to_iso_date}


def cast_failures(lines: DataFrame) -> DataFrame:
    """Per dt and typed field: values present, and present values the clean casts turn to NULL."""
    objects = lines.where(is_json_object("line"))
    rec = line_records(objects, keep=("dt",))
    for f in ("width", "height", "depth"):
        rec = rec.withColumn(f, F.col("dimensions")[f])
    aggs = []
    for name, typ in TYPED_FIELDS:
        c = F.col(name)
        aggs.append(F.count(c).alias(f"p_{name}"))
        aggs.append(F.count_if(c.isNotNull() & _CAST[typ](c).isNull()).alias(f"f_{name}"))
    summary = rec.groupBy("dt").agg(*aggs)
    rows = [F.struct(F.lit(n).alias("field"), F.col(f"p_{n}").cast("bigint").alias("present_count"),
                     F.col(f"f_{n}").cast("bigint").alias("failed_count")) for n, _ in TYPED_FIELDS]
    return summary.select("dt", F.inline(F.array(*rows)))


def _kind(schema_text) -> F.Column:
    return (F.when(schema_text == "VOID", "null")
            .when(schema_text.isin("STRING"), "string")
            .when(schema_text == "BOOLEAN", "boolean")
            .when(schema_text.startswith("ARRAY"), "array")
            .when(schema_text.startswith("OBJECT"), "object")
            .otherwise("number"))


def value_type_drift(lines: DataFrame) -> DataFrame:
    """Per dt, field and JSON kind: records holding such a value ('absent' for missing expected keys)."""
    objects = lines.where(is_json_object("line")).select("dt", F.from_json("line", "map<string,variant>").alias("_v"))
    fields = objects.select("dt", F.map_keys("_v").alias("_keys"), F.posexplode(F.map_entries("_v")).alias("_at", "_e"))
    # Of a repeated key the last value counts, as when the record is parsed.
    last = ~F.array_contains(F.slice("_keys", F.col("_at") + 2, F.size("_keys")), F.col("_e.key"))
    pairs = fields.where(last).select("dt", F.col("_e.key").alias("field"), F.schema_of_variant("_e.value").alias("s"))
    seen = pairs.groupBy("dt", "field", _kind(F.col("s")).alias("kind")).agg(
        F.count(F.lit(1)).alias("records"))
    totals = objects.groupBy("dt").agg(F.count(F.lit(1)).alias("_n"))
    have = pairs.where(F.col("field").isin(RAW_FIELDS)).groupBy("dt", "field").agg(
        F.count(F.lit(1)).alias("_have"))
    expected = totals.select("dt", "_n", F.explode(F.array(*[F.lit(f) for f in RAW_FIELDS])).alias("field"))
    absent = (expected.join(have, ["dt", "field"], "left")
              .select("dt", "field", F.lit("absent").alias("kind"),
                      (F.col("_n") - F.coalesce(F.col("_have"), F.lit(0))).alias("records"))
              .where("records > 0"))
    return seen.unionByName(absent).select("dt", "field", "kind", F.col("records").cast("bigint"))


def late_lines(lines: DataFrame) -> DataFrame:
    """Per dt: records dated before dt, lines landed after dt, and the greatest delay in days."""
    objects = is_json_object("line")
    day = F.to_date("dt")
    rec = lines.select(
        "dt", objects.alias("_obj"),
        F.when(objects, F.from_json("line", "created_at string")["created_at"]).alias("_created"),
        days_late().alias("_delay"))
    return rec.groupBy("dt").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("_obj") & (to_iso_date("_created") < day)).cast("bigint").alias("late_records"),
        F.count_if(F.col("_delay") > 0).cast("bigint").alias("late_landed"),
        F.greatest(F.coalesce(F.max("_delay"), F.lit(0)), F.lit(0)).cast("int").alias("max_delay_days"))


def clean_funnel(lines: DataFrame) -> DataFrame:
    """Per dt: lines through each cleaning stage, and how many kept rows got defaults."""
    flags = lines.select("dt", is_blank("line").alias("_blank"), is_json_object("line").alias("_obj"))
    counts = flags.groupBy("dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_blank").alias("blank_lines"),
        F.count_if(~F.col("_blank") & ~F.col("_obj")).alias("malformed_lines"))
    rec = records_with_id(lines)
    groups = rec.groupBy("dt").agg(
        (F.count_distinct("id") + F.max(F.col("id").isNull().cast("int"))).alias("id_groups"))
    typed = type_records(line_records(lines, keep=(*LINE_KEYS,)).withColumns({
        "_brand_null": F.col("brand").isNull(), "_cat_null": F.col("category").isNull()}))
    from batchflow.operators.dedupe import dedupe_by_key
    kept = keep_valid(dedupe_by_key(typed, ["dt", "id"], ARRIVAL_ORDER))
    kept_counts = kept.groupBy("dt").agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.count_if("_brand_null").alias("unknown_brand"),
        F.count_if("_cat_null").alias("misc_category"))
    out = counts.join(groups, "dt", "left").join(kept_counts, "dt", "left")
    cols = ["lines", "blank_lines", "malformed_lines", "id_groups", "kept_rows", "unknown_brand", "misc_category"]
    return out.select("dt", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def rejections(lines: DataFrame) -> DataFrame:
    """Every line that yields no clean row, with the first reason it was dropped.

    Duplicate detection joins each record to its group's first arrival;
    ``mark_first`` spreads the hot id over all tasks.
    """
    flags = lines.select(*LINE_KEYS, "line", is_blank("line").alias("_blank"),
                         is_json_object("line").alias("_obj"))
    gone = flags.where("_blank or not _obj").select(
        "line_id", "dt", F.lit(None).cast("bigint").alias("id"),
        F.when(F.col("_blank"), "blank").otherwise("malformed").alias("reason"))
    # Malformed lines are records with a NULL id: they take part in the
    # NULL-id group's first arrival, then report their own reason.
    rec = type_records(line_records(lines.withColumn("_obj", is_json_object("line")),
                                    keep=(*LINE_KEYS, "_obj")))
    marked = mark_first(rec.select(*LINE_KEYS, "_obj", "id", "price", "stock"), ["dt", "id"],
                        ARRIVAL_ORDER, "line_id").where("_obj")
    price, stock = F.col("price"), F.col("stock")
    reason = (F.when(~F.col("is_first"), "duplicate")
              .when(price.isNull(), "null_price").when(price < 0, "negative_price")
              .when(stock.isNull(), "null_stock").when(stock < 0, "negative_stock"))
    dropped = marked.select("line_id", "dt", "id", reason.alias("reason")).where("reason is not null")
    return gone.unionByName(dropped)

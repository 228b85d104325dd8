"""Analyses of the warehouse's daily snapshots.

The warehouse holds one snapshot per loaded date.  A product's *state* on a
date is its row for (dt, id), non-null ids only; where distinct rows share
(dt, id) (a doubled or conflicting load), the one with the greatest price,
then greatest stock, then smallest title stands for it.  Per-product
histories are windows partitioned by id, whose partitions are as long as the
number of dates, never as large as a date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchflow.functions.schemas import CLEAN_COLUMNS

def state_order():
    """Order that picks one state among distinct rows sharing (dt, id).

    Greatest price, then greatest stock, then smallest title; the remaining
    columns only make the choice deterministic.
    """
    return [F.col("price").desc(), F.col("stock").desc(), F.col("title").asc(),
            F.col("rating").desc(), F.col("category"), F.col("brand"), F.col("created_at"),
            F.col("weight"), F.col("width"), F.col("height"), F.col("depth"), F.col("tags"),
            F.col("warrantyInformation"), F.col("shippingInformation"), F.col("source"),
            F.col("is_price_reasonable")]


def daily_state(warehouse: DataFrame) -> DataFrame:
    """One row per (dt, id): the product's state on that date (all 18 columns)."""
    rows = warehouse.where(F.col("id").isNotNull())
    w = Window.partitionBy("dt", "id").orderBy(*state_order())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_snapshot(warehouse: DataFrame) -> DataFrame:
    """The current catalog: per non-null id, its state on its greatest dt."""
    rows = warehouse.where(F.col("id").isNotNull())
    w = Window.partitionBy("id").orderBy(F.col("dt").desc(), *state_order())
    out = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return out.select(*CLEAN_COLUMNS)


def _valid_price(c="price"):
    return F.when(~F.isnan(F.col(c)), F.col(c))


def category_daily_summary(warehouse: DataFrame) -> DataFrame:
    rows = warehouse.distinct()
    price = _valid_price()
    return rows.groupBy("dt", "category").agg(
        F.count_distinct("id").cast("bigint").alias("products"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.avg(price).alias("avg_price"), F.min(price).alias("min_price"), F.max(price).alias("max_price"),
        F.avg("rating").alias("avg_rating"),
        F.sum("stock").cast("bigint").alias("total_stock"),
        F.count_if(F.col("stock") == 0).cast("bigint").alias("out_of_stock"))


def category_brand_rollup(warehouse: DataFrame) -> DataFrame:
    rows = warehouse.distinct()
    agg = rows.rollup("dt", "category", "brand").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.avg(_valid_price()).alias("avg_price"),
        F.sum("stock").cast("bigint").alias("total_stock"))
    level = F.when(F.col("_g") == 0, "brand").when(F.col("_g") == 1, "category").when(F.col("_g") == 3, "date")
    return agg.where(F.col("_g") < 7).select(
        "dt", level.alias("grouping_level"), "category", "brand", "row_count", "avg_price", "total_stock")


def top_rated_per_category(warehouse: DataFrame, k: int = 5) -> DataFrame:
    state = daily_state(warehouse).where(F.col("rating").isNotNull())
    w = Window.partitionBy("dt", "category").orderBy(F.col("rating").desc(), F.col("id"))
    ranked = state.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= k)
    return ranked.select("dt", "category", F.col("rank_no").cast("int"), "id", "title", "rating")


def price_histogram(rows: DataFrame, by=("dt", "category")) -> DataFrame:
    """Per group and distinct price: its row count, the rows priced lower, and the group size.

    Works on distinct prices, not rows: a large category is reduced map-side
    to one row per price before any ordering happens.
    """
    by = list(by)
    hist = rows.groupBy(*by, "price").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by).orderBy("price")
    return hist.withColumns({
        "_below": F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_n": F.sum("_c").over(Window.partitionBy(*by))})


def price_rank_within_category(warehouse: DataFrame) -> DataFrame:
    """Percent rank of each state's price within its (dt, category): (r - 1) / (n - 1), 0 when alone."""
    state = daily_state(warehouse).where(~F.isnan("price"))
    hist = price_histogram(state)
    rank = F.when(F.col("_n") > 1, F.col("_below") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    ranks = hist.select("dt", "category", "price", rank.cast("double").alias("price_rank"))
    return state.join(ranks, ["dt", "category", "price"]).select("dt", "id", "category", "price", "price_rank")


def _day(c="dt"):
    return F.to_date(F.col(c))


def out_of_stock_streaks(warehouse: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days with a zero-stock state (gaps and islands)."""
    zero = daily_state(warehouse).where(F.col("stock") == 0).select("id", _day().alias("day"))
    w = Window.partitionBy("id").orderBy("day")
    island = zero.withColumn("_grp", F.date_sub(F.col("day"), F.row_number().over(w)))
    out = island.groupBy("id", "_grp").agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"))
    return out.select("id", "start_day", "end_day",
                      (F.datediff("end_day", "start_day") + 1).cast("int").alias("days"))


def stock_depletion_by_category(warehouse: DataFrame) -> DataFrame:
    """Units sold per date and category, from decreases against the previous calendar day."""
    state = daily_state(warehouse).select("id", "dt", "category", "stock", _day().alias("day"))
    w = Window.partitionBy("id").orderBy("day")
    prev = state.withColumns({"_pday": F.lag("day").over(w), "_pstock": F.lag("stock").over(w)})
    pairs = prev.where(F.col("_pday") == F.date_sub(F.col("day"), 1))
    dep = F.greatest(F.col("_pstock") - F.col("stock"), F.lit(0))
    return pairs.groupBy("dt", "category").agg(
        F.sum(dep).cast("bigint").alias("units_depleted"), F.count(F.lit(1)).cast("bigint").alias("products"))


def product_lifetime(warehouse: DataFrame) -> DataFrame:
    # Dates as DATE (fixed width) keep min/max in a hash aggregation.
    rows = warehouse.where(F.col("id").isNotNull()).select("id", F.to_date("dt").alias("day")).distinct()
    out = rows.groupBy("id").agg(F.min("day").alias("_f"), F.max("day").alias("_l"),
                                 F.count(F.lit(1)).alias("days_present"))
    first, last = F.col("_f"), F.col("_l")
    return out.select("id", first.alias("first_day"), last.alias("last_day"),
                      F.col("days_present").cast("int"),
                      (F.datediff(last, first) + 1 - F.col("days_present")).cast("int").alias("days_absent"))


def price_change_events(warehouse: DataFrame) -> DataFrame:
    state = daily_state(warehouse).select("id", "dt", "price")
    w = Window.partitionBy("id").orderBy("dt")
    prev = state.withColumns({"prev_dt": F.lag("dt").over(w), "old_price": F.lag("price").over(w)})
    # Spark compares NaN equal to NaN, so a change to or from NaN counts.
    changed = prev.where(F.col("prev_dt").isNotNull() & ~F.col("price").eqNullSafe(F.col("old_price")))
    old, new = F.col("old_price"), F.col("price")
    pct = F.when((old != 0) & ~F.isnan(old) & ~F.isnan(new), (new - old) / old * 100)
    return changed.select("id", "dt", "prev_dt", "old_price", new.alias("new_price"),
                          pct.cast("double").alias("pct_change"))


VERSION_COLUMNS = ["title", "category", "brand", "price"]


def scd2_history(warehouse: DataFrame) -> DataFrame:
    """Type-2 versions per product: a new version whenever title, category, brand or price changes."""
    state = daily_state(warehouse).select("id", "dt", *VERSION_COLUMNS)
    w = Window.partitionBy("id").orderBy("dt")
    same = F.lit(True)
    for c in VERSION_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = state.withColumn("_new", F.when(F.lag("dt").over(w).isNull() | ~same, 1).otherwise(0))
    versions = starts.withColumn("version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    firsts = versions.where("_new = 1")
    wv = Window.partitionBy("id").orderBy("version")
    valid_from = F.to_date("dt")
    out = firsts.select("id", F.col("version").cast("int"), valid_from.alias("valid_from"), *VERSION_COLUMNS)
    out = out.withColumn("valid_to", F.lead("valid_from").over(wv))
    return out.select("id", "version", "valid_from", "valid_to", *VERSION_COLUMNS,
                      F.col("valid_to").isNull().alias("is_current"))


DIFF_COLUMNS = ["brand", "category", "price", "rating", "stock", "title"]


def daily_catalog_diff(warehouse: DataFrame) -> DataFrame:
    """Per consecutive pair of warehouse dates: ids added, removed or changed, and the changed columns.

    Each state is emitted twice, as the current state of its date and as the
    previous state of the next date present; one grouping on (dt, id) then
    pairs them, instead of a full outer join of two shuffled sides.
    """
    state = daily_state(warehouse).select("id", "dt", F.struct(*DIFF_COLUMNS).alias("_s"))
    # One row per date: the step to the previous date present.  Its size is
    # the number of dates, so it is broadcast.
    dates = warehouse.select("dt").distinct()
    steps = dates.select("dt", F.lag("dt").over(Window.orderBy("dt")).alias("prev_dt"))
    nxt = steps.where("prev_dt is not null").select(F.col("prev_dt").alias("dt"), F.col("dt").alias("_next"))
    cur = state.join(F.broadcast(steps.where("prev_dt is not null")), "dt").select(
        "dt", "id", "prev_dt", F.col("_s").alias("_c"), F.lit(None).alias("_p"))
    prev = state.join(F.broadcast(nxt), "dt").select(
        F.col("_next").alias("dt"), "id", F.col("dt").alias("prev_dt"), F.lit(None).alias("_c"), F.col("_s").alias("_p"))
    both = cur.unionByName(prev).groupBy("dt", "id", "prev_dt").agg(
        F.first("_c", ignorenulls=True).alias("_c"), F.first("_p", ignorenulls=True).alias("_p"))
    diffs = F.filter(F.array(*[F.when(~F.col("_c")[c].eqNullSafe(F.col("_p")[c]), F.lit(c)) for c in DIFF_COLUMNS]),
                     lambda x: x.isNotNull())
    change = (F.when(F.col("_c").isNull(), "removed").when(F.col("_p").isNull(), "added")
              .when(F.size(diffs) > 0, "changed"))
    empty = F.array().cast("array<string>")
    out = both.select("dt", "id", "prev_dt", change.alias("change"),
                      F.when(F.col("_c").isNotNull() & F.col("_p").isNotNull(), F.array_sort(diffs))
                      .otherwise(empty).alias("changed_columns"))
    return out.where("change is not null")


def tag_frequency_by_date(warehouse: DataFrame) -> DataFrame:
    rows = warehouse.where(F.col("id").isNotNull()).select("dt", "id", F.explode(F.array_distinct("tags")).alias("tag"))
    return rows.where("tag is not null").groupBy("dt", "tag").agg(
        F.count_distinct("id").cast("bigint").alias("products"))


def tag_cooccurrence(warehouse: DataFrame) -> DataFrame:
    """Products carrying each unordered pair of distinct tags, from each product's own tag list."""
    cur = current_snapshot(warehouse).select(
        "id", F.array_sort(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("t"))
    n = F.size("t")
    pairs = cur.where(n >= 2).select("id", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.transform(F.sequence(i + 1, n - 1),
                              lambda j: F.struct(F.element_at("t", i + 1).alias("tag_a"),
                                                 F.element_at("t", j + 1).alias("tag_b")))))).alias("p"))
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).cast("bigint").alias("products"))


def approx_top_tags(warehouse: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tags over all rows (occurrences, repeats counted).

    Counted with a distributed aggregation (partial counts map-side, memory
    bounded per task with spilling), which is exact and so within any error
    bound; only the top ``k`` reach the driver.
    """
    occ = warehouse.select(F.explode("tags").alias("tag")).where("tag is not null")
    counts = occ.groupBy("tag").agg(F.count(F.lit(1)).cast("bigint").alias("approx_count"))
    w = Window.orderBy(F.col("approx_count").desc(), F.col("tag"))
    top = counts.orderBy(F.col("approx_count").desc(), F.col("tag")).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "tag", "approx_count")


def approx_price_quantiles(warehouse: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile per dt and category with a GK sketch (rank error 1/accuracy)."""
    rows = warehouse.distinct().where(~F.isnan("price"))
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("dt", "category").agg(q.alias("_q"))
    return out.select("dt", "category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def nearest_rank(hist: DataFrame, q: float, by=("dt", "category"), alias: str = "q") -> DataFrame:
    """Per group: the smallest price p with at least a share ``q`` of the group's prices <= p."""
    hit = hist.where((F.col("_below") + F.col("_c")) >= F.ceil(F.col("_n") * F.lit(q)))
    return hit.groupBy(*by).agg(F.min("price").alias(alias))


def price_outliers_by_category(warehouse: DataFrame) -> DataFrame:
    """Rows outside 1.5 interquartile ranges of their (dt, category); nearest-rank quartiles."""
    rows = warehouse.distinct().where(F.col("id").isNotNull() & ~F.isnan("price"))
    hist = price_histogram(rows)
    quart = nearest_rank(hist, 0.25, alias="q1").join(nearest_rank(hist, 0.75, alias="q3"), ["dt", "category"])
    j = rows.join(quart, ["dt", "category"])
    iqr = F.col("q3") - F.col("q1")
    out = j.where((F.col("price") < F.col("q1") - 1.5 * iqr) | (F.col("price") > F.col("q3") + 1.5 * iqr))
    return out.select("dt", "id", "category", "price", "q1", "q3")

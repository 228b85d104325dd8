"""ABC classes: which few products earn most of the estimated revenue.

Products are ranked over all of them, without one task that sorts all: rows are
split into ranges of the ranking, each range is ranked for itself, and the
counts and sums of the ranges before it are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchflow.plans.warehouse import daily_state

#: Shares of revenue that better-ranked products may have earned for classes A and B.
A_SHARE, B_SHARE = 0.8, 0.95
#: Exact for sums, so that a rerun gives the same shares to the last digit.
MONEY = "decimal(38,2)"


def estimated_revenue(warehouse: DataFrame) -> DataFrame:
    """``id, revenue``: units by which the stock fell since the calendar day before, at the day's price."""
    state = daily_state(warehouse).select("id", F.to_date("dt").alias("day"), "price", "stock")
    w = Window.partitionBy("id").orderBy("day")
    sold = F.greatest(F.lag("stock").over(w) - F.col("stock"), F.lit(0))
    priced = (F.col("price") > 0) & (F.col("price") < float("inf"))  # NaN is greater than infinity
    earned = F.when((F.lag("day").over(w) == F.date_sub("day", 1)) & priced, sold * F.col("price"))
    return state.withColumn("_earned", earned).groupBy("id").agg(
        F.round(F.coalesce(F.sum("_earned"), F.lit(0.0)), 2).alias("revenue"))


def abc_classes(warehouse: DataFrame, ranges: int | None = None) -> DataFrame:
    """``id, revenue, rank_no, running_share, abc_class`` of every product, by revenue and then id.

    Class A goes to products before which less than 80 % was earned, B to those
    before which less than 95 % was.  Without any revenue all are C and have no share.
    ``ranges`` of the ranking are sorted apart, by default as many as a shuffle has partitions.
    """
    by = [F.desc("revenue"), F.col("id")]
    earned = estimated_revenue(warehouse)
    split = earned.repartitionByRange(ranges, *by) if ranges else earned.repartitionByRange(*by)
    # Kept on disk, so that a row stays in its range for both uses below.
    rows = split.withColumn("_range", F.spark_partition_id()).withColumn("_money", F.col("revenue").cast(MONEY)).checkpoint()
    sums = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_money").alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    every = Window.partitionBy()
    offsets = sums.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rank"),
                          F.coalesce(F.sum("_sum").over(before), F.lit(0)).cast(MONEY).alias("_before"),
                          F.sum("_sum").over(every).cast("double").alias("_total"))
    w = Window.partitionBy("_range").orderBy(F.desc("revenue"), "id")
    so_far = F.col("_before") + F.sum("_money").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ranked = rows.join(F.broadcast(offsets), "_range").withColumns({
        "rank_no": F.col("_rank") + F.row_number().over(w), "_so_far": so_far.cast(MONEY)})
    total = F.when(F.col("_total") > 0, F.col("_total"))
    better = (F.col("_so_far") - F.col("_money")).cast("double") / total
    return ranked.select("id", "revenue", "rank_no", (F.col("_so_far").cast("double") / total).alias("running_share"),
                         F.when(better < A_SHARE, "A").when(better < B_SHARE, "B").otherwise("C").alias("abc_class"))

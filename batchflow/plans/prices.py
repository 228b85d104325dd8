"""How long prices stand still, and how they move per category.

Both read a product's state per date (see ``plans.warehouse``).  Windows run
over one product's dates or one category's dates, so they stay as short as the
calendar; everything else is an aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchflow.plans.warehouse import daily_state


def stale_prices(warehouse: DataFrame, snapshots: int = 7) -> DataFrame:
    """Products whose last ``snapshots`` states or more all have the same price.

    ``category_stale`` and ``category_products`` tell how many products of the
    category are stale, and how many it has.
    """
    latest_first = Window.partitionBy("id").orderBy(F.col("dt").desc())
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = daily_state(warehouse).select("id", "dt", "category", "price")
    run = state.withColumn("_last", F.first("price").over(so_far)).withColumn(
        "_moved", F.max(~F.col("price").eqNullSafe(F.col("_last"))).over(so_far)).where("NOT _moved")
    products = run.groupBy("id").agg(
        F.max_by("category", "dt").alias("category"), F.max_by("price", "dt").alias("price"),
        F.min(F.to_date("dt")).alias("unchanged_since"), F.count(F.lit(1)).alias("snapshots"))
    stale = F.col("snapshots") >= snapshots
    extent = products.groupBy(F.col("category").alias("_category")).agg(
        F.count_if(stale).alias("category_stale"), F.count(F.lit(1)).alias("category_products"))
    return products.where(stale).join(extent, F.col("category").eqNullSafe(F.col("_category"))).drop("_category")


def category_price_index(warehouse: DataFrame) -> DataFrame:
    """Per date and category, a chained price index that starts at 100.

    A date's ``link`` is the geometric mean of price over previous price, of
    the products that have both; products that enter or leave don't move it.
    """
    def usable(price: str):
        return (F.col(price) > 0) & (F.col(price) < float("inf"))  # NaN is above infinity

    state = daily_state(warehouse).select("id", "dt", "category", "price").withColumn(
        "_before", F.lag("price").over(Window.partitionBy("id").orderBy("dt")))
    step = F.when(usable("price") & usable("_before"), F.log("price") - F.log("_before"))
    links = state.groupBy("dt", "category").agg(
        F.count(step).alias("matched"), F.coalesce(F.avg(step), F.lit(0.0)).alias("_step"))
    chain = Window.partitionBy("category").orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return links.select("dt", "category", "matched", F.exp("_step").alias("link"),
                        (100 * F.exp(F.sum("_step").over(chain))).alias("price_index"))

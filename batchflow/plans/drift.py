"""How far the values of each column moved from one processed date to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEXTS = ("category", "brand", "warrantyInformation", "shippingInformation")
NUMBERS = ("price", "rating", "stock", "weight", "width", "height", "depth")


def distribution_drift(processed: DataFrame) -> DataFrame:
    """Per date but the first, and column: shares of missing values, and the drift against the date before.

    Drift is the total variation distance for texts and the Kolmogorov-Smirnov
    distance for numbers, over values that are neither NULL nor NaN; NULL when
    a date has none.  Rows shrink to one per date and distinct value before
    two dates are compared.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("_text"), F.lit(None).cast("double").alias("_number"))
             for c in TEXTS]
    cells += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("_text"),
                       F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("_number")) for c in NUMBERS]
    counts = processed.select("dt", F.inline(F.array(*cells))).groupBy("dt", "column_name", "_text", "_number").agg(
        F.count(F.lit(1)).alias("_n"))
    present = F.col("_text").isNotNull() | F.col("_number").isNotNull()
    # One row per date and column: small enough to send to every task.
    totals = counts.groupBy("dt", "column_name").agg(
        F.sum("_n").alias("_rows"), F.coalesce(F.sum(F.when(present, F.col("_n"))), F.lit(0)).alias("_values"))
    by_date = Window.partitionBy("column_name").orderBy("dt")
    pairs = totals.select("dt", "column_name", "_rows", "_values", *[
        F.lag(c).over(by_date).alias(f"_prev{c}") for c in ("dt", "_rows", "_values")]).where("_prevdt IS NOT NULL")

    values = counts.where(present)
    now = values.join(F.broadcast(pairs.select("dt", "column_name")), ["dt", "column_name"]).withColumn("_before", F.lit(0))
    before = values.withColumnsRenamed({"dt": "_prevdt", "_n": "_before"}).join(
        F.broadcast(pairs.select("dt", "_prevdt", "column_name")), ["_prevdt", "column_name"]).withColumn("_n", F.lit(0))
    both = now.unionByName(before.drop("_prevdt")).groupBy("dt", "column_name", "_text", "_number").agg(
        F.sum("_n").alias("_n"), F.sum("_before").alias("_before"))
    up_to = Window.partitionBy("dt", "column_name").orderBy("_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbers = both.where("_number IS NOT NULL").withColumns({c: F.sum(c).over(up_to) for c in ("_n", "_before")})
    gap = F.abs(F.try_divide("_n", "_values") - F.try_divide("_before", "_prev_values"))
    sizes = F.broadcast(pairs.select("dt", "column_name", "_values", "_prev_values"))
    drift = both.where("_text IS NOT NULL").join(sizes, ["dt", "column_name"]).groupBy("dt", "column_name").agg(
        (F.sum(gap) / 2).alias("drift")).unionByName(
        numbers.join(sizes, ["dt", "column_name"]).groupBy("dt", "column_name").agg(F.max(gap).alias("drift")))
    return pairs.join(drift, ["dt", "column_name"], "left").select(
        "dt", "column_name", F.col("_prevdt").alias("prev_dt"),
        ((F.col("_rows") - F.col("_values")) / F.col("_rows")).alias("missing_share"),
        ((F.col("_prev_rows") - F.col("_prev_values")) / F.col("_prev_rows")).alias("prev_missing_share"), "drift")

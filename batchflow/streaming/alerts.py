"""Alerts for streamed products whose new price is far from their last price in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.plans.warehouse import current_snapshot
from batchflow.workspace import path_exists

ALERT_SCHEMA = "dt string, id bigint, price double, last_price double, last_dt string"


class PriceAlerts:
    """Writes the alerts of each micro-batch of clean rows to that batch's own folder.

    A price alerts when it is NaN, above ``factor`` times the last price or
    below the last price divided by it.  Products that the warehouse lacks, or
    whose last price is NaN or missing, never alert.  A replayed batch replaces
    its folder, so with the stream's checkpoint no alert is lost or repeated.

    The last prices are taken from the warehouse once per root: a restarted
    stream goes on with those that it began with.
    """

    def __init__(self, warehouse: DataFrame, root: str, factor: float = 2.0):
        self.root, self.factor = root.rstrip("/"), factor
        if not path_exists(warehouse.sparkSession, f"{self.root}/last_prices/_SUCCESS"):
            last = current_snapshot(warehouse).select("id", F.col("price").alias("last_price"), F.col("dt").alias("last_dt"))
            last.where(~F.isnan("last_price")).write.mode("overwrite").parquet(f"{self.root}/last_prices")

    def alerts(self, clean: DataFrame) -> DataFrame:
        """The alerts of one micro-batch."""
        last = clean.sparkSession.read.schema("id bigint, last_price double, last_dt string").parquet(f"{self.root}/last_prices")
        price, known = F.col("price"), F.col("last_price")
        far = F.isnan(price) | (price > known * self.factor) | (price < known / self.factor)
        # Merged: else every batch might send all last prices to the driver and to each executor.
        found = clean.select("dt", "id", "price").join(last.hint("merge"), "id").where(far & known.isNotNull())
        return found.select("dt", "id", "price", "last_price", "last_dt")

    def __call__(self, clean: DataFrame, batch_id: int) -> None:
        self.alerts(clean).write.mode("overwrite").parquet(f"{self.root}/alerts/batch_id={batch_id}")

    def result(self, spark: SparkSession) -> DataFrame:
        """All alerts so far."""
        if not path_exists(spark, f"{self.root}/alerts/batch_id=*"):
            return spark.createDataFrame([], ALERT_SCHEMA)
        return spark.read.schema(ALERT_SCHEMA + ", batch_id bigint").option("basePath", f"{self.root}/alerts").parquet(
            f"{self.root}/alerts/batch_id=*").drop("batch_id")

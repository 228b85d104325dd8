"""Jobs over the warehouse's daily snapshots (``warehouse_products``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchflow import tables
from batchflow.plans import models, prices, revenue, text, warehouse as wh


def _wh(spark, tables_dir):
    return tables.warehouse(spark, tables_dir)


def current_catalog_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent warehouse row of every product id."""
    return wh.current_snapshot(_wh(spark, tables_dir))


def scd2_product_history(spark, tables_dir):
    """Type-2 versions of each product's title, category, brand and price."""
    return wh.scd2_history(_wh(spark, tables_dir))


def daily_catalog_diff(spark, tables_dir):
    """Products added, removed or changed between consecutive warehouse dates."""
    return wh.daily_catalog_diff(_wh(spark, tables_dir))


def price_change_events(spark, tables_dir):
    """Every price change between a product's consecutive snapshots."""
    return wh.price_change_events(_wh(spark, tables_dir))


def stale_price_report(spark, tables_dir):
    """Products whose price stood still for seven snapshots or more, and how common that is in their category."""
    return prices.stale_prices(_wh(spark, tables_dir))


def category_price_index(spark, tables_dir):
    """Chained price index per category, over products present on consecutive snapshots."""
    return prices.category_price_index(_wh(spark, tables_dir))


def revenue_abc_classes(spark, tables_dir):
    """Products ranked and classed by their share of estimated revenue."""
    return revenue.abc_classes(_wh(spark, tables_dir))


def category_daily_summary(spark, tables_dir):
    """Per date and category: products, prices, rating, stock and out-of-stock rows."""
    return wh.category_daily_summary(_wh(spark, tables_dir))


def category_brand_rollup(spark, tables_dir):
    """Rows, average price and stock by date, category and brand, with subtotals."""
    return wh.category_brand_rollup(_wh(spark, tables_dir))


def top_rated_per_category(spark, tables_dir):
    """The five best-rated products per date and category."""
    return wh.top_rated_per_category(_wh(spark, tables_dir), 5)


def price_rank_within_category(spark, tables_dir):
    """Percent rank of each product's price within its date and category."""
    return wh.price_rank_within_category(_wh(spark, tables_dir))


def out_of_stock_streaks(spark, tables_dir):
    """Runs of consecutive days listed with zero stock."""
    return wh.out_of_stock_streaks(_wh(spark, tables_dir))


def stock_depletion_by_category(spark, tables_dir):
    """Units sold per date and category from day-over-day stock decreases."""
    return wh.stock_depletion_by_category(_wh(spark, tables_dir))


def product_lifetime(spark, tables_dir):
    """First and last date, days listed and days missing per product."""
    return wh.product_lifetime(_wh(spark, tables_dir))


def tag_frequency_by_date(spark, tables_dir):
    """Products carrying each tag, per date."""
    return wh.tag_frequency_by_date(_wh(spark, tables_dir))


def tag_cooccurrence(spark, tables_dir):
    """Current products carrying each pair of tags."""
    return wh.tag_cooccurrence(_wh(spark, tables_dir))


def approx_top_tags(spark, tables_dir):
    """The twenty most frequent tags over all warehouse rows."""
    return wh.approx_top_tags(_wh(spark, tables_dir), 20)


def approx_price_quantiles_by_category(spark, tables_dir):
    """Median, 90th and 99th price percentile per date and category."""
    return wh.approx_price_quantiles(_wh(spark, tables_dir))


def price_outliers_by_category(spark, tables_dir):
    """Rows priced outside 1.5 interquartile ranges of their category and date."""
    return wh.price_outliers_by_category(_wh(spark, tables_dir))


def title_token_index(spark, tables_dir):
    """Inverted index from title tokens to current product ids."""
    return text.token_index(_wh(spark, tables_dir))


def near_duplicate_titles(spark, tables_dir):
    """Pairs of current products with title token-set Jaccard >= 0.8."""
    return text.near_duplicate_titles(_wh(spark, tables_dir))


def product_duplicate_clusters(spark, tables_dir):
    """Clusters of current products linked by matching titles."""
    return text.duplicate_clusters(_wh(spark, tables_dir))


def kmeans_product_dimensions(spark, tables_dir):
    """k-means packaging classes of current products by their standardised measures."""
    return models.kmeans_dimensions(_wh(spark, tables_dir))


def impute_missing_category(spark, tables_dir):
    """Predicted category of every current product, learned from title and tags."""
    return models.impute_category(_wh(spark, tables_dir))


def price_anomaly_scores(spark, tables_dir):
    """Standardised residual of each current price against a price model, flagged at |z| >= 3."""
    return models.price_anomalies(_wh(spark, tables_dir))


def stock_out_forecast(spark, tables_dir):
    """Products whose stock trend reaches zero within three days."""
    return models.stock_out_forecast(_wh(spark, tables_dir))

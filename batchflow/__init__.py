"""batchflow: a Spark-native daily product-catalog ETL.

Paged JSON API pages are landed as gzipped JSON Lines per run date, cleaned
into typed, deduplicated Parquet per date, validated with data-quality checks
that run as Spark aggregates, and only passing batches are loaded into a
warehouse table.  Every step is a plain DataFrame operator; the product
catalog is one configuration of them (see ``batchflow.plans.catalog``).
"""

__version__ = "0.1.0"

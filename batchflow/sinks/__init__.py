"""Sinks: the raw JSON Lines zone, the processed Parquet zone and warehouse tables."""

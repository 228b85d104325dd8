"""Sources: the paged JSON API, the raw JSON Lines zone and the processed Parquet zone."""

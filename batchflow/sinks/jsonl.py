"""Landing raw records as gzipped UTF-8 JSON Lines, one folder per date.

Nulls are written explicitly and non-ASCII text is written as is (Spark's
JSON writer does not escape it).  Gzip files cannot be split on read, so the
output is spread over several files rather than one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from batchflow.sinks.files import rows_per_date, write_day, write_days

JSONL_OPTIONS = {"compression": "gzip", "ignoreNullFields": "false", "encoding": "UTF-8"}


def write_jsonl(df: DataFrame, root: str, ds: str, files: int | None = None) -> int:
    """Replaces ``<root>/dt=<ds>`` with ``df`` as JSON Lines; returns the record count."""
    return write_day(df.drop("dt") if "dt" in df.columns else df, root, ds, fmt="json",
                     files=files, **JSONL_OPTIONS)


def write_jsonl_days(df: DataFrame, root: str, dates: Sequence[str] = ()) -> dict[str, int]:
    """Lands every date of ``df`` (a ``dt`` column) in one job; returns records per date."""
    write_days(df, root, dates, fmt="json", **JSONL_OPTIONS)
    schema = df.schema
    return rows_per_date(df.sparkSession, root, schema, fmt="json",
                         dates=list(dates) if dates else None)

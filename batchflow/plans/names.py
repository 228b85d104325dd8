"""One spelling per category and per brand over all dates of the clean catalog.

Two spellings are one name when they are equal after Unicode normalisation
(NFKC), lower-casing and reducing white space and control characters to single
spaces.  The spelling with the most rows stands for the name.  Names are
compared on distinct spellings only, so Python never sees the rows.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import reduce

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.functions.schemas import CLEAN_COLUMNS
from batchflow.operators.dedupe import attach_group_values
from batchflow.plans import catalog
from batchflow.sinks.files import write_days
from batchflow.sources.parquet import read_zone

NAMED_COLUMNS = ("category", "brand")
GAP_RE = regex.compile(r"[\s\p{Cc}]+")


def same_name(spelling: str | None) -> str | None:
    """What all spellings of one name have in common."""
    if spelling is None:
        return None
    return GAP_RE.sub(" ", unicodedata.normalize("NFKC", spelling).lower()).strip(" ")


def _names_batch(spellings: pd.Series) -> pd.Series:
    return spellings.map(same_name)


def main_spellings(rows: DataFrame, column: str) -> DataFrame:
    """``spelling, main_spelling, rows`` of every distinct value of ``column``; ties go to the smallest spelling."""
    spellings = rows.groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    named = spellings.withColumn("_name", F.pandas_udf(_names_batch, "string")("spelling"))
    best = named.groupBy("_name").agg(F.min_by("spelling", F.struct(-F.col("rows"), "spelling")).alias("main_spelling"))
    return named.join(best, named["_name"].eqNullSafe(best["_name"])).select("spelling", "main_spelling", "rows")


def harmonise(rows: DataFrame, spellings: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with each column of ``spellings`` replaced by its main spellings; no row is added or lost."""
    for column, found in spellings.items():
        groups = found.select(F.col("spelling").alias(column), F.col("main_spelling").alias("value"), "rows")
        rows = attach_group_values(rows, [column], groups, "_main", "id").withColumn(column, F.col("_main")).drop("_main")
    return rows


def store_harmonised(spark: SparkSession, lines: DataFrame, zone: str, report: str, scratch: str,
                     columns: Sequence[str] = NAMED_COLUMNS) -> DataFrame:
    """Cleans raw ``lines`` and stores every date in ``zone`` with one spelling per name; returns the stored rows.

    The clean rows are written to ``scratch`` first: counting spellings then
    reads one column of them instead of parsing the lines again.  ``report``
    gets ``column_name, spelling, main_spelling, rows`` of each replaced spelling.
    """
    dates = catalog.dates_of(lines)
    catalog.store_processed(catalog.clean_lines(lines), scratch, dates)
    clean = read_zone(spark, scratch, dates=dates)
    found = {}
    for column in columns:
        main_spellings(clean, column).write.parquet(f"{report}/spellings/{column}")
        found[column] = spark.read.parquet(f"{report}/spellings/{column}")
    replaced = reduce(DataFrame.unionByName, [
        f.where(~F.col("spelling").eqNullSafe(F.col("main_spelling"))).select(F.lit(c).alias("column_name"), "*")
        for c, f in found.items()])
    replaced.write.parquet(f"{report}/replaced")
    write_days(harmonise(clean, found).select(*CLEAN_COLUMNS), zone, dates)
    return read_zone(spark, zone, dates=dates)

"""Projections, filters and flags: DataFrame -> DataFrame, built-ins only.

Each operator takes column names and rules as arguments, so none of them is
tied to the product schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.functions.casts import to_bigint, to_double, to_iso_date
from batchflow.functions.json import numbers_as_text


def unnest_pages(pages: DataFrame, body_col: str, field: str, item_schema: T.StructType,
                 keep: Sequence[str] = (), pos_col: str = "pos", exact: bool = False) -> DataFrame:
    """One row per element of the ``field`` array of each JSON page body.

    A page without the key, or with a null or empty array, gives no rows;
    repeats are kept, and ``pos_col`` is the element's 0-based index.  Elements
    are parsed one by one: one that is not an object gives a row of NULLs.
    Numbers read as text take Spark's canonical form, or stay as written if ``exact``.
    """
    page_schema = T.StructType([T.StructField(field, T.ArrayType(T.StringType()))])
    texts = pages.select(*keep, F.from_json(numbers_as_text(F.col(body_col)) if exact else F.col(body_col), page_schema)[field].alias("_items")).select(
        *keep, F.posexplode("_items").alias(pos_col, "_text"))
    return texts.select(*keep, pos_col, F.from_json("_text", item_schema).alias("_item")).select(
        *keep, pos_col, *[F.col("_item")[f.name].alias(f.name) for f in item_schema.fields])


def project_fields(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keeps the schema's fields in its order; absent ones become typed NULLs."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def stamp(df: DataFrame, **values) -> DataFrame:
    """Adds per-batch constant columns, e.g. ``dt`` or ``source``."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in values.items()})


def flatten_struct(df: DataFrame, column: str, fields: Sequence[str], cast: str = "double") -> DataFrame:
    """Lifts struct leaves to top-level columns with a lenient cast, then drops the struct."""
    lifted = {f: F.col(column).getField(f).try_cast(cast) for f in fields}
    return df.withColumns(lifted).drop(column)


_CASTS = {"bigint": to_bigint, "long": to_bigint, "double": to_double, "date": to_iso_date}


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Lenient casts by name: unparseable values become NULL, fractions truncate."""
    return df.withColumns({c: _CASTS[t](c) if t in _CASTS else F.col(c).try_cast(t)
                           for c, t in types.items()})


def parse_date(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, to_iso_date(column))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """NULL -> default; empty strings are values and stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def filter_rows(df: DataFrame, predicate) -> DataFrame:
    """Keeps rows where the predicate is true; NULL drops the row."""
    return df.where(predicate)


def flag_rows(df: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Adds boolean columns; removes no rows."""
    return df.withColumns(dict(flags))

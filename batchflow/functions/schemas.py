"""Schemas of the catalog's three zones.

Raw records keep every leaf as text: numbers arrive as JSON numbers or as
strings (``"12.50"``), so typing is deferred to the clean step, where lenient
casts decide what is a number.  Clean and warehouse rows share one 18-column
layout, in the order of the warehouse DDL.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 fields an extract run lands per product, in landing order.
RAW_FIELDS = [
    "id", "title", "category", "brand", "price", "rating", "stock", "tags",
    "warrantyInformation", "shippingInformation", "weight", "dimensions",
    "created_at", "source",
]

# The 12 product fields the extract keeps from an API page.
API_FIELDS = RAW_FIELDS[:12]

# Leaves of the nested ``dimensions`` object.
DIMENSION_FIELDS = ["width", "height", "depth"]

DIMENSIONS_TYPE = T.StructType([T.StructField(f, T.StringType()) for f in DIMENSION_FIELDS])


def _raw_type(name: str) -> T.DataType:
    if name == "tags":
        return T.ArrayType(T.StringType())
    if name == "dimensions":
        return DIMENSIONS_TYPE
    return T.StringType()


RAW_SCHEMA = T.StructType([T.StructField(f, _raw_type(f)) for f in RAW_FIELDS])

API_PRODUCT_SCHEMA = T.StructType([T.StructField(f, _raw_type(f)) for f in API_FIELDS])

CLEAN_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("stock", T.LongType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("warrantyInformation", T.StringType()),
    T.StructField("shippingInformation", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("width", T.DoubleType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("depth", T.DoubleType()),
    T.StructField("created_at", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("is_price_reasonable", T.BooleanType()),
])

CLEAN_COLUMNS = CLEAN_SCHEMA.fieldNames()

# The warehouse table has the clean layout.
WAREHOUSE_SCHEMA = CLEAN_SCHEMA

# Columns that describe a product's listing state on a date.
STATE_COLUMNS = ["title", "category", "brand", "price", "rating", "stock"]

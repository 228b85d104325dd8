"""Reading the raw zone: gzipped JSON Lines under ``<root>/dt=<date>/``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from batchflow.functions.json import raw_records
from batchflow.functions.schemas import RAW_SCHEMA


def read_jsonl(spark: SparkSession, root: str, dates: Sequence[str] | str,
               schema: T.StructType | None = RAW_SCHEMA, glob: str = "*.json.gz") -> DataFrame:
    """One row per non-blank line of the given dates, plus ``dt`` from the folder.

    Only files matching ``glob`` are read; a missing date folder is an error.
    The leaves of a declared schema must be text: they get strings unquoted and
    numbers as written.  A line that is not a JSON object becomes a row of
    NULLs.  With ``schema=None`` Spark infers the schema and reads leniently.
    """
    if isinstance(dates, str):
        dates = [dates]
    if schema is not None and not dates:
        return spark.createDataFrame([], T.StructType([T.StructField("dt", T.StringType()), *schema.fields]))
    paths = [f"{root.rstrip('/')}/dt={d}" for d in dates]
    reader = spark.read.option("pathGlobFilter", glob).option("basePath", root)
    if schema is not None:
        return raw_records(reader.schema("value string, dt string").text(paths), "value", ["dt"], schema, exact=True)
    df = reader.json(paths)
    return df.select("dt", *[c for c in df.columns if c != "dt"])

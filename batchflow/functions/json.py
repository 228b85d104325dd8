"""Parsing JSON Lines text into raw records, JVM-side.

A line is *blank* when it holds only white space, and *malformed* when it is
not exactly one JSON object: arrays, scalars, truncated text, single-quoted
names and anything after the object count as malformed.  Non-blank lines are
records; a malformed line is a record whose every field is NULL, which the
clean step's filter later drops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchflow.functions.schemas import RAW_SCHEMA

#: Spark's parser accepts more than JSON unless told not to.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: What stands before a number outside of strings, and the number.
NUMBER = (r'\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+")*+)'
          r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+)(?=[\s,}\]])')


def is_blank(line) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return line.isNull() | line.rlike(r"^\s*$")


def only_object(text: Column, schema: T.StructType) -> Column:
    """The text parsed with the schema, or NULL unless it is one JSON object and nothing else.

    The text is parsed as the first of two elements of an array: whatever
    follows an object then breaks the array or changes its size.  A field of
    the wrong JSON type is NULL on its own.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(schema), STRICT)
    # Named once, so parsed once: a condition on the array and its element would each parse the text.
    whole = F.filter(F.array(both), lambda parsed: F.size(parsed) == 2)
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def is_json_object(text) -> Column:
    """True when the text is a JSON object."""
    text = F.col(text) if isinstance(text, str) else text
    return only_object(text, T.StructType([T.StructField("_", T.StringType())])).isNotNull()


def numbers_as_text(text: Column) -> Column:
    """Puts the numbers of a JSON text in quotes, so that text fields get them as written (``12.50``)."""
    return F.regexp_replace(text, NUMBER, '$1"$2"')


def parse_record(line, schema=RAW_SCHEMA, exact: bool = False) -> Column:
    """The line parsed with the declared raw schema; NULL if it is malformed.

    Numbers become text in Spark's canonical form (``12.5`` for ``12.50``),
    which the lenient casts read alike; ``exact`` keeps them as written.
    """
    line = F.col(line) if isinstance(line, str) else line
    return only_object(numbers_as_text(line) if exact else line, schema)


def with_line_kinds(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``is_blank`` and ``is_object`` flags to a frame of text lines."""
    return lines.withColumns({
        "is_blank": is_blank(line_col),
        "is_object": is_json_object(line_col),
    })


def raw_records(lines: DataFrame, line_col: str = "line", keep=(), schema: T.StructType = RAW_SCHEMA,
                exact: bool = False) -> DataFrame:
    """One row per non-blank line: the ``keep`` columns plus the schema's fields, by default the 14 raw ones."""
    rec = lines.where(~is_blank(line_col)).select(
        *keep, parse_record(line_col, schema, exact).alias("_rec"))
    return rec.select(*keep, *[F.col("_rec")[f].alias(f) for f in schema.fieldNames()])
